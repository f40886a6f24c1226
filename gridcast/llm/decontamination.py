"""Benchmark items inside training documents.

An item is short and a document may be long, so their similarity says little; what
counts is containment, the share of the item's word shingles that the document holds.
Items are partitioned by size. Each keeps a bottom-k MinHash sketch, its k smallest
shingle hashes, with k set by its partition: so many that a document holding the
wanted share of the item's shingles must hold at least one of the sketch. Looking up
document shingles in the sketches therefore finds every candidate, and the exact
containment of each candidate is then counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridcast.llm.tables import read_table, stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _words() -> Column:
    return F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")


def _shingles(table: DataFrame, key: str, n_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, shingle): hashes of all runs of `n_words` words, in lower case without punctuation.

    A text of fewer words has one shingle, its whole word sequence; without words, none.
    """
    words = _words()
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - n_words, F.lit(0)))
    shingle = F.xxhash64(*(F.get("words", F.col("start") + i) for i in range(n_words)))
    return (
        table.select(key, words.alias("words"))
        .where(F.size("words") > 0)
        .select(key, "words", F.explode(starts).alias("start"))
        .select(key, shingle.alias("shingle"))
    )


def sketch_size(n_shingles: Column, min_containment: float = MIN_CONTAINMENT) -> Column:
    """Hashes that an item's sketch needs, by the largest size in its partition.

    Partitions double in size. A document may lack (1 - min_containment) of the
    shingles, so one hash more than that must hit.
    """
    largest = F.pow(2, F.floor(F.log2(n_shingles)) + 1) - 1
    return (F.floor(largest * (1 - min_containment) + 1e-9) + 1).cast("int")


def contained_items(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs (doc_id, item_id, n_found, n_shingles, containment) of items within documents.

    `docs` needs doc_id and text, `items` needs item_id and text; other columns are
    ignored. Containment is the share of the item's distinct shingles that the document
    holds, `min_containment` or more. An item of fewer words than a shingle has is looked
    for as a whole, in runs of as many words. Texts without words and rows without an id take
    no part; rows that share an id count as one text.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = items.select("item_id", "text").where("item_id is not null")
    short = F.size(_words()).alias("n")
    lengths = [r.n for r in items.select(short).distinct().where(F.col("n").between(1, SHINGLE_WORDS - 1)).collect()]
    # All runs of words in documents that may be a shingle of an item.
    runs = lambda docs: reduce(DataFrame.union, (_shingles(docs, "doc_id", n) for n in (SHINGLE_WORDS, *sorted(lengths))))
    shingles = _shingles(items, "item_id").distinct()
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    known = stored(
        shingles.join(sizes, "item_id").withColumn(
            "place", F.row_number().over(Window.partitionBy("item_id").orderBy("shingle"))
        ),
        "benchmark-shingles",
    )
    sketches = stored(known.where(F.col("place") <= sketch_size(F.col("n_shingles"), min_containment)).select("item_id", "shingle"), "benchmark-sketches")
    candidates = stored(runs(docs).join(sketches, "shingle").select("doc_id", "item_id").distinct(), "candidates")
    suspects = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    # Only shingles of a document's own candidates are looked for, however common they are elsewhere.
    wanted = candidates.join(known.select("item_id", "shingle", "n_shingles"), "item_id")
    return (
        wanted.join(runs(suspects), ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_found"))
        .where(F.col("n_found") >= F.col("n_shingles") * min_containment)
        .select("doc_id", "item_id", "n_found", "n_shingles", (F.col("n_found") / F.col("n_shingles")).alias("containment"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
