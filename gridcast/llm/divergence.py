"""How the vocabularies of a language's sources differ, from bitmaps of equal counts.

A source is compared by the shares of its terms, in billionths. Two sources that use a
term equally often elsewhere differ by the same amount wherever they have the same two
counts, so terms need not be compared one by one: for every source and count there is a
bitmap of the terms with that count, and the number of terms that one source has c times
and the other d times is the population count of two bitmaps' intersection. Terms that a
source never uses are what its bitmaps leave over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridcast.llm.tables import read_table, stored

# Terms are made of ASCII letters, in lower case, and of all bytes beyond ASCII; all else separates them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)).lower()
# Bytes of text that a task counts at once, and counts that it holds before it adds them up.
BYTES_AT_ONCE, COUNTS_HELD = 1 << 22, 400_000
MIN_DOCUMENTS = 30
TOP_TERMS = 50

# What a term counts before it is seen.
UNSEEN = 5

# Terms in a bitmap, and sources that are compared at once.
BITMAP_TERMS, SOURCES_AT_ONCE = 1024, 64


def share(count: Column | str, total: Column | str, n_terms: Column | str) -> Column:
    """1 + a term's share of all terms, UNSEEN added to each, in billionths rounded down.

    Exact for up to nine quadrillion terms: the division yields three digits at a time.
    """
    count, total, n_terms = (F.col(x) if isinstance(x, str) else x for x in (count, total, n_terms))
    rest, whole, result = count + UNSEEN, total + UNSEEN * n_terms, F.lit(1)
    for unit in (1_000_000, 1_000, 1):
        result += unit * F.call_function("div", rest * 1000, whole)
        rest = rest * 1000 % whole
    return result.cast("long")


def _counted(docs: pa.RecordBatch) -> pa.Table:
    """The term counts of some documents."""
    plain = pa.array([text.translate(TERM_BYTES) for text in docs["text"].to_pylist()], pa.large_binary())
    words = pc.ascii_split_whitespace(plain.cast(pa.large_string()))
    encoded = words.flatten().dictionary_encode()
    n_terms = max(1, len(encoded.dictionary))
    groups: dict[tuple[str, str], int] = {}
    group_of = np.array([groups.setdefault(g, len(groups)) for g in zip(docs["lang"].to_pylist(), docs["source"].to_pylist())], np.int64)
    in_document, uses = np.unique(
        pc.list_parent_indices(words).to_numpy() * n_terms + encoded.indices.to_numpy(), return_counts=True
    )
    doc, term = np.divmod(in_document, n_terms)
    in_group, at, n_docs = np.unique(group_of[doc] * n_terms + term, return_inverse=True, return_counts=True)
    group, term = np.divmod(in_group, n_terms)
    names = [pa.array([g[i] for g in groups], pa.string()).take(pa.array(group)) for i in (0, 1)]
    count = np.bincount(at, uses, len(in_group)).astype(np.int64)
    terms = encoded.dictionary.take(pa.array(term)).cast(pa.string())
    table = pa.table([*names, terms, pa.array(count), pa.array(n_docs)], names=["lang", "source", "term", "count", "n_docs"])
    return table.filter(pc.not_equal(table["term"], ""))  # white space at the ends


def _pieces(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of about BYTES_AT_ONCE, each of whole documents."""
    piece = np.cumsum(pc.binary_length(docs["text"]).to_numpy(zero_copy_only=False).astype(np.int64)) // BYTES_AT_ONCE
    bounds = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1], True]).tolist()
    return (docs.slice(a, b - a) for a, b in zip(bounds, bounds[1:]))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, n_docs): uses of each term in each group, and the documents with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for piece in (piece for batch in batches if batch.num_rows for piece in _pieces(batch)):
            held.append(_counted(piece))
            if sum(map(len, held)) > COUNTS_HELD:
                held = [_added_up(held)]
                if len(held[0]) > COUNTS_HELD // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from _added_up(held).to_batches()

    def _added_up(held: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(held).group_by(["lang", "source", "term"]).aggregate([("count", "sum"), ("n_docs", "sum")])
        return sums.rename_columns(["lang", "source", "term", "count", "n_docs"])

    return (
        docs.select("lang", "source", F.col("text").cast("binary"))
        .mapInArrow(count, "lang string, source string, term string, count long, n_docs long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs"))
    )


@dataclass
class Levels:
    """The bitmaps of some sources, sorted by source and count, each source's count of zero first."""

    sources: np.ndarray
    starts: np.ndarray
    shares: np.ndarray
    bitmaps: np.ndarray  # a row for each word of 64 terms, a column for each source and count
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame, n_terms: int) -> Levels:
        rows = rows.sort_values(["source", "count"])
        source, count = rows["source"].to_numpy(), rows["count"].to_numpy()
        new_source = np.r_[True, source[1:] != source[:-1]]
        new = new_source | np.r_[True, count[1:] != count[:-1]]
        bitmaps = np.zeros((BITMAP_TERMS // 64, new.sum()), np.uint64)
        bitmaps[rows["word"].to_numpy(), np.cumsum(new) - 1] = rows["bits"].to_numpy().view(np.uint64)
        sizes, starts = np.bitwise_count(bitmaps).sum(axis=0, dtype=np.int64), np.flatnonzero(new_source[new])
        sizes[starts] = n_terms - np.add.reduceat(sizes, starts)
        return cls(source[new_source], starts, rows["share"].to_numpy()[new], bitmaps, sizes)


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    """The summed distances between all sources on the left and all on the right, over one set of terms."""
    n_terms = int(rows["n_terms"].iloc[0])
    left, right = (Levels.of(rows[rows["on_left"] == side], n_terms) for side in (True, False))
    result = []
    for source, start, end in zip(left.sources, left.starts, [*left.starts[1:], len(left.shares)]):
        cells = np.zeros((end - start, len(right.shares)), np.int64)
        for own, others in zip(left.bitmaps[:, start:end], right.bitmaps):
            cells += np.bitwise_count(own[:, None] & others)
        # What no bitmap of the other source has, it never uses; the same holds for the source itself.
        cells[:, right.starts] = left.sizes[start:end, None] - np.add.reduceat(cells, right.starts, axis=1)
        cells[0] = right.sizes - cells[1:].sum(axis=0)
        apart = (cells * np.abs(left.shares[start:end, None] - right.shares)).sum(axis=0)
        result.append(pd.DataFrame({"source": source, "item": right.sources, "value": np.add.reduceat(apart, right.starts)}))
    result = pd.concat(result).assign(lang=rows["lang"].iloc[0])
    return result[result["source"] != result["item"]]


def vocabulary_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source departs from the others of its language.

    Needs lang, source and text; other columns are ignored, and nulls count as empty.
    Only terms in `min_documents` documents of a language or more take part. In part
    "pair", item is another source and value the summed distance of their terms' shares;
    all others are ranked. In part "term", item is a term that the source uses more than
    its language does, and value by how much; the first `top_terms` are listed. Equal
    values rank by item. Sources without terms are compared too; repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(term_counts(docs), "term-counts")
    groups = docs.select("lang", "source").distinct()

    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("n_docs").alias("n_docs"))
    kept = stored(
        kept.where(F.col("n_docs") >= min_documents).select("lang", "term", "lang_count", F.floor(F.log2("lang_count")).alias("octave")),
        "kept-terms",
    )
    # Terms about as frequent share bitmaps, so that few counts occur in each.
    octaves = kept.groupBy("lang", "octave").agg(F.ceil(F.count("*") / (BITMAP_TERMS * 0.8)).alias("pieces"))
    in_set = Window.partitionBy("lang", "octave", "piece").orderBy("term")
    placed = (
        kept.join(octaves, ["lang", "octave"])
        .withColumn("piece", F.pmod(F.xxhash64("term"), "pieces"))
        .withColumn("number", F.row_number().over(in_set) - 1)
        # A set that holds more than a bitmap goes on in the next one.
        .withColumn("piece", F.struct("piece", F.floor(F.col("number") / BITMAP_TERMS).alias("next")))
        .withColumn("number", F.col("number") % BITMAP_TERMS)
        .drop("pieces")
    )
    placed = stored(placed, "numbered-terms")
    vocabulary = placed.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_count").alias("lang_total"))
    used = stored(counts.drop("n_docs").join(placed, ["lang", "term"]), "kept-term-counts")
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_AT_ONCE).alias("blocks"))
    groups = stored(
        groups.join(blocks, "lang")
        .join(vocabulary, "lang", "left")
        .join(totals, ["lang", "source"], "left")
        .select("lang", "source", "blocks", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("vocabulary", "lang_total", "total"))),
        "term-groups",
    )

    own_share = share("count", "total", "vocabulary")
    used = used.join(groups, ["lang", "source"]).withColumn("share", own_share)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("number") % 64).cast("int"))
    bitmaps = used.groupBy(
        "lang", "octave", "piece", "source", "blocks", "count", "share", F.floor(F.col("number") / 64).alias("word")
    ).agg(F.bit_or(bit).alias("bits"))
    # Every group has a row for each set of terms, even where it uses none, and one without terms.
    sets = placed.groupBy("lang", "octave", "piece").agg(F.count("*").alias("n_terms"))
    no_terms = groups.select("lang").distinct().select(
        "lang", F.lit(-1).cast("long").alias("octave"), F.lit(None).cast(sets.schema["piece"].dataType).alias("piece"), F.lit(0).cast("long").alias("n_terms")
    )
    sets = sets.union(no_terms)
    unused = groups.join(sets, "lang").select(
        "lang", "octave", "piece", "source", "blocks",
        F.lit(0).cast("long").alias("count"),
        F.when(F.col("vocabulary") > 0, share(F.lit(0), "total", F.greatest("vocabulary", F.lit(1)))).otherwise(0).alias("share"),
        F.lit(0).cast("long").alias("word"),
        F.lit(0).cast("long").alias("bits"),
        "n_terms",
    )
    block = F.pmod(F.xxhash64("source"), "blocks")
    sides = F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.array(
        F.struct(F.lit(True).alias("on_left"), block.alias("left_block"), other.alias("right_block")),
        F.struct(F.lit(False).alias("on_left"), other.alias("left_block"), block.alias("right_block")),
    )))
    pairs = (
        bitmaps.withColumn("n_terms", F.lit(None).cast("long"))
        .unionByName(unused)
        .select("lang", "octave", "piece", "source", "count", "share", "word", "bits", "n_terms", F.explode(sides).alias("side"))
        .select("*", "side.*")
        .drop("side")
        .withColumn("n_terms", F.max("n_terms").over(Window.partitionBy("lang", "octave", "piece", "left_block", "right_block")))
        .groupBy("lang", "octave", "piece", "left_block", "right_block")
        .applyInPandas(_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    excess = F.col("share") - share("lang_count", "lang_total", "vocabulary")
    terms = used.select("lang", "source", F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return (
        pairs.withColumn("rank", rank)
        .select(*columns("pair"))
        .union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms).select(*columns("term")))
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ in their vocabulary, within each language."""
    return vocabulary_divergence(read_table(spark, data_dir, "documents"))
