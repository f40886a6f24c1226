"""The corpus pipeline: from raw documents to the shards of a training mix.

Each stage takes (spark, docs, data_dir) and returns the documents it passes on, as its
decisions leave them, with all their columns, whatever their names. Between stages the
documents are written and read again. Rows are told apart by where they are stored, so
null and repeated ids do no harm, and no stage stores texts beside those that it passes on.
A stage without documents returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import curriculum, decontamination, quality, resharding, simhash
from gridcast.llm.tables import numbered, read_table, stored


def _without(rows: DataFrame, dropped: DataFrame, label: str) -> DataFrame:
    """The documents of numbered rows but for those `dropped`, of which only the numbers are stored."""
    return rows.join(stored(dropped, label), "row", "left_anti").select("doc.*")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    rows = numbered(docs)
    texts = rows.select("row", "doc.doc_id", "doc.text", "doc.lang")
    verdicts = quality.judge(texts, read_table(spark, data_dir, "labels"), ["row"])
    return _without(rows, verdicts.where(~F.col("kept")).select("doc.row"), "rejected-documents")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest doc_id; null comes last."""
    rows = numbered(docs)
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = simhash.near_duplicates(rows.select(key.alias("doc_id"), "doc.text"))
    return _without(rows, groups.where("doc_id.row != component_id.row").select("doc_id.row"), "near-duplicates")


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the rows that hold a benchmark item."""
    rows = numbered(docs)
    texts = rows.select(F.col("row").alias("doc_id"), "doc.text")
    leaks = decontamination.contained_items(texts, read_table(spark, data_dir, "benchmark"))
    return _without(rows, leaks.select(F.col("doc_id").alias("row")).distinct(), "leaking-documents")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as the source mix wants them, in training order, repeats included."""
    return curriculum.training_order(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Spread the documents over shards of equal size, each in the order that they are stored in."""
    return resharding.reshard(docs, resharding.hashed_shard(), order=resharding.stored_order(docs))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_clean),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    *stages, (_, last) = STAGES
    for name, stage in stages:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return last(spark, docs, data_dir)  # writes the shards itself
