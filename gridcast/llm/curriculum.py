"""Mixing sources to target weights that change during training.

Each source has a weight, hence a target number of words, and a schedule: how densely
its words are demanded at each point of training. The schedule's integral is the
source's cumulative demand; inverting it turns the n-th word that a source supplies into
a position between 0 and 1 in the training run. Sorting by position gives the order.

A schedule here is a straight line. With tilt b, a source's density at time t is
target * (1 + b * (2 * t - 1)); it rises for b > 0 and falls for b < 0. Positions count
the words that all sources together have supplied by then, so that training proceeds
evenly: at each moment, a source's share is its density by that of all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridcast.llm.tables import numbered, read_table, stored

# By rank of the source, repeating.
WEIGHTS = (5, 2, 1)
TILTS = (-0.5, 0.25, 0.5)
MAX_EPOCHS = 3

# A source is dealt into so many parts, which are numbered apart from each other.
PARTS = 4096


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_key(source: Column) -> Column:
    """Sorts as the source does, by code point, with null last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _of_rank(values: Sequence[float]) -> Column:
    return F.get(F.array(*map(F.lit, values)), ((F.col("rank") - 1) % len(values)).cast("int"))


def source_targets(
    source_sizes: DataFrame, weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS
) -> DataFrame:
    """(source, source_size, target, tilt, total_tilt): how many words each source is to supply, and when.

    `source_sizes` has a row for each source. Weights and tilts go to the sources in
    their order, and repeat. The targets share out all words by weight; none exceeds
    MAX_EPOCHS times its source, and what a source can't supply is shared out among the
    others by their weights. The total tilt is that of all demand together.
    """
    # Raised together by weight, targets meet their limits in this order. The level that
    # the others reach is the largest one found by taking sources away at their limits.
    full_at = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    return (
        source_sizes.withColumn("rank", F.row_number().over(Window.orderBy("source")))
        .withColumn("weight", _of_rank(weights).cast("double"))
        .withColumn("tilt", _of_rank(tilts).cast("double"))
        .withColumn("limit", F.col("source_size").cast("double") * MAX_EPOCHS)
        .withColumn("limits_before", F.sum("limit").over(full_at) - F.col("limit"))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(full_at) + F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("limits_before")) / F.col("weight_left"))
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .withColumn("total_tilt", F.try_divide(F.sum(F.col("target") * F.col("tilt")).over(everything), F.sum("target").over(everything)))
        .select("source", "source_size", "target", "tilt", "total_tilt")
    )


def position(supplied: Column, target: Column, tilt: Column, total_tilt: Column) -> Column:
    """Where in training a source's cumulative demand reaches `supplied` words.

    Solves target * (t * (1 - tilt) + t * t * tilt) = supplied for t, and gives the
    share of all words that are demanded by then.
    """
    share = F.least(supplied / target, F.lit(1.0))
    start = 1 - tilt
    t = 2 * share / (start + F.sqrt(start * start + 4 * tilt * share))
    return F.least(t * (1 - total_tilt) + t * t * total_tilt, F.lit(1.0))


def mixed(
    docs: DataFrame,
    carried: Sequence[str] | None = None,
    weights: Sequence[float] = WEIGHTS,
    tilts: Sequence[float] = TILTS,
) -> DataFrame:
    """The training positions of each document.

    `docs` needs doc_id, text and source. Returns (doc, size, source_size, target,
    positions): `doc` is a struct of the document's columns, of all or of those
    `carried`, `positions` holds a number between 0 and 1 for each time that the mix takes the document, at most
    MAX_EPOCHS, and is empty if it is left out or has no words. Null sources form one
    source. The order within a source is a hash of the doc_id and the text, so reruns agree.
    """
    sized = (
        docs.select(
            F.struct(*(carried or docs.columns)).alias("doc"),
            F.col("doc_id").alias("id"),
            source_key(F.col("source")).alias("source"),
            n_words(F.col("text")).alias("size"),
            F.xxhash64("doc_id", "text").alias("key"),
        )
        .withColumn("part", F.shiftrightunsigned("key", 64 - (PARTS.bit_length() - 1)))
    )
    parts = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mix-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, tilts)
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    parts = stored(
        parts.withColumn("before", before)
        .join(targets, "source")
        .drop("part_size"),
        "mix-targets",
    )
    within = Window.partitionBy("source", "part").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    supplied = F.transform(F.array(*map(F.lit, range(MAX_EPOCHS))), lambda epoch: middle + epoch * F.col("source_size"))
    return (
        sized.join(parts, ["source", "part"])
        .withColumn("supplied", supplied)
        .withColumn("supplied", F.filter("supplied", lambda x: (F.col("size") > 0) & (x < F.col("target"))))
        .select(
            "doc",
            "size",
            "source_size",
            "target",
            F.transform("supplied", lambda x: position(x, *map(F.col, ("target", "tilt", "total_tilt")))).alias("positions"),
        )
    )


def training_order(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS
) -> DataFrame:
    """The documents as the mix takes them, in training order, repeats included.

    Positions are worked out on sizes alone; the texts move once, to their places.
    """
    rows = numbered(docs)
    sized = rows.select("row", "doc.doc_id", "doc.text", "doc.source")
    taken = stored(
        mixed(sized, ["row"], weights, tilts).select("doc.row", F.explode("positions").alias("position")), "mix-positions"
    )
    return rows.join(taken, "row").repartitionByRange("position", "row").sortWithinPartitions("position", "row").select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each document, in the order of first use."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return (
        mixed(docs, ["doc_id"])
        .select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("positions")).alias("taken"),
            "positions",
        )
        .repartitionByRange(F.get("positions", F.lit(0)), "doc_id")
        .sortWithinPartitions(F.get("positions", F.lit(0)), "doc_id")
    )
