"""Key rules as data checks, newest-wins merges and upserts.

Every table is keyed (``(ts, region)`` for readings). These operators state
the key rules on DataFrames: finding repeated keys, screening a feed against
the region dimension, keeping the newest reading per key and upserting one
table into another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

class RepeatedKeyError(ValueError):
    """A source meant to hold one row per key holds some key twice."""


def region_codes(region_info: DataFrame) -> DataFrame:
    """The exact region text of the feeds: the decimal text of ``region_id``."""
    return region_info.where(F.col("region_id").isNotNull()).select(
        F.col("region_id").cast("string").alias("region")
    )


def screen_feed(readings: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into valid rows and rejected rows with a ``reason``.

    A row is rejected with ``null_ts`` when its time is missing, else with
    ``unknown_region`` when its region text is not exactly a known code (no
    trimming, case folding or leading zeros).
    """
    known = codes.select("region", F.lit(True).alias("_known"))
    tagged = readings.join(known, on="region", how="left").withColumn(
        "reason",
        F.when(F.col("ts").isNull(), F.lit("null_ts")).when(
            F.col("_known").isNull(), F.lit("unknown_region")
        ),
    )
    cols = readings.columns
    valid = tagged.where(F.col("reason").isNull()).select(*cols)
    rejected = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return valid, rejected


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("received_at", "reading_id"),
    out: Sequence[str] | None = None,
    deal_by: str | None = None,
) -> DataFrame:
    """One row per key: the row greatest by ``order`` (later arrival, ties to larger id).

    Spark keeps the first row of each key in every task before it shuffles, so a key
    that holds a large share of all rows never lands whole in one task. With ``deal_by``,
    a column that the key determines, rows stay dealt by that column instead.
    """
    if deal_by:
        df, keys = df.repartition(deal_by), [deal_by, *keys]
    others = [c for c in df.columns if c not in keys and c not in order]
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in [*order, *others]])
    ranked = df.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") == 1)
    return ranked.select(*(out or df.columns))


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their count ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise :class:`RepeatedKeyError` when some key occurs twice."""
    if repeated_keys(df, keys).limit(1).count():
        raise RepeatedKeyError(f"{what} holds a repeated key on {list(keys)}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], deal_by: str | None = None) -> DataFrame:
    """Matched keys take the source row (NULLs included), new keys are inserted,
    other target rows stay. The source must hold each key once. A key with a NULL matches none.

    With ``deal_by``, a column that the key determines, rows stay dealt by that column.
    """
    if not deal_by:
        kept = target.join(source.select(*keys), on=list(keys), how="left_anti")
        return kept.unionByName(source.select(*target.columns))
    new = F.lit(True).alias("_new")
    both = target.select("*", F.lit(False).alias("_new")).unionByName(source.select(*target.columns, new))
    matched = F.max("_new").over(Window.partitionBy(deal_by, *keys))
    for key in keys:
        matched = matched & F.col(key).isNotNull()
    marked = both.repartition(deal_by).select("*", matched.alias("_matched"))
    return marked.where(F.col("_new") | ~F.col("_matched")).select(*target.columns)


def checked_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    assert_unique(source, keys)
    return upsert(target, source, keys)


def merge_newest(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("received_at", "reading_id"),
    deal_by: str | None = None,
) -> DataFrame:
    """Newest-wins merge: per key the row greatest by ``order`` over both sides.

    Unlike :func:`upsert` the result does not depend on which side arrives
    first, so feeds can be merged in any order and any split into batches.
    """
    both = target.unionByName(source.select(*target.columns))
    return newest_per_key(both, keys, order, target.columns, deal_by)
