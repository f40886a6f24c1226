"""Tables on disk: Parquet folders written and merged with plain Spark writes.

* Current feed tables are partitioned by day (``day`` = ``yyyy-MM-dd`` of
  ``ts``). A merge rewrites only the days a batch touches, using dynamic
  partition overwrite; the merged rows are written to a folder of their own first,
  so that the rewrite never reads the files it replaces.
* Tables rebuilt by a tick (features, forecasts, registry, run log) are
  written as a new folder per write. Rows that a write keeps are copied from
  the previous folder, so a failed region keeps its rows and nothing is
  deleted.

Writes assume a single writer per table and are not atomic across
partitions; users with a transactional catalog can use ``DataFrame.mergeInto``
instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridcast.functions.window import DAY
from gridcast.operators.keys import merge_newest, newest_per_key, upsert
from gridcast.session import checkpoint_root, new_run_folder
from gridcast.sources.tables import exists, read_parquet


def day_of(ts: str = "ts"):
    return F.date_format(F.col(ts), "yyyy-MM-dd")


def with_partition(schema: StructType, part: str = DAY) -> StructType:
    return StructType(list(schema.fields) + [StructField(part, StringType(), True)])


# Smaller by a quarter to a third than Spark's usual codec, at the same speed.
CODEC = "zstd"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_day_table(spark: SparkSession, path: str, schema: StructType, with_day: bool = False) -> DataFrame:
    """Read a day-partitioned table back with its declared columns.

    ``with_day`` keeps the day too, by which readers of a time range skip other days.
    """
    table = read_parquet(spark, path, with_partition(schema))
    return table if with_day else table.select(*schema.fieldNames())


def append_to_day_table(rows: DataFrame, path: str, ts: str = "ts") -> None:
    """Add rows that are known to be new."""
    rows.withColumn(DAY, day_of(ts)).write.mode("append").partitionBy(DAY).parquet(path)


def merge_into_day_table(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    schema: StructType,
    keys: Sequence[str] = ("region", "ts"),
    order: Sequence[str] | None = ("received_at", "reading_id"),
    ts: str = "ts",
) -> None:
    """Merge ``batch`` into the day-partitioned table at ``path``.

    With ``order`` the merge is newest-wins (per key the row greatest by
    ``order`` over both sides), so merging the same batch again, or batches in
    another order, gives the same table. With ``order=None`` it is an upsert:
    the batch row replaces the stored row, NULLs included. Only the days
    present in the batch are read and rewritten. Rows are dealt by day, which all rows of a
    key share, so one shuffle serves both the merge and the write.
    """
    checkpoint_root(spark)
    rows = batch.select(*schema.fieldNames()).withColumn(DAY, day_of(ts))
    if not exists(spark, path):
        first = newest_per_key(rows, keys, order, rows.columns, DAY) if order else rows.hint("rebalance", DAY)
        write_table(first, path, [DAY])
        return
    days = [r[0] for r in rows.select(DAY).distinct().collect()]
    if not days:
        return
    stored = read_parquet(spark, path, with_partition(schema)).where(F.col(DAY).isin(days))
    merged = merge_newest(stored, rows, keys, order, DAY) if order else upsert(stored, rows, keys, DAY)
    # As Parquet they are computed once and stay small; a checkpoint computes them twice and keeps whole rows.
    aside = new_run_folder(spark, "merged")
    write_table(merged, aside, [DAY])
    # A file holds rows of one day, so they go into the table as they are read.
    write_partitions(read_parquet(spark, aside, merged.schema), path, DAY)


def write_partitions(df: DataFrame, path: str, part: str, **options: str) -> None:
    """Replace the partitions present in ``df``, written by the tasks that hold them; other partitions stay."""
    (
        df.write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", compression=CODEC, **options)
        .partitionBy(part)
        .parquet(path)
    )


def copy_as_day_table(df: DataFrame, path: str, ts: str = "ts") -> None:
    """Write a table once as a day-partitioned copy (the starting state of a run)."""
    write_table(df.withColumn(DAY, day_of(ts)).hint("rebalance", DAY), path, [DAY])


def partition_folder(spark: SparkSession, path: str, part: str, value: str) -> str:
    """The folder of one value of a partition column, escaped as Spark writes it."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{path}/{part}={utils.escapePathName(value)}"


def replace_partitions(
    spark: SparkSession, path: str, rows: DataFrame, part: str, values: Sequence[str], schema: StructType, **options: str
) -> None:
    """Replace the partitions ``values`` of ``part`` with ``rows``, which are dealt to tasks by ``part`` already.

    Partitions holding new rows are overwritten dynamically; a listed value
    without new rows is cleared explicitly (an empty overwrite of its folder),
    since a dynamic overwrite only touches the partitions it writes. ``options`` go to
    the Parquet writer.
    """
    seen = Observation(f"partitions-{uuid.uuid4().hex[:8]}")
    write_partitions(rows.observe(seen, F.collect_set(part).alias("values")), path, part, **options)
    present = set(seen.get["values"] or [])
    others = [f for f in schema.fieldNames() if f != part]
    empty = spark.createDataFrame([], StructType([schema[f] for f in others]))
    for value in values:
        if value not in present:
            empty.write.mode("overwrite").parquet(partition_folder(spark, path, part, value))
