"""Work per task, and work done once, however large the tables are."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.operators.keys import merge_newest, newest_per_key, upsert
from gridcast.plans.store import merge_into_day_table, replace_partitions
from gridcast.session import PART_BYTES, PART_CONFS, SHUFFLE_PARTS, checkpoint_root, prepare


def readings(spark, n=40):
    return spark.range(n).select(
        F.col("id").alias("reading_id"), F.timestamp_seconds(F.col("id") * 900).alias("ts"), F.lit("a").alias("region"),
        F.lit(1.0).alias("load"), F.timestamp_seconds(F.col("id") * 900).alias("received_at"),
    )


def test_shuffled_rows_are_dealt_to_many_parts(spark):
    prepare(spark)
    newest = newest_per_key(readings(spark), ["region", "ts"])
    assert newest.count() == 40
    assert f", {SHUFFLE_PARTS})" in newest._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("asked, used", [("128m", PART_BYTES), ("1m", 1 << 20)])
def test_a_task_reads_a_small_part(spark, tmp_path, asked, used):
    before = {conf: spark.conf.get(conf) for conf in PART_CONFS}
    rows, path = spark.range(6_000_000).selectExpr("xxhash64(id) AS x"), f"{tmp_path}/t"
    try:
        for conf in PART_CONFS:
            spark.conf.set(conf, asked)
        prepare(spark)
        rows.coalesce(1).write.parquet(path)
        size = sum(f.stat().st_size for f in (tmp_path / "t").glob("*.parquet"))
        assert spark.read.parquet(path).rdd.getNumPartitions() >= size / used > 5
        rows.hint("rebalance").write.parquet(f"{path}-dealt")
        assert len(list((tmp_path / "t-dealt").glob("*.parquet"))) >= size / used
    finally:
        for conf, value in before.items():
            spark.conf.set(conf, value)


def test_regions_are_written_by_the_tasks_that_hold_them(spark, tmp_path):
    rows = readings(spark).select("region", "load").repartition(3)
    replace_partitions(spark, f"{tmp_path}/t", rows, "region", ["a"], rows.schema)
    assert len(list((tmp_path / "t" / "region=a").glob("*.parquet"))) == 3


def test_a_merge_keeps_no_checkpoint(spark, tmp_path):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    rows = readings(spark).select(*schemas.CURRENT_DEMAND.fieldNames())
    before = set(root.glob("rdd-*"))
    for _ in range(2):
        merge_into_day_table(spark, f"{tmp_path}/t", rows, schemas.CURRENT_DEMAND)
    assert spark.read.parquet(f"{tmp_path}/t").count() == 40
    assert set(root.glob("rdd-*")) == before


def test_a_merge_deals_its_rows_once(spark):
    stored = spark.createDataFrame([("d", "a", 1), ("d", "b", 1), ("d", None, 1)], "day string, region string, load int")
    rows = spark.createDataFrame([("d", "a", 2), ("d", None, 2), ("e", "a", 2)], stored.schema)
    merged = upsert(stored, rows, ["region"], "day")
    wanted = [("d", None, 1), ("d", None, 2), ("d", "a", 2), ("d", "b", 1), ("e", "a", 2)]
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(wanted, key=str)
    newest = merge_newest(stored, rows, ["region"], ["load"], "day")
    assert sorted(map(tuple, newest.collect()), key=str) == sorted(wanted[1:], key=str)
    for df in (merged, newest):
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
        assert plan.count("Exchange hashpartitioning") == 1
