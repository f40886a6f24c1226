"""The forecast tick end to end on a generated periodic series.

For region r and slot i the load is 1000 r + 200 sin(2 pi i / 96); the
temperature is an hourly daily wave running six hours past the last slot.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.functions.window import to_micros
from gridcast.plans.tick import empty_state, run_tick

SLOT = 900_000_000
HOUR = 3_600_000_000
AS_OF = to_micros(dt.datetime(2024, 1, 15, 12, 15))
DAYS = 14


def load_value(r, i):
    return 1000.0 * r + 200.0 * math.sin(2 * math.pi * i / 96)


def tables(spark, last_us, regions=(1, 2, 3), null_region=None):
    first = AS_OF - DAYS * 96 * SLOT
    n = (last_us - first) // SLOT + 1
    slots = spark.range(n).select((F.lit(first) + F.col("id") * F.lit(SLOT)).alias("us"), F.col("id").alias("i"))
    rid = F.col("r")
    keys = spark.createDataFrame([(r,) for r in regions], "r int")
    demand = slots.crossJoin(keys).select(
        F.timestamp_micros("us").alias("ts"),
        rid.cast("string").alias("region"),
        (F.lit(1000.0) * rid + F.lit(200.0) * F.sin(F.lit(2 * math.pi / 96) * F.col("i"))).alias("load"),
    )
    if null_region is not None:
        demand = demand.unionByName(
            slots.select(F.timestamp_micros("us").alias("ts"), F.lit(str(null_region)).alias("region"),
                         F.lit(None).cast("double").alias("load"))
        )
    hours = spark.range((last_us + 6 * HOUR - first) // HOUR + 1).select(
        (F.lit(first) + F.col("id") * F.lit(HOUR)).alias("us"), F.col("id").alias("h")
    )
    all_regions = list(regions) + ([null_region] if null_region is not None else [])
    temperature = hours.crossJoin(spark.createDataFrame([(r,) for r in all_regions], "r int")).select(
        F.timestamp_micros("us").alias("ts"), rid.cast("string").alias("region"),
        (F.lit(50.0) + F.lit(10.0) * F.sin(F.lit(2 * math.pi / 24) * F.col("h"))).alias("temperature"),
    )
    return demand.checkpoint(), temperature.checkpoint()


def test_tick_rerun_and_failing_region(spark):
    state = empty_state(spark, "tick-test")
    cd, ct = tables(spark, AS_OF, null_region=4)
    first = run_tick(spark, state, cd, ct)
    preds = first.predictions.collect()
    assert len(preds) == 72 and {p["region"] for p in preds} == {"1", "2", "3"}
    labels = {r["region"]: (r["label_min"], r["label_max"]) for r in first.training.collect()}
    for p in preds:
        lo, hi = labels[p["region"]]
        assert math.isfinite(p["load"]) and lo <= p["load"] <= hi
    log = [(r[0], r[2], r[4]) for r in first.log_rows]
    assert sorted(x for x in log if x[1] != "4") == sorted((s, str(r), 0) for s in (1, 2, 3) for r in (1, 2, 3))
    assert sorted(x for x in log if x[1] == "4") == [(1, "4", 0), (2, "4", -1)]
    # Error against the true future values, and against the series mean.
    base = AS_OF - DAYS * 96 * SLOT
    err, err_mean = 0.0, 0.0
    for p in preds:
        us = to_micros(p["ts"])
        actual = load_value(int(p["region"]), (us - base) // SLOT)
        err += abs(p["load"] - actual)
        err_mean += abs(1000.0 * int(p["region"]) - actual)
    assert err < err_mean
    assert len(state.read_registry(spark).collect()) == 3

    # One slot later: the newest run wins the 23 shared slots and adds one.
    cd2, ct2 = tables(spark, AS_OF + SLOT, null_region=4)
    second = run_tick(spark, state, cd2, ct2)
    assert len(second.predictions.collect()) == 72
    per_region = state.read_forecasts(spark).groupBy("region").count().collect()
    assert sorted((r["region"], r["count"]) for r in per_region) == [("1", 25), ("2", 25), ("3", 25)]
    versions = state.read_registry(spark).groupBy("region").count().collect()
    assert sorted((r["region"], r["count"]) for r in versions) == [("1", 2), ("2", 2), ("3", 2)]
    stored = {(r["region"], r["ts"]): r["load"] for r in state.read_forecasts(spark).collect()}
    for p in second.predictions.collect():
        assert stored[(p["region"], p["ts"])] == pytest.approx(p["load"])
    assert state.read_run_log(spark).count() == 2 * len(first.log_rows)

    # Rerunning the same tick gives the same forecasts and only adds log rows.
    again = run_tick(spark, state, cd2, ct2)
    a = sorted((r["region"], r["ts"], r["load"]) for r in again.predictions.collect())
    b = sorted((r["region"], r["ts"], r["load"]) for r in second.predictions.collect())
    assert a == b
    assert state.read_registry(spark).count() == 6


def test_failed_region_keeps_its_features(spark):
    state = empty_state(spark, "replace-test")
    cd, ct = tables(spark, AS_OF)
    run_tick(spark, state, cd, ct, as_of_us=AS_OF - SLOT, through=1)
    # A second temperature row in the last hour makes region 2 fail the next build.
    extra = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 12, 30), "2", 99.0)], "ts timestamp, region string, temperature double"
    )
    later = run_tick(spark, state, cd, ct.unionByName(extra), as_of_us=AS_OF, through=1)
    assert later.built == ["1", "3"]
    ends = state.read_features(spark).groupBy("region", "built_end").count().collect()
    first_end = dt.datetime(2024, 1, 15, 12, 0)
    second_end = dt.datetime(2024, 1, 15, 12, 15)
    assert sorted((r["region"], r["built_end"], r["count"]) for r in ends) == [
        ("1", second_end, 35065), ("2", first_end, 35065), ("3", second_end, 35065)
    ]
    assert [(r[0], r[2], r[4]) for r in later.log_rows if r[2] == "2"] == [(1, "2", -1)]
