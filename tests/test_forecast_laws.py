"""Replays, backtests, revisions and the streamed refresh against ticks run by hand."""

import datetime as dt
import threading
import time

import pytest
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.functions.timecols import SLOT_MICROS
from gridcast.functions.window import forecast_window
from gridcast.operators.align import history_rows
from gridcast.plans import forecast
from gridcast.plans.store import append_to_day_table, read_day_table
from gridcast.plans.tick import empty_state, run_tick
from gridcast.session import in_parallel
from gridcast.sources.tables import read_table
from test_tick import AS_OF, SLOT, tables


@pytest.fixture(scope="module")
def two_regions(spark, sf0001, tmp_path_factory):
    """The tables of two regions, whose readings cover the last three weeks."""
    folder = str(tmp_path_factory.mktemp("two-regions"))
    recent = F.col("ts") > F.lit("2025-11-10").cast("timestamp")
    regions = [r.region for r in read_table(spark, sf0001, "load_readings").where(recent).groupBy("region").count().orderBy(F.desc("count"), "region").limit(3).collect()][1:]
    for name in ("load_readings", "weather_readings", "published_forecasts", "model_registry", "run_log", "region_info"):
        rows = read_table(spark, sf0001, name)
        if "readings" in name:
            rows = rows.where(recent)
        if "region" in rows.columns:
            rows = rows.where(F.col("region").isin(regions))
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def keyed(rows):
    return {(r.region, r.ts): r.load for r in rows.select("region", "ts", "load").collect()}


def test_revisions_compare_with_the_stored_forecast(spark, two_regions):
    new, stored = keyed(forecast.horizon_demand_scoring(spark, two_regions)), keyed(read_table(spark, two_regions, "published_forecasts"))
    want = {}
    for key, load in new.items():
        if stored.get(key) is not None:
            want.setdefault(key[0], []).append(load - stored[key])
    found = {r.region: r for r in forecast.forecast_revisions(spark, two_regions).collect()}
    assert set(found) == set(want) and want
    for region, d in want.items():
        r, sizes = found[region], [abs(x) for x in d]
        assert (r.n, r.max_abs_revision) == (len(d), pytest.approx(max(sizes)))
        assert (r.mean_abs_revision, r.mean_revision) == (pytest.approx(sum(sizes) / len(d)), pytest.approx(sum(d) / len(d)))


def test_pooled_model_forecasts_all_regions(spark):
    cd, ct = tables(spark, AS_OF, regions=(1, 2, 30), null_region=4)
    forecasts = []
    for _ in range(2):
        state = empty_state(spark, "pooled")
        built = run_tick(spark, state, cd, ct, through=1)
        forecasts.append(keyed(forecast.pooled_tick(spark, state, built)))
        assert keyed(state.read_forecasts(spark)) == forecasts[-1]
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 72
    actual = keyed(tables(spark, AS_OF + 24 * SLOT, regions=(1, 2, 30))[0])
    for region in (1, 2, 30):
        rows = [(load, actual[key]) for key, load in forecasts[0].items() if key[0] == str(region)]
        assert all(1000 * region - 200 <= load <= 1000 * region + 200 for load, _ in rows)
        assert sum(abs(a - b) for a, b in rows) < sum(abs(1000 * region - b) for _, b in rows)


def test_readers_of_a_time_range_skip_other_days(spark, tmp_path):
    rows = spark.range(400).select(
        F.timestamp_micros(F.col("id") * 3_600_000_000).alias("ts"), F.lit("1").alias("region"), F.lit(1.0).alias("load"),
        F.col("id").alias("reading_id"), F.lit(None).cast("timestamp").alias("received_at"),
    )
    append_to_day_table(rows, f"{tmp_path}/demand")
    window = forecast_window(10 * 24 * 4 * SLOT_MICROS)
    whole = read_day_table(spark, f"{tmp_path}/demand", schemas.CURRENT_DEMAND)
    pruned = history_rows(read_day_table(spark, f"{tmp_path}/demand", schemas.CURRENT_DEMAND, with_day=True), window)
    assert pruned.count() == history_rows(whole, window).count() == 241
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "1970-01-11" in plan


def test_parallel_jobs_are_bounded_and_keep_their_order(spark):
    running, most, lock = 0, 0, threading.Lock()

    def work(i):
        nonlocal running, most
        with lock:
            running += 1
            most = max(most, running)
        time.sleep(0.01)
        with lock:
            running -= 1
        return i, spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    found = in_parallel(spark, work, range(40), at_once=5)
    assert [i for i, _ in found] == list(range(40)) and most <= 5
    assert 1 < len({pool for _, pool in found}) <= 5
