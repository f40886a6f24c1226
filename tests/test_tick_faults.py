"""A tick under another local time zone, with an unreadable model, and for chosen regions."""

import time

import pytest
from pyspark.sql import functions as F

from gridcast.functions.window import forecast_window
from gridcast.plans import forecast
from gridcast.operators import forest
from gridcast.plans.tick import open_state, run_tick
from gridcast.sources.seeds import LOAD_SEED, WEATHER_SEED, parse_seed, read_seed_text
from gridcast.sources.tables import exists


def published(state, spark):
    return {(r.region, r.ts_us): r.load for r in state.read_forecasts(spark).select("region", F.unix_micros("ts").alias("ts_us"), "load").collect()}


def test_tick_isolates_a_broken_model_and_ignores_the_local_zone(spark, sf0001, monkeypatch):
    cd, ct = forecast.stored_inputs(spark, sf0001)
    state = open_state(spark, sf0001, "faults")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        load_model = forest.predict_rows
        broken = []

        def fail_once(paths, rows, carried=()):  # the first region's model can't be read
            broken[:] = broken or list(paths.values())[:1]
            if broken[0] in paths.values():
                raise OSError("unreadable model " + "x" * 5000)
            return load_model(paths, rows, carried)

        monkeypatch.setattr(forest, "predict_rows", fail_once)
        result = run_tick(spark, state, cd, ct)
    finally:
        monkeypatch.setenv("TZ", "UTC")
        time.tzset()
    assert len(result.scored) == len(result.trained) - 1
    log = state.read_run_log(spark).where((F.unix_micros("ts") == result.window.score_start_us) & (F.col("step") == 3))
    failed = log.where("success_flag = -1").collect()
    assert any(len(r.error_message) > 5000 for r in failed)

    before = published(state, spark)
    monkeypatch.setattr(forest, "predict_rows", load_model)
    again = run_tick(spark, state, cd, ct, regions=result.scored[:1])
    assert again.regions == result.scored[:1]
    after = published(state, spark)
    assert after == before  # the same forecasts for the region, and nothing else touched


def test_a_horizon_may_not_exceed_the_smallest_lag():
    with pytest.raises(ValueError):
        forecast_window(0, horizon_minutes=375)


def test_paths_with_a_scheme(spark, tmp_path):
    spark.range(3).write.parquet(f"file://{tmp_path}/t")
    assert exists(spark, f"file://{tmp_path}/t")
    assert not exists(spark, f"file://{tmp_path}/other")


def test_seed_files_with_either_line_end(spark, tmp_path):
    # Seed lines made up for this test, among them a flag that no integer holds.
    (tmp_path / "load_history.tsv").write_bytes(b"2024-01-01 00:00:00\t1\t5.5\r\n2024-01-01 00:15:00\t1\t\r\n")
    (tmp_path / "weather_history.tsv").write_bytes(b"2024-01-01 00:00:00\t1\t40.1\t0\n2024-01-01 01:00:00\t1\t40.1\t99999999999\n")
    load, bad = parse_seed(read_seed_text(spark, f"{tmp_path}/load_history.tsv"), LOAD_SEED)
    assert sorted(r.load or 0 for r in load.collect()) == [0, 5.5] and bad.count() == 0
    weather, bad = parse_seed(read_seed_text(spark, f"{tmp_path}/weather_history.tsv"), WEATHER_SEED)
    assert [r.flag for r in weather.collect()] == [0]
    assert [r.reason for r in bad.collect()] == ["malformed"]
