"""Hand-worked cases and laws of the operators, on small frames built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.functions.window import forecast_window, from_micros, to_micros
from gridcast.operators.align import densify, impute_seasonal, series_means
from gridcast.operators.features import calendar_features, daypart_flags, derive_features
from gridcast.operators.grid import horizon_grid, time_grid
from gridcast.operators.history import seasonal_lookup, with_jitter
from gridcast.operators.keys import RepeatedKeyError, checked_upsert, merge_newest, newest_per_key
from gridcast.sources.seeds import LOAD_SEED, WEATHER_SEED, parse_seed

T = dt.datetime


def us(*args):
    return to_micros(T(*args))


def bounds(w):
    return {k: v.replace(tzinfo=None) for k, v in w.as_datetimes().items()}


def test_window_cases():
    w = forecast_window(us(2023, 6, 15, 0, 14, 59))
    assert bounds(w) == {
        "start": T(2022, 6, 15), "end": T(2023, 6, 15),
        "score_start": T(2023, 6, 15, 0, 15), "score_end": T(2023, 6, 15, 6, 0),
    }
    assert w.n_slots == 35065 and w.horizon_slots == 24
    leap = forecast_window(us(2024, 2, 29, 10, 37, 45))
    assert bounds(leap)["start"] == T(2023, 2, 28, 10, 30)
    assert bounds(leap)["end"] == T(2024, 2, 29, 10, 30)
    assert leap.n_slots == 35161


def test_grid_is_complete_and_unique(spark):
    w = forecast_window(us(2023, 6, 15, 0, 14, 59))
    regions = spark.createDataFrame([("a",), ("b",)], "region string")
    g = time_grid(regions, w)
    stats = g.groupBy("region").agg(
        F.count("*").alias("n"), F.countDistinct("ts").alias("d"), F.sum(F.col("is_horizon").cast("int")).alias("h"),
        F.max("slot_no").alias("m"),
    ).collect()
    assert {(r["n"], r["d"], r["h"], r["m"]) for r in stats} == {(35065, 35065, 24, 35065)}
    h = horizon_grid(regions, w).where(F.col("region") == "a").orderBy("ts").collect()
    assert [r["lead"] for r in h] == list(range(1, 25))


def _alignment_case(spark, extra_temperature=False):
    day = (2024, 1, 10)
    demand = [
        (T(*day, 0, 15), 10.0), (T(*day, 0, 30), 11.0), (T(*day, 1, 0), 20.0), (T(*day, 1, 15), None),
        (T(*day, 1, 37), 99.0), (T(*day, 1, 45), 23.0), (T(*day, 2, 0), 30.0), (T(*day, 2, 15), 31.0),
    ]
    temps = [(T(*day, 0, 0), 5.0), (T(*day, 1, 0), 6.0), (T(*day, 2, 0), 8.0)]
    if extra_temperature:
        temps.append((T(*day, 1, 30), 7.0))
    cd = spark.createDataFrame([(t, "r", v) for t, v in demand], "ts timestamp, region string, load double")
    ct = spark.createDataFrame([(t, "r", v) for t, v in temps], "ts timestamp, region string, temperature double")
    # A window from 00:15 to 02:15 with a three-slot horizon.
    from gridcast.functions.window import ForecastWindow

    w = ForecastWindow(us(*day, 0, 15), us(*day, 2, 15), us(*day, 2, 30), us(*day, 3, 0))
    regions = spark.createDataFrame([("r",)], "region string")
    return densify(cd, ct, regions, w)


def test_alignment_case(spark):
    rows = {r["ts"].strftime("%H:%M"): (r["load"], r["temperature"]) for r in _alignment_case(spark).collect()}
    assert rows == {
        "00:15": (None, None), "00:30": (None, None), "00:45": (None, None),
        "01:00": (20.0, 6.0), "01:15": (None, 6.0), "01:30": (None, None), "01:45": (23.0, 6.0),
        "02:00": (30.0, 8.0), "02:15": (31.0, 8.0), "02:30": (None, 8.0), "02:45": (None, 8.0),
        "03:00": (None, None),
    }
    means = series_means(_alignment_case(spark)).first()
    assert means["mean_load"] == pytest.approx(26.0)
    assert means["mean_temperature"] == pytest.approx(50 / 7)


def test_two_temperatures_in_one_hour_fail_the_region(spark):
    assert {r["conflict"] for r in _alignment_case(spark, extra_temperature=True).collect()} == {True}
    assert {r["conflict"] for r in _alignment_case(spark).collect()} == {False}


def test_imputation_does_not_chain(spark):
    values = [10.0, None, None, 40.0, None, None]
    df = spark.createDataFrame(
        [("r", T(2024, 1, 1) + dt.timedelta(minutes=15 * i), v, None) for i, v in enumerate(values)],
        "region string, ts timestamp, load double, temperature double",
    )
    out = impute_seasonal(df, period=2).orderBy("ts").collect()
    assert [r["load"] for r in out] == [10.0, 25.0, 10.0, 40.0, 25.0, 40.0]
    assert [r["load_source"] for r in out] == ["observed", "mean", "day_before", "observed", "mean", "day_before"]
    assert {r["temperature"] for r in out} == {None}
    assert {r["temperature_source"] for r in out} == {"none"}


def test_lags_trend_and_fourier(spark):
    n = 200
    df = spark.range(1, n + 1).select(
        F.lit("r").alias("region"),
        F.timestamp_micros(F.lit(us(2024, 1, 8)) + (F.col("id") - 1) * F.lit(900_000_000)).alias("ts"),
        F.col("id").cast("double").alias("load"),
        F.lit(1.0).alias("temperature"),
    )
    out = {r["load"]: r for r in derive_features(df).collect()}
    assert out[100.0]["lag24"] == 76.0 and out[100.0]["lag96"] == 4.0
    assert out[96.0]["lag96"] is None and out[97.0]["lag96"] == 1.0
    row25 = out[25.0]  # Monday, t = 1
    assert row25["linear_trend"] == pytest.approx(1 / 365.25)
    assert row25["wd_cos1"] == pytest.approx(math.cos(2 * math.pi / 365.25))
    assert row25["wd_sin2"] == pytest.approx(math.sin(4 * math.pi / 365.25))
    assert row25["wk_cos1"] == 0 and row25["weekend"] == 0
    assert out[24.0]["linear_trend"] == 0 and out[24.0]["wd_cos1"] == 1.0


def test_calendar_cases(spark):
    times = [T(2024, 1, 6, 8, 0), T(2024, 1, 7, 18, 45), T(2024, 1, 8, 4, 45), T(2024, 1, 8, 19, 0)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    cols = ["hourofday", "dayinweek", "monofyear", "weekend", "businesstime", "ismorning"]
    got = [tuple(r[c] for c in cols) for r in daypart_flags(calendar_features(df)).orderBy("ts").collect()]
    assert got == [(8, 7, 1, 1, 1, 1), (18, 1, 1, 1, 1, 0), (4, 2, 1, 0, 0, 0), (19, 2, 1, 0, 0, 0)]


def test_upsert_case_and_idempotence(spark):
    schema = "k string, v double"
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], schema)
    source = spark.createDataFrame([("b", 20.0), ("c", None), ("d", 4.0)], schema)
    once = checked_upsert(target, source, ["k"])
    assert sorted(once.collect()) == sorted(
        spark.createDataFrame([("a", 1.0), ("b", 20.0), ("c", None), ("d", 4.0)], schema).collect()
    )
    assert sorted(checked_upsert(once, source, ["k"]).collect()) == sorted(once.collect())
    repeated = spark.createDataFrame([("b", 1.0), ("b", 2.0)], schema)
    with pytest.raises(RepeatedKeyError):
        checked_upsert(target, repeated, ["k"])


def test_newest_wins_in_any_order_and_split(spark):
    rows = [
        (1, T(2024, 1, 1), "r", 1.0, T(2024, 1, 1, 0, 15)),
        (2, T(2024, 1, 1), "r", None, T(2024, 1, 1, 3, 0)),
        (3, T(2024, 1, 1), "r", 5.0, T(2024, 1, 1, 3, 0)),
        (3, T(2024, 1, 1), "r", 5.0, T(2024, 1, 1, 3, 0)),
        (4, T(2024, 1, 1, 0, 15), "r", 7.0, T(2024, 1, 1, 0, 30)),
    ]
    df = spark.createDataFrame(rows, schemas.LOAD_READINGS)
    whole = newest_per_key(df, ["region", "ts"]).collect()
    # Reading 3 ties on arrival time with reading 2 and wins on the larger id.
    assert sorted((r["reading_id"], r["load"]) for r in whole) == [(3, 5.0), (4, 7.0)]
    first = newest_per_key(df.where("reading_id >= 3"), ["region", "ts"])
    second = df.where("reading_id < 3")
    merged = merge_newest(first, second, ["region", "ts"]).collect()
    assert sorted(merged) == sorted(whole)
    again = merge_newest(newest_per_key(df, ["region", "ts"]), df, ["region", "ts"]).collect()
    assert sorted(again) == sorted(whole)


def test_seasonal_lookup_dates(spark):
    profile = spark.createDataFrame(
        [("r", T(2024, 3, 1), 1.0), ("r", T(2024, 2, 29), 2.0), ("r", T(2024, 1, 1), 3.0)],
        "region string, ts timestamp, load double",
    )
    targets = spark.createDataFrame(
        [("r", T(2023, 2, 28)), ("r", T(2024, 2, 28)), ("r", T(2024, 2, 29)), ("r", T(2024, 12, 31))],
        "region string, ts timestamp",
    )
    got = {r["ts"].date(): (r["load"], r["profile_ts"].date()) for r in seasonal_lookup(targets, profile).collect()}
    assert got == {
        dt.date(2023, 2, 28): (1.0, dt.date(2024, 3, 1)),
        dt.date(2024, 2, 28): (2.0, dt.date(2024, 2, 29)),
        dt.date(2024, 2, 29): (2.0, dt.date(2024, 2, 29)),
        dt.date(2024, 12, 31): (3.0, dt.date(2024, 1, 1)),
    }
    repeated = profile.unionByName(
        spark.createDataFrame([("r", T(2025, 3, 1), 9.0)], "region string, ts timestamp, load double")
    )
    with pytest.raises(RepeatedKeyError):
        seasonal_lookup(targets, repeated)


def test_jitter_laws(spark):
    n = 20_000
    df = spark.range(n).select(
        F.concat(F.lit("r"), (F.col("id") % 7).cast("string")).alias("region"),
        F.timestamp_micros(F.lit(us(2024, 1, 1)) + F.col("id") * F.lit(900_000_000)).alias("ts"),
        F.when(F.col("id") % 100 == 0, F.lit(None)).otherwise(F.lit(1000.0)).alias("load"),
    )
    out = with_jitter(df, "load", "jittered")
    rows = out.collect()
    values = [r["jittered"] for r in rows if r["load"] is not None]
    assert all(r["jittered"] is None for r in rows if r["load"] is None)
    assert min(values) >= 949.9 and max(values) <= 1059.9
    shuffled = with_jitter(df.repartition(5, "ts").orderBy(F.desc("ts")), "load", "jittered")
    assert sorted(shuffled.collect()) == sorted(rows)
    # Chi-square test of uniformity over 20 equal bins of the factor range.
    bins = [0] * 20
    for v in values:
        bins[min(19, int((v / 1000 - 0.9499) / (1.0599 - 0.9499) * 20))] += 1
    expected = len(values) / 20
    chi2 = sum((b - expected) ** 2 / expected for b in bins)
    assert chi2 < 43.8  # 0.1% critical value with 19 degrees of freedom


def test_seed_parse_lf_and_crlf(spark):
    # Made-up seed lines: two good ones, a repeated key, and malformed forms.
    body = [
        "2024-02-28 00:00:00\t410001\t1500.5",
        "2024-02-28 00:15:00\t410001\t",
        "2024-02-28 00:30:00\t410001\t1.0",
        "2024-02-28 00:30:00\t410001\t2.0",
        "02/28/2024 00:45\t410001\t3.0",
        "2024-02-28 01:00:00\t410001\tn/a",
        "2024-02-28 01:15:00\t410001\t1,5",
        "2024-02-28 01:30:00\t410001",
        "",
    ]
    def lines(eol):
        return spark.createDataFrame(
            [(i + 1, "load_history.tsv", t + (eol if t else "")) for i, t in enumerate(body)], schemas.SEED_LINES
        )

    seeds = {}
    for eol in ("", "\r"):
        seed, quarantine = parse_seed(lines(eol), LOAD_SEED)
        seeds[eol] = sorted(seed.collect())
        reasons = sorted((r["line_id"], r["reason"]) for r in quarantine.collect())
        assert reasons == [(3, "duplicate_key"), (4, "duplicate_key"), (5, "malformed"), (6, "malformed"),
                           (7, "malformed"), (8, "malformed")]
    assert seeds[""] == seeds["\r"]
    assert [(r["line_id"], r["load"]) for r in seeds[""]] == [(1, 1500.5), (2, None)]
    weather = spark.createDataFrame(
        [(1, "weather_history.tsv", "2024-02-28 00:00:00\t410001\t30.5\t0"),
         (2, "weather_history.tsv", "2024-02-28 01:00:00\t410001\t31.5\t"),
         (3, "weather_history.tsv", "2024-02-28 02:00:00\t410001\t\t2")],
        schemas.SEED_LINES,
    )
    seed, quarantine = parse_seed(weather, WEATHER_SEED)
    assert sorted((r["line_id"], r["temperature"], r["flag"]) for r in seed.collect()) == [(1, 30.5, 0), (3, None, 2)]
    assert [r["line_id"] for r in quarantine.collect()] == [2]


def test_feature_plan_stays_in_the_jvm_and_partitions_windows(spark, odd_dir):
    from gridcast.plans.grid import features_of, window_inputs

    plan = features_of(window_inputs(spark, odd_dir))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "windowspecdefinition(" in line:
            assert "windowspecdefinition(region" in line, line
    assert plan.count("REPARTITION_BY_COL") == 1


def test_replacing_regions_clears_an_empty_build(spark, tmp_path):
    from gridcast.plans.store import replace_partitions

    schema = schemas._schema(("region", schemas.STR), ("ts", schemas.TS), ("v", schemas.DBL))
    path = str(tmp_path / "table")
    first = spark.createDataFrame(
        [("a", T(2024, 1, 1), 1.0), ("b", T(2024, 1, 1), 2.0), ("c d", T(2024, 1, 1), 3.0)], schema
    )
    replace_partitions(spark, path, first, "region", ["a", "b", "c d"], schema)
    second = spark.createDataFrame([("a", T(2024, 1, 2), 10.0)], schema)
    replace_partitions(spark, path, second, "region", ["a", "c d"], schema)
    got = sorted((r["region"], r["v"]) for r in spark.read.schema(schema).parquet(path).collect())
    assert got == [("a", 10.0), ("b", 2.0)]
