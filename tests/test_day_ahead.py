"""Day-ahead forecasts against the six-hour forecast and against lags looked up by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.plans.day_ahead import forecast_ahead, with_predicted_lags
from gridcast.plans.tick import empty_state, run_tick
from gridcast.schemas import LAGS
from test_tick import AS_OF, DAYS, load_value, tables


def test_day_ahead_feeds_on_its_own_predictions(spark):
    cd, ct = tables(spark, AS_OF, null_region=4)
    rows = {(r.region, r.lead): r for r in forecast_ahead(spark, cd, ct).collect()}
    assert set(rows) == {(region, lead) for region in "123" for lead in range(1, 97)}
    six_hours = run_tick(spark, empty_state(spark, "by-hand"), cd, ct, through=3)
    near = {(r.region, r.ts): r.load for r in six_hours.predictions.collect()}
    assert near == {(r.region, r.ts): r.load for r in rows.values() if r.lead <= 24}
    labels = {r.region: (r.label_min, r.label_max) for r in six_hours.training.collect()}
    slots = DAYS * 96
    error = 0.0
    for (region, lead), r in rows.items():
        earlier = rows[region, lead - 24].load if lead > 24 else load_value(int(region), slots + lead - 24)
        assert r.lag24 == pytest.approx(earlier, rel=1e-12)
        assert labels[region][0] <= r.load <= labels[region][1]
        error += abs(r.load - load_value(int(region), slots + lead))
    assert error < sum(abs(1000 * int(region) - load_value(int(region), slots + lead)) for region, lead in rows)


def test_only_lags_on_predicted_slots_change(spark):
    at = lambda i: dt.datetime(2024, 1, 1) + i * dt.timedelta(minutes=15)
    horizon = spark.createDataFrame(
        [(region, at(i), *[-float(k) for k in LAGS]) for region in "ab" for i in range(48, 72)],
        ["region", "ts", *[f"lag{k}" for k in LAGS]],
    )
    predictions = spark.createDataFrame([("a", at(i), float(i)) for i in range(48)], "region string, ts timestamp, load double")
    found = with_predicted_lags(horizon, predictions).collect()
    assert len(found) == 48
    for r in found:
        i = (r.ts - at(0)) // dt.timedelta(minutes=15)
        for k in LAGS:
            assert r[f"lag{k}"] == (i - k if r.region == "a" and 0 <= i - k < 48 else -k)


def test_nothing_to_forecast_from(spark):
    cd, ct = tables(spark, AS_OF, regions=(1,))
    blank = cd.withColumn("load", F.lit(None).cast("double"))
    assert forecast_ahead(spark, blank, ct).count() == 0
