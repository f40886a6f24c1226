"""One forecast tick over the given tables, checked against its laws."""

import math
import os

from pyspark.sql import functions as F

from conftest import data_root
from gridcast.functions.timecols import micros_lit
from gridcast.plans.forecast import tick_over
from gridcast.sources.tables import read_table


def test_tick_laws_on_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    state, result = tick_over(spark, data_dir, "laws")
    preds = result.predictions.collect()
    labels = {r["region"]: (r["label_min"], r["label_max"]) for r in result.training.collect()}
    per_region = {}
    for p in preds:
        per_region[p["region"]] = per_region.get(p["region"], 0) + 1
        lo, hi = labels[p["region"]]
        assert math.isfinite(p["load"]) and lo <= p["load"] <= hi
    assert set(per_region.values()) == {24}
    step3_ok = {r[2] for r in result.log_rows if r[0] == 3 and r[4] == 0}
    assert step3_ok == set(per_region)

    stored = {(r["ts"], r["region"]): r["load"] for r in read_table(spark, data_dir, "published_forecasts").collect()}
    published = state.read_forecasts(spark)
    assert published.groupBy("ts", "region").count().where(F.col("count") > 1).count() == 0
    after = {(r["ts"], r["region"]): r["load"] for r in published.collect()}
    predicted = {(p["ts"], p["region"]): p["load"] for p in preds}
    assert set(after) == set(stored) | set(predicted)
    for key, value in after.items():
        assert value == (predicted[key] if key in predicted else stored[key])
    start = micros_lit(result.window.score_start_us)
    registry = state.read_registry(spark).where(F.col("start_time") == start)
    assert {r["region"] for r in registry.collect()} == set(per_region)
