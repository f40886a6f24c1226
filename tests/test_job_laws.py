"""Jobs without an exact SQL statement, checked against brute force and their laws."""

import math
import os

import numpy as np

from conftest import data_root
from gridcast.plans import feeds, history, reports
from oracle import duck


def _rank_ok(values, q, v, slack=0.01):
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    at_most = np.searchsorted(values, v, side="right")
    return abs(at_most - math.ceil(q * n)) <= slack * n and v in set(values.tolist())


def test_arrival_delay_quantiles_by_rank(spark):
    odd = os.path.join(data_root(), "odd")
    got = reports.arrival_delay_quantiles(spark, odd).toPandas().set_index("region")
    raw = duck(odd, """
        SELECT region, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM (
          SELECT DISTINCT * FROM load_readings WHERE ts IS NOT NULL
            AND region IN (SELECT CAST(region_id AS VARCHAR) FROM region_info))""")
    assert set(got.index) == set(raw.region)
    for region, part in raw.groupby("region"):
        row = got.loc[region]
        assert row["n"] == len(part) and row["max_delay"] == part.delay.max()
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(part.delay, q, row[col]), (region, col)


def test_load_distribution_quantiles_by_rank(spark):
    odd = os.path.join(data_root(), "odd")
    got = reports.load_distribution_quantiles(spark, odd).toPandas().set_index("region")
    cd = duck(odd, f"SELECT region, load FROM ({feeds.CURRENT_DEMAND_SQL}) WHERE load IS NOT NULL")
    assert set(got.index) == set(cd.region)
    for region, part in cd.groupby("region"):
        row = got.loc[region]
        assert row["n"] == len(part)
        assert row["min_load"] == part.load.min() and row["max_load"] == part.load.max()
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(part.load, q, row[col]), (region, col)


def test_load_jitter_laws(spark):
    odd = os.path.join(data_root(), "odd")
    out = history.load_jitter(spark, odd).toPandas()
    cd = duck(odd, feeds.CURRENT_DEMAND_SQL)
    assert len(out) == len(cd)
    assert out[out.load.isna()].jittered.isna().all()
    big = out[out.load >= 1000]
    ratio = big.jittered / big.load
    assert ratio.min() >= 0.9499 - 0.0001 and ratio.max() <= 1.0599 + 0.0001
    again = history.load_jitter(spark, odd).repartition(3).toPandas()
    key = ["region", "ts"]
    a = out.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert a.jittered.fillna(-1).tolist() == b.jittered.fillna(-1).tolist()


def test_seasonal_jitter_scenario_laws(spark):
    odd = os.path.join(data_root(), "odd")
    scenario = history.seasonal_jitter_scenario(spark, odd).toPandas()
    lookup = history.seasonal_profile_lookup(spark, odd).toPandas()
    merged = scenario.merge(lookup, on=["region", "ts"], suffixes=("", "_profile"))
    assert len(merged) == len(scenario) == len(lookup)
    assert (merged.base_load.fillna(-1) == merged.load_profile.fillna(-1)).all()
    present = merged[merged.base_load.notna() & (merged.base_load.abs() > 100)]
    ratio = present.load / present.base_load
    assert ratio.min() >= 0.9499 - 0.001 and ratio.max() <= 1.0599 + 0.001
