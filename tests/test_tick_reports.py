"""Jobs that run a tick to learn more than its forecasts."""

from gridcast.plans import forecast


def test_scenarios_shift_the_temperature_alone(spark, sf0001):
    rows = forecast.temperature_scenario_forecast(spark, sf0001).toPandas()
    plain = forecast.horizon_demand_scoring(spark, sf0001).toPandas()
    unshifted = rows[rows["shift"] == 0][["region", "ts", "load"]]
    key = ["region", "ts"]
    assert unshifted.sort_values(key).values.tolist() == plain[[*key, "load"]].sort_values(key).values.tolist()
    assert (rows.groupby("region").size() == 72).all()
    original = (rows["temperature"] - rows["shift"]).round(6)
    assert (original.groupby([rows["region"], rows["ts"]]).nunique() == 1).all()
    assert rows["load"].notna().all()


def test_steps_of_a_region_follow_each_other(spark, sf0001):
    times = forecast.forecast_tick_timing(spark, sf0001)
    rows = times.orderBy("region", "started_at").collect()
    assert all(r.seconds > 0 and abs(r.budget_share - r.seconds / 900) < 1e-9 for r in rows)
    for one, next_one in zip(rows, rows[1:]):
        assert one.region != next_one.region or one.ended_at <= next_one.started_at
    steps = {}
    for r in rows:
        steps.setdefault(r.region, []).append((r.step_name, r.success_flag))
    complete = [("feature_engineering", 0), ("training", 0), ("predicting", 0), ("publishing", 0)]
    assert complete in steps.values()
    for found in steps.values():
        names = [name for name, _ in found]
        assert found == complete or (found[-1][1] == -1 and names == [name for name, _ in complete][: len(names)])
