"""A deployment set up from two history files. All lines are made up for the tests."""

import datetime as dt
import math

from gridcast.functions.window import to_micros
from gridcast.plans.install import first_forecast, install

AS_OF = dt.datetime(2025, 6, 1, 0, 7, tzinfo=dt.timezone.utc)
FIRST, DAYS = dt.datetime(2024, 2, 20), 12


def history_files(folder):
    """Regions A and B of 12 days; C has two temperatures in one hour, D no load at all."""
    loads, temperatures = [], []
    for i in range(DAYS * 96):
        ts = FIRST + dt.timedelta(minutes=15 * i)
        for region, size in (("A", 100), ("B", 5000), ("C", 10)):
            loads.append(f"{ts}\t{region}\t{size * (2 + math.sin(2 * math.pi * i / 96)):.1f}\r")
        loads.append(f"{ts}\tD\t\r")
        if i % 4 == 0:
            temperatures += [f"{ts}\t{region}\t{50 + i % 24}.5\t0" for region in "ABCD"]
    temperatures.append(f"{FIRST + dt.timedelta(days=3, minutes=30)}\tC\t51.0\t2")
    loads += ["n/a\tA\t7\r", f"{FIRST}\tB\t1.0\r", f"{FIRST}\tA\t1,5\r", ""]
    (folder / "loads.txt").write_text("\n".join(loads) + "\n", newline="")
    (folder / "temperatures.txt").write_text("\n".join(temperatures) + "\n", newline="")
    return f"{folder}/loads.txt", f"{folder}/temperatures.txt"


def test_installation_from_files(spark, tmp_path):
    files = history_files(tmp_path)
    state, result = install(spark, *files, AS_OF)
    found = sorted(map(tuple, result.predictions.collect()))
    # From the slot after the last stored one, six hours for each region that can be forecast.
    start = dt.datetime(2025, 6, 1, 0, 15)
    assert [(r, ts) for r, ts, _ in found] == [(r, start + dt.timedelta(minutes=15 * i)) for r in "AB" for i in range(24)]
    assert all(size <= load <= 3 * size for r, _, load in found for size in [{"A": 100, "B": 5000}[r]])
    published = state.read_forecasts(spark).select("region", "ts", "load")
    assert sorted(map(tuple, published.collect())) == found
    assert {r.region for r in state.read_registry(spark).collect()} == {"A", "B"}
    log = {(r.step, r.region): r.success_flag for r in state.read_run_log(spark).collect()}
    assert log == {(1, "A"): 0, (1, "B"): 0, (1, "C"): -1, (1, "D"): 0, (2, "A"): 0, (2, "B"): 0, (2, "D"): -1, (3, "A"): 0, (3, "B"): 0}
    assert result.window.end_us == to_micros(AS_OF.replace(minute=0))
    assert sorted(map(tuple, first_forecast(spark, *files, AS_OF).collect())) == found


def test_installation_from_empty_files(spark, tmp_path):
    for name in ("loads", "temperatures"):
        (tmp_path / name).write_text("")
    state, result = install(spark, f"{tmp_path}/loads", f"{tmp_path}/temperatures", AS_OF)
    assert result.regions == [] and state.read_forecasts(spark).count() == 0
    assert first_forecast(spark, f"{tmp_path}/loads", f"{tmp_path}/temperatures", AS_OF).count() == 0
