"""Jobs over the standard forecast window: slices, grids, alignment and features.

The standard window is placed on the data: ``as_of`` is the latest time in
the current demand table (CD), so a rerun over the same tables always sees
the same window. The regions are those of CD, not of the region dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timecols import floor_time, hour_floor, micros_lit, minus_one_year, on_grid, slots_between, add_minutes
from gridcast.functions.window import ForecastWindow, window_from_data
from gridcast.operators.align import (
    align_hourly,
    densified_grid,
    history_rows,
    hour_conflicts,
    impute_seasonal,
    series_means,
)
from gridcast.operators.features import (
    calendar_features,
    daypart_flags,
    derive_features,
    fourier_features,
    lag_features,
    linear_trend,
    time_index,
)
from gridcast.operators.grid import horizon_grid, regions_of, time_grid
from gridcast.plans.feeds import (
    CURRENT_DEMAND_SQL,
    CURRENT_TEMPERATURE_SQL,
    current_demand,
    current_demand_of,
    current_temperature,
    screened_load,
    screened_weather,
)
from gridcast.schemas import LAG_COLUMNS
from gridcast.session import prepare
from gridcast.sources.tables import read_table


@dataclass
class WindowInputs:
    cd: DataFrame
    ct: DataFrame
    regions: DataFrame
    window: ForecastWindow


def window_inputs(spark: SparkSession, data_dir: str) -> WindowInputs:
    prepare(spark)
    valid, _ = screened_load(spark, data_dir)
    # The newest rows per key have the same regions and times as all valid ones, which need no ranking.
    return WindowInputs(
        current_demand_of(valid), current_temperature(spark, data_dir), regions_of(valid), window_from_data(valid)
    )


def inputs_from(cd: DataFrame, ct: DataFrame, window: ForecastWindow | None = None) -> WindowInputs:
    return WindowInputs(cd, ct, regions_of(cd), window or window_from_data(cd))


def dense_grid(x: WindowInputs) -> DataFrame:
    return densified_grid(x.cd, x.ct, x.regions, x.window)


def filled_grid(x: WindowInputs) -> DataFrame:
    return impute_seasonal(dense_grid(x))


def features_of(x: WindowInputs) -> DataFrame:
    """The 30-column feature rows of every region that builds."""
    return derive_features(filled_grid(x))


# ---- jobs ---------------------------------------------------------------


def demand_window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current demand inside the standard training window, both ends inclusive,
    off-grid rows and NULL loads kept: ts, region, load."""
    x = window_inputs(spark, data_dir)
    return history_rows(x.cd, x.window).select("ts", "region", "load")


def region_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region's 15-minute slots from the window start to six hours past its end."""
    x = window_inputs(spark, data_dir)
    return time_grid(x.regions, x.window)


def forecast_horizon_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 future slots of each region, with lead 1 to 24."""
    x = window_inputs(spark, data_dir)
    return horizon_grid(x.regions, x.window)


def load_temperature_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history reading and horizon slot paired with the temperature rows of its hour."""
    x = window_inputs(spark, data_dir)
    return align_hourly(x.cd, x.ct, x.regions, x.window)


def demand_grid_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete grid of each region that builds, with aligned load and temperature."""
    return dense_grid(window_inputs(spark, data_dir))


def window_series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's mean load and temperature over the densified window (gap-fill fallbacks)."""
    return series_means(dense_grid(window_inputs(spark, data_dir)))


def seasonal_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled load and temperature of every grid slot, with where each value came from."""
    return filled_grid(window_inputs(spark, data_dir)).select(
        "region", "ts", "load", "temperature", "load_source", "temperature_source"
    )


def load_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven lags (6 to 24 hours) of the gap-filled load."""
    filled = filled_grid(window_inputs(spark, data_dir))
    return lag_features(filled.select("region", "ts", "load")).select("region", "ts", *LAG_COLUMNS)


def window_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row number from the window start and the 6-hourly time index t."""
    grid = dense_grid(window_inputs(spark, data_dir))
    return time_index(grid.select("region", "ts")).select("region", "ts", "row_no", "t")


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour, weekday, month, weekend, business-time and morning flags per grid slot."""
    grid = dense_grid(window_inputs(spark, data_dir)).select("region", "ts")
    return daypart_flags(calendar_features(grid)).select(
        "region", "ts", "hourofday", "dayinweek", "monofyear", "weekend", "businesstime", "ismorning"
    )


def trend_fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend and the weekend/weekday Fourier terms of every grid slot."""
    grid = dense_grid(window_inputs(spark, data_dir)).select("region", "ts")
    terms = fourier_features(linear_trend(calendar_features(time_index(grid))))
    return terms.select(
        "region", "ts", "linear_trend",
        "wk_cos1", "wk_sin1", "wd_cos1", "wd_sin1", "wk_cos2", "wk_sin2", "wd_cos2", "wd_sin2",
    )


def weather_hour_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(region, hour) of the current temperature table holding two or more rows."""
    prepare(spark)
    return hour_conflicts(current_temperature(spark, data_dir))


def latest_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest time in the current demand table and in the current temperature table."""
    prepare(spark)
    d = screened_load(spark, data_dir)[0].agg(F.max("ts").alias("latest_demand_ts"))
    t = screened_weather(spark, data_dir)[0].agg(F.max("ts").alias("latest_temperature_ts"))
    return d.crossJoin(t)


def forecastable_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions present in the current demand table, with their row count and time span."""
    return current_demand(spark, data_dir).groupBy("region").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def slot_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current demand time floored to its slot and hour, marking off-grid readings."""
    cd = current_demand(spark, data_dir)
    return cd.select(
        "region", "ts", floor_time("ts").alias("slot_ts"), hour_floor("ts").alias("hour_ts"),
        on_grid("ts").alias("on_grid"),
    )


def lagging_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions whose series stops at least one slot before the table's latest slot."""
    x = window_inputs(spark, data_dir)
    last = x.cd.groupBy("region").agg(F.max("ts").alias("last_ts"))
    behind = slots_between(micros_lit(x.window.end_us), floor_time("last_ts"))
    return last.select("region", "last_ts", behind.alias("behind_slots")).where(F.col("behind_slots") >= 1)


def temperature_horizon_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, horizon slots whose hour has no temperature row or only NULL ones."""
    x = window_inputs(spark, data_dir)
    slots = horizon_grid(x.regions, x.window).withColumn("hour", hour_floor("ts"))
    hours = x.ct.groupBy("region", hour_floor("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count("temperature").alias("n_value")
    )
    per_slot = slots.join(hours, on=["region", "hour"], how="left")
    counts = per_slot.groupBy("region").agg(
        F.sum(F.col("n").isNull().cast("int")).cast("int").alias("n_no_row"),
        F.sum(((F.col("n") > 0) & (F.col("n_value") == 0)).cast("int")).cast("int").alias("n_null_value"),
    )
    last = x.ct.groupBy("region").agg(F.max("ts").alias("last_temperature_ts"))
    return counts.join(last, on="region", how="left")


def forecast_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training and scoring window of every logged run, recomputed from its run time."""
    prepare(spark)
    runs = read_table(spark, data_dir, "run_log").select("run_ts").where(F.col("run_ts").isNotNull()).distinct()
    end = floor_time("run_ts")
    out = runs.select(
        "run_ts",
        minus_one_year(end).alias("window_start"),
        end.alias("window_end"),
        add_minutes(end, 15).alias("score_start"),
        add_minutes(end, 360).alias("score_end"),
    )
    return out.withColumn("n_slots", slots_between("score_end", "window_start") + 1)


# ---- SQL of the same jobs, for DuckDB over the raw tables ------------------

STANDARD_WINDOW_SQL = f"""
cd AS ({CURRENT_DEMAND_SQL}),
ct AS ({CURRENT_TEMPERATURE_SQL}),
win AS (
  SELECT e - INTERVAL 1 YEAR AS w_start, e AS w_end,
         e + INTERVAL 15 MINUTE AS score_start, e + INTERVAL 6 HOUR AS score_end
  FROM (SELECT date_trunc('hour', max(ts)) + to_minutes(CAST((minute(max(ts)) // 15) * 15 AS INTEGER)) AS e
        FROM cd)
),
regions AS (SELECT DISTINCT region FROM cd)
"""

GRID_SQL = f"""
{STANDARD_WINDOW_SQL},
grid AS (
  SELECT region, unnest(generate_series(w_start, score_end, INTERVAL 15 MINUTE)) AS ts
  FROM regions CROSS JOIN win
),
hist AS (SELECT cd.region, cd.ts, cd.load, false AS is_horizon FROM cd, win WHERE cd.ts BETWEEN w_start AND w_end),
hor AS (
  SELECT region, unnest(generate_series(score_start, score_end, INTERVAL 15 MINUTE)) AS ts,
         CAST(NULL AS DOUBLE) AS load, true AS is_horizon
  FROM regions CROSS JOIN win
),
ctw AS (SELECT ct.region, ct.ts, ct.temperature FROM ct, win WHERE ct.ts BETWEEN w_start AND score_end),
pairs AS (
  SELECT h.region, h.ts, h.load, c.ts AS temperature_ts, c.temperature, h.is_horizon
  FROM (SELECT * FROM hist UNION ALL SELECT * FROM hor) h
  JOIN ctw c ON h.region = c.region AND date_trunc('hour', h.ts) = date_trunc('hour', c.ts)
),
bad AS (SELECT DISTINCT region FROM ctw GROUP BY region, date_trunc('hour', ts) HAVING count(*) >= 2),
dense AS (
  SELECT g.region, g.ts, p.load, p.temperature
  FROM grid g LEFT JOIN pairs p ON g.region = p.region AND g.ts = p.ts
  WHERE g.region NOT IN (SELECT region FROM bad)
),
filled AS (
  SELECT region, ts,
    coalesce(load, lag(load, 96) OVER w, avg(load) OVER (PARTITION BY region)) AS load,
    coalesce(temperature, lag(temperature, 96) OVER w, avg(temperature) OVER (PARTITION BY region)) AS temperature,
    CASE WHEN load IS NOT NULL THEN 'observed' WHEN lag(load, 96) OVER w IS NOT NULL THEN 'day_before'
         WHEN avg(load) OVER (PARTITION BY region) IS NOT NULL THEN 'mean' ELSE 'none' END AS load_source,
    CASE WHEN temperature IS NOT NULL THEN 'observed' WHEN lag(temperature, 96) OVER w IS NOT NULL THEN 'day_before'
         WHEN avg(temperature) OVER (PARTITION BY region) IS NOT NULL THEN 'mean' ELSE 'none' END AS temperature_source
  FROM dense WINDOW w AS (PARTITION BY region ORDER BY ts)
),
feat AS (
  SELECT *,
    hour(ts) AS hourofday, dayofweek(ts) + 1 AS dayinweek, month(ts) AS monofyear,
    CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END AS weekend,
    CASE WHEN hour(ts) BETWEEN 8 AND 18 THEN 1 ELSE 0 END AS businesstime,
    CASE WHEN hour(ts) BETWEEN 5 AND 8 THEN 1 ELSE 0 END AS ismorning,
    (row_number() OVER (PARTITION BY region ORDER BY ts) - 1) // 24 AS t,
    lag(load, 24) OVER w AS lag24, lag(load, 25) OVER w AS lag25, lag(load, 26) OVER w AS lag26,
    lag(load, 27) OVER w AS lag27, lag(load, 28) OVER w AS lag28, lag(load, 31) OVER w AS lag31,
    lag(load, 36) OVER w AS lag36, lag(load, 40) OVER w AS lag40, lag(load, 48) OVER w AS lag48,
    lag(load, 72) OVER w AS lag72, lag(load, 96) OVER w AS lag96
  FROM filled WINDOW w AS (PARTITION BY region ORDER BY ts)
),
features AS (
  SELECT ts, region, load, temperature, lag24, lag25, lag26, lag27, lag28, lag31, lag36, lag40, lag48,
    lag72, lag96, hourofday, dayinweek, monofyear, weekend, businesstime, ismorning,
    CAST(t AS DOUBLE) / 365.25 AS linear_trend,
    cos(2 * pi() * t / 365.25) * weekend AS wk_cos1, sin(2 * pi() * t / 365.25) * weekend AS wk_sin1,
    cos(2 * pi() * t / 365.25) * (1 - weekend) AS wd_cos1, sin(2 * pi() * t / 365.25) * (1 - weekend) AS wd_sin1,
    cos(4 * pi() * t / 365.25) * weekend AS wk_cos2, sin(4 * pi() * t / 365.25) * weekend AS wk_sin2,
    cos(4 * pi() * t / 365.25) * (1 - weekend) AS wd_cos2, sin(4 * pi() * t / 365.25) * (1 - weekend) AS wd_sin2,
    t, row_number() OVER (PARTITION BY region ORDER BY ts) AS row_no
  FROM feat
)
"""

DEMAND_WINDOW_SLICE_SQL = f"""
WITH {STANDARD_WINDOW_SQL}
SELECT cd.ts, cd.region, cd.load FROM cd, win WHERE cd.ts BETWEEN w_start AND w_end
"""

REGION_TIME_GRID_SQL = f"""
WITH {STANDARD_WINDOW_SQL},
g AS (SELECT region, unnest(generate_series(w_start, score_end, INTERVAL 15 MINUTE)) AS ts, score_start
      FROM regions CROSS JOIN win)
SELECT region, ts, row_number() OVER (PARTITION BY region ORDER BY ts) AS slot_no, ts >= score_start AS is_horizon
FROM g
"""

FORECAST_HORIZON_SLOTS_SQL = f"""
WITH {STANDARD_WINDOW_SQL},
g AS (SELECT region, unnest(generate_series(score_start, score_end, INTERVAL 15 MINUTE)) AS ts
      FROM regions CROSS JOIN win)
SELECT region, ts, CAST(row_number() OVER (PARTITION BY region ORDER BY ts) AS INTEGER) AS lead FROM g
"""

LOAD_TEMPERATURE_ALIGNMENT_SQL = f"WITH {GRID_SQL.strip()} SELECT region, ts, load, temperature_ts, temperature, is_horizon FROM pairs"
DEMAND_GRID_DENSIFY_SQL = f"WITH {GRID_SQL.strip()} SELECT region, ts, load, temperature FROM dense"
WINDOW_SERIES_MEANS_SQL = (
    f"WITH {GRID_SQL.strip()} SELECT region, avg(load) AS mean_load, avg(temperature) AS mean_temperature "
    "FROM dense GROUP BY region"
)
SEASONAL_GAP_FILL_SQL = (
    f"WITH {GRID_SQL.strip()} SELECT region, ts, load, temperature, load_source, temperature_source FROM filled"
)
LOAD_LAG_FEATURES_SQL = (
    f"WITH {GRID_SQL.strip()} SELECT region, ts, lag24, lag25, lag26, lag27, lag28, lag31, lag36, lag40, "
    "lag48, lag72, lag96 FROM features"
)
WINDOW_TIME_INDEX_SQL = f"WITH {GRID_SQL.strip()} SELECT region, ts, row_no, t FROM features"
CALENDAR_FEATURES_SQL = (
    f"WITH {GRID_SQL.strip()} SELECT region, ts, hourofday, dayinweek, monofyear, weekend, businesstime, "
    "ismorning FROM features"
)
TREND_FOURIER_TERMS_SQL = (
    f"WITH {GRID_SQL.strip()} SELECT region, ts, linear_trend, wk_cos1, wk_sin1, wd_cos1, wd_sin1, "
    "wk_cos2, wk_sin2, wd_cos2, wd_sin2 FROM features"
)
FEATURE_ROWS_SQL = f"WITH {GRID_SQL.strip()} SELECT * EXCLUDE (t, row_no) FROM features"

WEATHER_HOUR_CONFLICTS_SQL = f"""
WITH ct AS ({CURRENT_TEMPERATURE_SQL})
SELECT region, date_trunc('hour', ts) AS hour, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM ct GROUP BY region, date_trunc('hour', ts) HAVING count(*) >= 2
"""

LATEST_READING_TIME_SQL = f"""
WITH cd AS ({CURRENT_DEMAND_SQL}), ct AS ({CURRENT_TEMPERATURE_SQL})
SELECT (SELECT max(ts) FROM cd) AS latest_demand_ts, (SELECT max(ts) FROM ct) AS latest_temperature_ts
"""

FORECASTABLE_REGIONS_SQL = f"""
WITH cd AS ({CURRENT_DEMAND_SQL})
SELECT region, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM cd GROUP BY region
"""

SLOT_FLOOR_SQL = f"""
WITH cd AS ({CURRENT_DEMAND_SQL}),
f AS (SELECT region, ts,
        date_trunc('hour', ts) + to_minutes(CAST((minute(ts) // 15) * 15 AS INTEGER)) AS slot_ts,
        date_trunc('hour', ts) AS hour_ts FROM cd)
SELECT region, ts, slot_ts, hour_ts, ts = slot_ts AS on_grid FROM f
"""

LAGGING_REGIONS_SQL = f"""
WITH {STANDARD_WINDOW_SQL},
last AS (SELECT region, max(ts) AS last_ts FROM cd GROUP BY region),
b AS (SELECT region, last_ts,
        CAST(floor((epoch(w_end) - epoch(date_trunc('hour', last_ts)
              + to_minutes(CAST((minute(last_ts) // 15) * 15 AS INTEGER)))) / 900) AS BIGINT) AS behind_slots
      FROM last, win)
SELECT * FROM b WHERE behind_slots >= 1
"""

TEMPERATURE_HORIZON_CHECK_SQL = f"""
WITH {STANDARD_WINDOW_SQL},
slots AS (SELECT region, unnest(generate_series(score_start, score_end, INTERVAL 15 MINUTE)) AS ts
          FROM regions CROSS JOIN win),
hours AS (SELECT region, date_trunc('hour', ts) AS hour, count(*) AS n, count(temperature) AS n_value
          FROM ct GROUP BY 1, 2),
per AS (SELECT s.region, h.n, h.n_value FROM slots s LEFT JOIN hours h
        ON s.region = h.region AND date_trunc('hour', s.ts) = h.hour),
c AS (SELECT region, CAST(sum(CASE WHEN n IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS n_no_row,
             CAST(sum(CASE WHEN n > 0 AND n_value = 0 THEN 1 ELSE 0 END) AS INTEGER) AS n_null_value
      FROM per GROUP BY region)
SELECT c.region, n_no_row, n_null_value, l.last_temperature_ts
FROM c LEFT JOIN (SELECT region, max(ts) AS last_temperature_ts FROM ct GROUP BY region) l USING (region)
"""

FORECAST_WINDOW_BOUNDS_SQL = """
WITH r AS (SELECT DISTINCT timezone('UTC', run_ts) AS run_ts FROM run_log WHERE run_ts IS NOT NULL),
e AS (SELECT run_ts, date_trunc('hour', run_ts) + to_minutes(CAST((minute(run_ts) // 15) * 15 AS INTEGER)) AS window_end
      FROM r)
SELECT run_ts, window_end - INTERVAL 1 YEAR AS window_start, window_end,
       window_end + INTERVAL 15 MINUTE AS score_start, window_end + INTERVAL 6 HOUR AS score_end,
       CAST((epoch(window_end + INTERVAL 6 HOUR) - epoch(window_end - INTERVAL 1 YEAR)) // 900 + 1 AS BIGINT) AS n_slots
FROM e
"""
