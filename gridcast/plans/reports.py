"""Reports over the feeds, the current tables, the published forecasts, the model
registry and the run log.

Every report is a grouped aggregation planned with partial aggregation before
its shuffle; none collects a group into one task. A reading is a distinct
reading id: exact repeats of a row count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.timecols import (
    SLOT_MICROS,
    hour_of_day,
    on_grid,
    seconds_between,
    slots_between,
)
from gridcast.functions.window import window_from_data
from gridcast.operators.grid import horizon_grid, regions_of
from gridcast.operators.keys import region_codes
from gridcast.plans.feeds import (
    CURRENT_DEMAND_SQL,
    current_demand,
    screened_load,
    screened_weather,
)
from gridcast.session import new_run_folder, prepare
from gridcast.sources.tables import read_table

# Readings that arrive more than this many minutes after their slot are late.
LATE_MINUTES = 75
# Slots that a model version forecasts, from its start_time on.
FORECAST_SLOTS = 24
# Relative rank error of the approximate percentiles (1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def _readings(valid: DataFrame) -> DataFrame:
    """One row per distinct reading id with its number of copies."""
    others = [c for c in valid.columns if c not in ("region", "reading_id")]
    return valid.groupBy("region", "reading_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(c).alias(c) for c in others]
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region of the valid load feed: rows, readings, NULLs, off-grid, multi-reported
    and late readings, the on-grid span and the slots in it never reported."""
    prepare(spark)
    readings = _readings(screened_load(spark, data_dir)[0])
    late = F.unix_micros("received_at") - F.unix_micros("ts") > F.lit(LATE_MINUTES * 60_000_000)
    per_key = readings.groupBy("region", "ts").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("load").isNull().cast("long")).alias("nulls"),
        F.sum(late.cast("long")).alias("late"),
    )
    grid = on_grid("ts")
    out = per_key.groupBy("region").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("readings").alias("n_readings"),
        F.sum("nulls").alias("n_null_load"),
        F.sum(F.when(~grid, F.col("readings")).otherwise(0)).alias("n_off_grid"),
        F.sum((F.col("readings") >= 2).cast("long")).alias("n_multi_slots"),
        F.sum("late").alias("n_late"),
        F.min(F.when(grid, F.col("ts"))).alias("first_slot"),
        F.max(F.when(grid, F.col("ts"))).alias("last_slot"),
        F.sum(grid.cast("long")).alias("_on_grid_keys"),
    )
    missing = slots_between("last_slot", "first_slot") + 1 - F.col("_on_grid_keys")
    return out.withColumn("n_missing_slots", F.coalesce(missing, F.lit(0).cast("long"))).drop("_on_grid_keys")


def weather_feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region of the valid temperature feed: readings, NULLs, off-hour and
    multi-reported hours, forecast readings, the on-hour span and its missing hours."""
    prepare(spark)
    readings = _readings(screened_weather(spark, data_dir)[0])
    per_key = readings.groupBy("region", "ts").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("temperature").isNull().cast("long")).alias("nulls"),
        F.sum((F.col("flag") == 1).cast("long")).alias("forecasts"),
    )
    hourly = on_grid("ts", 60)
    out = per_key.groupBy("region").agg(
        F.sum("readings").alias("n_readings"),
        F.sum("nulls").alias("n_null_temperature"),
        F.sum(F.when(~hourly, F.col("readings")).otherwise(0)).alias("n_off_hour"),
        F.sum((F.col("readings") >= 2).cast("long")).alias("n_multi_hours"),
        F.sum("forecasts").alias("n_forecast"),
        F.min(F.when(hourly, F.col("ts"))).alias("first_hour"),
        F.max(F.when(hourly, F.col("ts"))).alias("last_hour"),
        F.sum(hourly.cast("long")).alias("_on_hour_keys"),
    )
    missing = slots_between("last_hour", "first_hour", 60) + 1 - F.col("_on_hour_keys")
    return out.withColumn("n_missing_hours", F.coalesce(missing, F.lit(0).cast("long"))).drop("_on_hour_keys")


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: approximate median, 95th and 99th percentile of arrival delay
    (seconds), with the exact count and maximum."""
    prepare(spark)
    readings = screened_load(spark, data_dir)[0].dropDuplicates(["reading_id"])
    delay = readings.select("region", seconds_between("received_at", "ts").alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = delay.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("delay").alias("max_delay")
    )
    return out.select(
        "region", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"), "max_delay",
    )


def load_distribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region of the current demand table: approximate 5th, 50th and 95th
    percentiles of load, with exact count, minimum and maximum."""
    loads = current_demand(spark, data_dir).where(F.col("load").isNotNull())
    q = F.percentile_approx("load", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    out = loads.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.min("load").alias("min_load"), F.max("load").alias("max_load"),
        q.alias("_q"),
    )
    return out.select(
        "region", "n", "min_load", "max_load",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
    )


def late_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots whose readings carry at least two different loads (NULL is a value of
    its own), with the first and the final report."""
    prepare(spark)
    readings = screened_load(spark, data_dir)[0].dropDuplicates(["reading_id"])
    order = F.struct("received_at", "reading_id")
    out = readings.groupBy("region", "ts").agg(
        F.count(F.lit(1)).alias("n_reports"),
        (F.countDistinct("load") + F.max(F.col("load").isNull()).cast("long")).alias("_n_values"),
        F.min_by(F.struct("load", "received_at"), order).alias("_first"),
        F.max_by(F.struct("load", "received_at"), order).alias("_final"),
    )
    return out.where(F.col("_n_values") >= 2).select(
        "region", "ts", "n_reports",
        F.col("_first.load").alias("first_load"), F.col("_first.received_at").alias("first_received"),
        F.col("_final.load").alias("final_load"), F.col("_final.received_at").alias("final_received"),
    )


# ---- published forecasts against actuals ------------------------------------


def forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published forecasts joined to current demand on region and exact ts, both non-NULL."""
    fc = read_table(spark, data_dir, "published_forecasts").where(F.col("load").isNotNull())
    cd = current_demand(spark, data_dir).where(F.col("load").isNotNull())
    return fc.withColumnRenamed("load", "forecast").join(
        cd.select("region", "ts", F.col("load").alias("actual")), ["region", "ts"], "inner"
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: pairs, mean absolute error, bias and mean absolute percentage error."""
    err = F.col("forecast") - F.col("actual")
    return forecast_pairs(spark, data_dir).groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))).alias("mape"),
    )


def forecast_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per region and UTC hour of day."""
    err = F.abs(F.col("forecast") - F.col("actual"))
    pairs = forecast_pairs(spark, data_dir).withColumn("hourofday", hour_of_day("ts"))
    return pairs.groupBy("region", "hourofday").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"), F.max(err).alias("max_abs_error")
    )


def forecast_skill_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error against that of a flat forecast at the region's window mean."""
    prepare(spark)
    cd = current_demand(spark, data_dir)
    w = window_from_data(cd)
    means = (
        cd.where(F.col("ts").between(w.start(), w.end()) & F.col("load").isNotNull())
        .groupBy("region")
        .agg(F.avg("load").alias("m"))
    )
    pairs = forecast_pairs(spark, data_dir).join(means, "region", "inner")
    out = pairs.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("m") - F.col("actual"))).alias("mae_mean"),
    )
    return out.withColumn(
        "skill", F.when(F.col("mae_mean") != 0, 1 - F.col("mae_forecast") / F.col("mae_mean"))
    )


def published_forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region of current demand: how many of the 24 horizon slots are published."""
    prepare(spark)
    cd = current_demand(spark, data_dir)
    w = window_from_data(cd)
    fc = read_table(spark, data_dir, "published_forecasts")
    slots = horizon_grid(regions_of(cd), w)
    marked = slots.join(
        fc.select("region", "ts", F.lit(True).alias("_p"), F.col("load").isNotNull().alias("_nn")),
        ["region", "ts"], "left",
    )
    counts = marked.groupBy("region").agg(
        F.sum(F.coalesce(F.col("_p").cast("int"), F.lit(0))).cast("int").alias("n_present"),
        F.sum(F.coalesce(F.col("_nn").cast("int"), F.lit(0))).cast("int").alias("n_non_null"),
    )
    last = fc.groupBy("region").agg(F.max("ts").alias("last_published_ts"))
    return counts.join(last, "region", "left").select(
        "region", "n_present", "n_non_null", (F.col("n_non_null") == w.horizon_slots).alias("complete"),
        "last_published_ts",
    )


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region dimension keyed by the feeds' region text, marking regions with readings."""
    prepare(spark)
    info = read_table(spark, data_dir, "region_info")
    with_readings = regions_of(current_demand(spark, data_dir)).select("region", F.lit(True).alias("_r"))
    keyed = info.select(F.col("region_id").cast("string").alias("region"), "*")
    return keyed.join(with_readings, "region", "left").select(
        "region", "region_id", "name", "latitude", "longitude",
        F.coalesce(F.col("_r"), F.lit(False)).alias("has_readings"),
    )


# ---- model registry and run log -----------------------------------------------


def model_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: stored versions, their span, ticks in it without a version, longest path."""
    prepare(spark)
    reg = read_table(spark, data_dir, "model_registry")
    out = reg.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.countDistinct("start_time").alias("_distinct"),
        F.max(F.length("model_path")).alias("longest_path"),
    )
    ticks = slots_between("last_start", "first_start") + 1
    return out.withColumn("n_missing", ticks - F.col("_distinct")).select(
        "region", "n_versions", "first_start", "last_start", "n_missing", "longest_path"
    )


def stale_model_report(spark: SparkSession, data_dir: str, ticks: int = 4) -> DataFrame:
    """Regions whose newest model, at the main or the standby site, is over ``ticks`` old or missing.

    A forecast looks up the model of exactly its window, so these regions are about to fail.
    """
    prepare(spark)
    demand = current_demand(spark, data_dir)
    start = window_from_data(demand).score_start()
    sites = [
        regions_of(demand)
        .join(read_table(spark, data_dir, table).groupBy("region").agg(F.max("start_time").alias("newest_start")), "region", "left")
        .select(F.lit(site).alias("site"), "region", "newest_start")
        for site, table in (("main", "model_registry"), ("standby", "standby_model_registry"))
    ]
    age = F.floor((F.unix_micros(start) - F.unix_micros("newest_start")) / SLOT_MICROS)
    return (
        sites[0].unionByName(sites[1]).withColumn("age_ticks", age)
        .where(F.col("age_ticks").isNull() | (F.col("age_ticks") > ticks))
    )


def current_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the model registry without expired versions: region, start_time, model_path.

    A version has expired when all slots that it forecasts lie before the newest
    start_time of all regions; each region keeps its newest version, however old. The
    paths of stored models that no kept version uses are written beside the registry, as
    ``unused_models``, for whoever owns that storage to delete; this job deletes nothing.
    """
    prepare(spark)
    registry = read_table(spark, data_dir, "model_registry").select("region", "start_time", "model_path").distinct()
    newest = registry.groupBy("region").agg(F.max("start_time").alias("newest"))
    last_slot = F.col("start_time") + F.expr(f"INTERVAL {15 * (FORECAST_SLOTS - 1)} MINUTES")
    kept = (
        registry.join(newest, "region")
        .crossJoin(newest.agg(F.max("newest").alias("latest")))  # one row
        .where((last_slot >= F.col("latest")) | (F.col("start_time") == F.col("newest")))
        .select("region", "start_time", "model_path")
    )
    folder = new_run_folder(spark, "model-cleanup")
    kept.write.parquet(f"{folder}/model_registry")
    kept = spark.read.schema(kept.schema).parquet(f"{folder}/model_registry")
    registry.select("model_path").distinct().join(kept, "model_path", "left_anti").write.parquet(f"{folder}/unused_models")
    return kept


def registry_log_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks where a stored model has no successful training step, or the reverse."""
    prepare(spark)
    reg = read_table(spark, data_dir, "model_registry").select(
        "region", F.col("start_time").alias("tick"), F.lit(True).alias("_model")
    ).distinct()
    log = read_table(spark, data_dir, "run_log").where(F.col("step") == 2)
    trained = log.groupBy("region", F.col("ts").alias("tick")).agg(
        F.max(F.coalesce(F.col("success_flag") == 0, F.lit(False))).alias("_trained")
    )
    both = reg.join(trained, ["region", "tick"], "full")
    has_model = F.coalesce(F.col("_model"), F.lit(False))
    ok = F.coalesce(F.col("_trained"), F.lit(False))
    issue = F.when(has_model & ~ok, F.lit("model_without_success")).when(
        ok & ~has_model, F.lit("success_without_model")
    )
    return both.select("region", "tick", issue.alias("issue")).where(F.col("issue").isNotNull())


def _with_step_names(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    steps = read_table(spark, data_dir, "run_steps")
    return df.join(steps, "step", "left")


def run_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and step: runs, failures, cut-off runs and the latest failure."""
    prepare(spark)
    log = read_table(spark, data_dir, "run_log")
    failed = F.col("success_flag") == -1
    last = F.max_by(
        F.struct("ts", "run_ts", "error_message"), F.when(failed, F.struct("run_ts", "ts"))
    )
    out = log.groupBy("region", "step").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum(F.coalesce(failed, F.lit(False)).cast("long")).alias("n_failed"),
        F.sum(F.col("success_flag").isNull().cast("long")).alias("n_unknown"),
        last.alias("_last"),
        F.max(failed).alias("_any"),
    )
    any_failed = F.coalesce(F.col("_any"), F.lit(False))
    return _with_step_names(spark, data_dir, out).select(
        "region", "step", "step_name", "n_runs", "n_failed", "n_unknown",
        F.when(any_failed, F.col("_last.ts")).alias("last_failure_ts"),
        F.when(any_failed, F.col("_last.run_ts")).alias("last_failure_run_ts"),
        F.when(any_failed, F.col("_last.error_message")).alias("last_failure_message"),
    )


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every region and step, the outcome of its most recent run."""
    prepare(spark)
    log = read_table(spark, data_dir, "run_log")
    latest = log.groupBy("region", "step").agg(
        F.max_by(F.struct("ts", "run_ts", "success_flag", "error_message"), F.struct("run_ts", "ts")).alias("_r")
    )
    return _with_step_names(spark, data_dir, latest).select(
        "region", "step", "step_name", F.col("_r.ts").alias("ts"), F.col("_r.run_ts").alias("run_ts"),
        F.col("_r.success_flag").alias("success_flag"), F.col("_r.error_message").alias("error_message"),
    )


def consecutive_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive 15-minute ticks in which a region's step kept failing."""
    prepare(spark)
    log = read_table(spark, data_dir, "run_log")
    outcome = log.groupBy("region", "step", "ts").agg(
        F.max_by("success_flag", "run_ts").alias("outcome")
    )
    failing = outcome.where(F.col("outcome") == -1)
    w = Window.partitionBy("region", "step").orderBy("ts")
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))
    starts = failing.withColumn(
        "_new", F.when(gap == F.lit(SLOT_MICROS), 0).otherwise(1)
    ).withColumn("_streak", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("region", "step", "_streak").agg(
        F.min("ts").alias("streak_start"), F.max("ts").alias("streak_end"),
        F.count(F.lit(1)).alias("n_ticks"),
    ).drop("_streak")


# ---- SQL of the same reports ---------------------------------------------------

_VALID_LOAD = """(SELECT DISTINCT * FROM load_readings WHERE ts IS NOT NULL
  AND region IN (SELECT CAST(region_id AS VARCHAR) FROM region_info WHERE region_id IS NOT NULL))"""
_VALID_LOAD_ROWS = """(SELECT * FROM load_readings WHERE ts IS NOT NULL
  AND region IN (SELECT CAST(region_id AS VARCHAR) FROM region_info WHERE region_id IS NOT NULL))"""
_VALID_WEATHER = """(SELECT DISTINCT * FROM weather_readings WHERE ts IS NOT NULL
  AND region IN (SELECT CAST(region_id AS VARCHAR) FROM region_info WHERE region_id IS NOT NULL))"""

FEED_QUALITY_REPORT_SQL = f"""
WITH r AS {_VALID_LOAD},
rows AS (SELECT region, count(*) AS n_rows FROM {_VALID_LOAD_ROWS} GROUP BY region),
k AS (SELECT region, ts, count(*) AS readings FROM r GROUP BY region, ts),
og AS (SELECT region, ts FROM k WHERE epoch_us(ts) % 900000000 = 0),
span AS (SELECT region, min(ts) AS first_slot, max(ts) AS last_slot, count(*) AS keys FROM og GROUP BY region),
agg AS (
  SELECT region, count(*) AS n_readings, count(*) FILTER (WHERE load IS NULL) AS n_null_load,
         count(*) FILTER (WHERE epoch_us(ts) % 900000000 <> 0) AS n_off_grid,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > CAST(75 AS BIGINT) * 60000000) AS n_late
  FROM r GROUP BY region
),
multi AS (SELECT region, count(*) FILTER (WHERE readings >= 2) AS n_multi_slots FROM k GROUP BY region)
SELECT agg.region, rows.n_rows, n_readings, n_null_load, n_off_grid, n_multi_slots, n_late,
       timezone('UTC', first_slot) AS first_slot, timezone('UTC', last_slot) AS last_slot,
       coalesce(CAST((epoch_us(last_slot) - epoch_us(first_slot)) // 900000000 + 1 - keys AS BIGINT), 0) AS n_missing_slots
FROM agg JOIN rows USING (region) JOIN multi USING (region) LEFT JOIN span USING (region)
"""

WEATHER_FEED_QUALITY_REPORT_SQL = f"""
WITH r AS {_VALID_WEATHER},
k AS (SELECT region, ts, count(*) AS readings FROM r GROUP BY region, ts),
oh AS (SELECT region, ts FROM k WHERE epoch_us(ts) % 3600000000 = 0),
span AS (SELECT region, min(ts) AS first_hour, max(ts) AS last_hour, count(*) AS keys FROM oh GROUP BY region),
agg AS (
  SELECT region, count(*) AS n_readings, count(*) FILTER (WHERE temperature IS NULL) AS n_null_temperature,
         count(*) FILTER (WHERE epoch_us(ts) % 3600000000 <> 0) AS n_off_hour,
         count(*) FILTER (WHERE flag = 1) AS n_forecast
  FROM r GROUP BY region
),
multi AS (SELECT region, count(*) FILTER (WHERE readings >= 2) AS n_multi_hours FROM k GROUP BY region)
SELECT agg.region, n_readings, n_null_temperature, n_off_hour, n_multi_hours, n_forecast,
       timezone('UTC', first_hour) AS first_hour, timezone('UTC', last_hour) AS last_hour,
       coalesce(CAST((epoch_us(last_hour) - epoch_us(first_hour)) // 3600000000 + 1 - keys AS BIGINT), 0) AS n_missing_hours
FROM agg JOIN multi USING (region) LEFT JOIN span USING (region)
"""

LATE_CORRECTION_AUDIT_SQL = f"""
WITH r AS {_VALID_LOAD},
k AS (
  SELECT region, ts, count(*) AS n_reports,
         count(DISTINCT load) + max(CASE WHEN load IS NULL THEN 1 ELSE 0 END) AS n_values,
         arg_min_null(load, (received_at, reading_id)) AS first_load, min(received_at) AS first_received,
         arg_max_null(load, (received_at, reading_id)) AS final_load, max(received_at) AS final_received
  FROM r GROUP BY region, ts
)
SELECT region, timezone('UTC', ts) AS ts, n_reports, first_load, timezone('UTC', first_received) AS first_received,
       final_load, timezone('UTC', final_received) AS final_received
FROM k WHERE n_values >= 2
"""

_PAIRS = f"""
cd AS ({CURRENT_DEMAND_SQL}),
pairs AS (
  SELECT f.region, timezone('UTC', f.ts) AS ts, f.load AS forecast, cd.load AS actual
  FROM published_forecasts f JOIN cd ON f.region = cd.region AND timezone('UTC', f.ts) = cd.ts
  WHERE f.load IS NOT NULL AND cd.load IS NOT NULL
)"""

FORECAST_ACCURACY_SQL = f"""
WITH {_PAIRS}
SELECT region, count(*) AS n, avg(abs(forecast - actual)) AS mae, avg(forecast - actual) AS bias,
       avg(CASE WHEN actual <> 0 THEN abs(forecast - actual) / abs(actual) END) AS mape
FROM pairs GROUP BY region
"""

FORECAST_ERROR_BY_HOUR_SQL = f"""
WITH {_PAIRS}
SELECT region, CAST(hour(ts) AS INTEGER) AS hourofday, count(*) AS n, avg(abs(forecast - actual)) AS mae,
       max(abs(forecast - actual)) AS max_abs_error
FROM pairs GROUP BY region, hour(ts)
"""

FORECAST_SKILL_VS_MEAN_SQL = f"""
WITH {_PAIRS},
e AS (SELECT date_trunc('hour', max(ts)) + to_minutes(CAST((minute(max(ts)) // 15) * 15 AS INTEGER)) AS e FROM cd),
m AS (SELECT region, avg(load) AS m FROM cd, e WHERE ts BETWEEN e.e - INTERVAL 1 YEAR AND e.e AND load IS NOT NULL
      GROUP BY region),
s AS (SELECT region, count(*) AS n, avg(abs(forecast - actual)) AS mae_forecast, avg(abs(m - actual)) AS mae_mean
      FROM pairs JOIN m USING (region) GROUP BY region)
SELECT *, CASE WHEN mae_mean <> 0 THEN 1 - mae_forecast / mae_mean END AS skill FROM s
"""

PUBLISHED_FORECAST_COVERAGE_SQL = f"""
WITH cd AS ({CURRENT_DEMAND_SQL}),
e AS (SELECT date_trunc('hour', max(ts)) + to_minutes(CAST((minute(max(ts)) // 15) * 15 AS INTEGER)) AS e FROM cd),
slots AS (SELECT region, unnest(generate_series(e + INTERVAL 15 MINUTE, e + INTERVAL 6 HOUR, INTERVAL 15 MINUTE)) AS ts
          FROM (SELECT DISTINCT region FROM cd) CROSS JOIN e),
f AS (SELECT region, timezone('UTC', ts) AS ts, load FROM published_forecasts),
c AS (SELECT s.region, CAST(count(f.ts) AS INTEGER) AS n_present, CAST(count(f.load) AS INTEGER) AS n_non_null
      FROM slots s LEFT JOIN f ON s.region = f.region AND s.ts = f.ts GROUP BY s.region)
SELECT c.region, n_present, n_non_null, n_non_null = 24 AS complete, l.last_published_ts
FROM c LEFT JOIN (SELECT region, max(ts) AS last_published_ts FROM f GROUP BY region) l USING (region)
"""

REGION_DIMENSION_SQL = f"""
WITH cd AS ({CURRENT_DEMAND_SQL})
SELECT CAST(region_id AS VARCHAR) AS region, region_id, name, latitude, longitude,
       CAST(region_id AS VARCHAR) IN (SELECT region FROM cd) AS has_readings
FROM region_info
"""

MODEL_VERSION_SUMMARY_SQL = """
SELECT region, count(*) AS n_versions, timezone('UTC', min(start_time)) AS first_start,
       timezone('UTC', max(start_time)) AS last_start,
       CAST((epoch_us(max(start_time)) - epoch_us(min(start_time))) // 900000000 + 1 - count(DISTINCT start_time) AS BIGINT) AS n_missing,
       CAST(max(length(model_path)) AS INTEGER) AS longest_path
FROM model_registry GROUP BY region
"""

REGISTRY_LOG_CONSISTENCY_SQL = """
WITH m AS (SELECT DISTINCT region, start_time AS tick FROM model_registry),
t AS (SELECT region, ts AS tick, bool_or(coalesce(success_flag = 0, false)) AS ok FROM run_log WHERE step = 2 GROUP BY 1, 2)
SELECT m.region, timezone('UTC', m.tick) AS tick, 'model_without_success' AS issue
FROM m LEFT JOIN t ON m.region = t.region AND m.tick = t.tick WHERE NOT coalesce(t.ok, false)
UNION ALL
SELECT t.region, timezone('UTC', t.tick), 'success_without_model'
FROM t LEFT JOIN m ON m.region = t.region AND m.tick = t.tick WHERE t.ok AND m.tick IS NULL
"""

RUN_FAILURE_SUMMARY_SQL = """
WITH f AS (
  SELECT region, step, ts, run_ts, error_message,
         row_number() OVER (PARTITION BY region, step ORDER BY run_ts DESC, ts DESC) AS rn
  FROM run_log WHERE success_flag = -1
),
c AS (SELECT region, step, count(*) AS n_runs, count(*) FILTER (WHERE success_flag = -1) AS n_failed,
             count(*) FILTER (WHERE success_flag IS NULL) AS n_unknown FROM run_log GROUP BY region, step)
SELECT c.region, c.step, s.step_name, n_runs, n_failed, n_unknown, timezone('UTC', f.ts) AS last_failure_ts,
       timezone('UTC', f.run_ts) AS last_failure_run_ts, f.error_message AS last_failure_message
FROM c LEFT JOIN f ON c.region = f.region AND c.step = f.step AND f.rn = 1
LEFT JOIN run_steps s ON c.step = s.step
"""

LATEST_RUN_STATUS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY region, step ORDER BY run_ts DESC, ts DESC) AS rn FROM run_log)
SELECT r.region, r.step, s.step_name, timezone('UTC', r.ts) AS ts, timezone('UTC', r.run_ts) AS run_ts,
       r.success_flag, r.error_message
FROM r LEFT JOIN run_steps s ON r.step = s.step WHERE rn = 1
"""

CONSECUTIVE_FAILURE_STREAKS_SQL = """
WITH o AS (SELECT region, step, ts, arg_max(success_flag, run_ts) AS outcome FROM run_log GROUP BY region, step, ts),
f AS (SELECT region, step, ts FROM o WHERE outcome = -1),
g AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) = 900000000 THEN 0 ELSE 1 END AS new
      FROM f WINDOW w AS (PARTITION BY region, step ORDER BY ts)),
s AS (SELECT *, sum(new) OVER (PARTITION BY region, step ORDER BY ts ROWS UNBOUNDED PRECEDING) AS streak FROM g)
SELECT region, step, timezone('UTC', min(ts)) AS streak_start, timezone('UTC', max(ts)) AS streak_end,
       count(*) AS n_ticks
FROM s GROUP BY region, step, streak
"""

CURRENT_MODEL_VERSIONS_SQL = """
SELECT DISTINCT region, timezone('UTC', start_time) AS start_time, model_path FROM model_registry m
WHERE start_time >= (SELECT max(start_time) - INTERVAL 345 MINUTE FROM model_registry)
   OR start_time = (SELECT max(start_time) FROM model_registry n WHERE n.region = m.region)
"""

STALE_MODEL_REPORT_SQL = f"""
WITH cd AS ({CURRENT_DEMAND_SQL}),
start AS (SELECT max((epoch_us(ts) // 900000000 + 1) * 900000000) AS us FROM cd),
versions AS (
  SELECT 'main' AS site, region, start_time FROM model_registry
  UNION ALL SELECT 'standby', region, start_time FROM standby_model_registry
),
newest AS (
  SELECT s.site, r.region, max(v.start_time) AS newest_start
  FROM (SELECT DISTINCT region FROM cd) r CROSS JOIN (VALUES ('main'), ('standby')) s(site)
  LEFT JOIN versions v ON v.site = s.site AND v.region = r.region GROUP BY ALL
)
SELECT site, region, newest_start, (us - epoch_us(newest_start)) // 900000000 AS age_ticks
FROM newest, start WHERE newest_start IS NULL OR (us - epoch_us(newest_start)) // 900000000 > 4
"""
