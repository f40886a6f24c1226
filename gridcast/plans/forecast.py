"""Jobs of the forecast tick and of its parts, each over a data folder.

The jobs that write start from a fresh state folder holding copies of the
stored registry, forecasts and run log; the current demand and temperature
tables are merged from the feeds and written first, so every later step
reads them from disk instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from gridcast import schemas
from gridcast.functions.timecols import SLOT_MICROS
from gridcast.functions.window import forecast_window, latest_micros, slot_sequence
from gridcast.operators.align import by_region, conflicting_regions, impute_seasonal
from gridcast.operators.forest import complete_rows
from gridcast.operators.pooled import fit_pooled, load_levels, predict_pooled
from gridcast.plans.feeds import store_demand, store_temperature
from gridcast.plans.grid import GRID_SQL, STANDARD_WINDOW_SQL, dense_grid, features_of, window_inputs
from gridcast.plans.store import read_day_table
from gridcast.plans.tick import (
    STEP_PUBLISHING,
    ForecastState,
    TickResult,
    log_frame,
    lookup_models,
    open_state,
    publish,
    run_tick,
    score_step,
)
from gridcast.session import prepare
from gridcast.sources.tables import read_table


def stored_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Merge both feeds into current tables on disk and return them."""
    return (
        read_day_table(spark, store_demand(spark, data_dir), schemas.CURRENT_DEMAND, with_day=True),
        read_day_table(spark, store_temperature(spark, data_dir), schemas.CURRENT_TEMPERATURE, with_day=True),
    )


def tick_over(spark: SparkSession, data_dir: str, label: str, through: int = 4) -> tuple[ForecastState, TickResult]:
    cd, ct = stored_inputs(spark, data_dir)
    state = open_state(spark, data_dir, label)
    return state, run_tick(spark, state, cd, ct, through=through)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the 30-column feature table of the standard window, logging step 1."""
    state, _ = tick_over(spark, data_dir, "feature-build", through=1)
    return state.read_features(spark).select(*schemas.FEATURE_COLUMNS)


def training_set_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: complete training rows, dropped incomplete ones, horizon rows, label range."""
    x = window_inputs(spark, data_dir)
    rows = features_of(x)
    start = x.window.score_start()
    complete = F.col("load").isNotNull()
    for c in schemas.PREDICTORS:
        complete = complete & F.col(c).isNotNull()
    train = (F.col("ts") < start) & complete
    return rows.groupBy("region").agg(
        F.sum(train.cast("long")).alias("n_train"),
        F.sum(((F.col("ts") < start) & ~complete).cast("long")).alias("n_dropped"),
        F.sum((F.col("ts") >= start).cast("long")).alias("n_score"),
        F.min(F.when(train, F.col("load"))).alias("label_min"),
        F.max(F.when(train, F.col("load"))).alias("label_max"),
    )


def imputed_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each region's history load was gap-filled rather than observed."""
    x = window_inputs(spark, data_dir)
    hist = impute_seasonal(dense_grid(x)).where(F.col("ts") < x.window.score_start())
    src = F.col("load_source")
    counted = hist.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_history"),
        F.sum((src == "observed").cast("long")).alias("n_observed"),
        F.sum((src == "day_before").cast("long")).alias("n_day_before"),
        F.sum((src == "mean").cast("long")).alias("n_mean"),
        F.sum((src == "none").cast("long")).alias("n_none"),
    )
    return counted.withColumn(
        "share_filled", (F.col("n_day_before") + F.col("n_mean")) / F.col("n_history")
    )


def feature_series_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table one slot early, then rebuild it for the standard window,
    replacing whole regions; failing regions keep their rows."""
    cd, ct = stored_inputs(spark, data_dir)
    state = open_state(spark, data_dir, "feature-replace")
    latest = latest_micros(cd)
    run_tick(spark, state, cd, ct, as_of_us=latest - SLOT_MICROS, through=1)
    run_tick(spark, state, cd, ct, as_of_us=latest, through=1)
    return state.read_features(spark).select("region", "ts", "built_end")


def region_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register one forest per region: region, start_time, model_path,
    n_train_rows, label_min, label_max."""
    _, result = tick_over(spark, data_dir, "training", through=2)
    if result.training is None:
        return spark.createDataFrame(
            [], "region string, start_time timestamp, model_path string, n_train_rows bigint, "
            "label_min double, label_max double",
        )
    return result.training


def _predictions(spark: SparkSession, result: TickResult) -> DataFrame:
    if result.predictions is None:
        return spark.createDataFrame([], "region string, ts timestamp, load double")
    return result.predictions.select("region", "ts", "load")


def horizon_demand_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 horizon predictions of every region scored with its model for this window."""
    _, result = tick_over(spark, data_dir, "scoring", through=3)
    return _predictions(spark, result)


def model_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model version of each region for exactly the standard window."""
    x = window_inputs(spark, data_dir)
    return lookup_models(read_table(spark, data_dir, "model_registry"), x.regions, x.window)


def forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published forecast table after upserting this tick's predictions."""
    state, _ = tick_over(spark, data_dir, "publish", through=4)
    return state.read_forecasts(spark)


def run_outcome_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-log rows one tick appends: one per region and attempted step."""
    _, result = tick_over(spark, data_dir, "logging", through=4)
    return log_frame(spark, result.log_rows)


def chosen_region_forecast(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = ("400001", "410001")
) -> DataFrame:
    """Run the current tick for chosen regions only, for example after a failure.

    The window comes from all regions' demand. Returns the forecast table afterwards,
    with ``rerun`` true for the rows that this run wrote.
    """
    prepare(spark)
    state = open_state(spark, data_dir, "chosen")
    cd, ct = stored_inputs(spark, data_dir)
    result = run_tick(spark, state, cd, ct, regions=regions)
    stored = state.read_forecasts(spark)
    if result.predictions is None:
        return stored.select("ts", "region", "load", F.lit(False).alias("rerun"))
    new = result.predictions.select("ts", "region", F.lit(True).alias("new"))
    return stored.join(new, ["ts", "region"], "left").select(
        "ts", "region", "load", F.coalesce("new", F.lit(False)).alias("rerun")
    )


def forecast_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete tick; returns this tick's published rows: region, ts, load."""
    _, result = tick_over(spark, data_dir, "tick", through=4)
    return _predictions(spark, result)


def pooled_tick(spark: SparkSession, state: ForecastState, result: TickResult) -> DataFrame:
    """Forecast all regions of a tick whose features are built with one model, and publish that."""
    w = result.window
    features = state.read_features(spark).where(F.col("region").isin(result.built))
    train = complete_rows(features.where(F.col("ts") < w.score_start()))
    out = f"{state.root}/pooled"
    load_levels(train).write.parquet(f"{out}/levels")
    levels = spark.read.parquet(f"{out}/levels")
    if levels.isEmpty():
        return spark.createDataFrame([], schemas.PUBLISHED_FORECASTS)
    horizon = features.where(F.col("ts") >= w.score_start())
    predict_pooled(fit_pooled(train, levels), horizon, levels).write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    publish(spark, state, predictions)
    return predictions


def pooled_region_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next six hours of every region, forecast by one model of all regions together: region, ts, load."""
    state, result = tick_over(spark, data_dir, "pooled", through=1)
    return pooled_tick(spark, state, result).select("region", "ts", "load")


def forecast_tick_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each step of one complete tick took, and its share of the time between ticks.

    A row for each region and step that it came to. A step works on all regions
    together, so they share its times.
    """
    _, result = tick_over(spark, data_dir, "timing", through=4)
    times = spark.createDataFrame(
        result.timings, "region string, step int, success_flag int, started_at timestamp, ended_at timestamp"
    )
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    return times.join(read_table(spark, data_dir, "run_steps"), "step", "left").select(
        "region",
        F.when(F.col("step") == STEP_PUBLISHING, "publishing").otherwise(F.col("step_name")).alias("step_name"),
        "success_flag",
        "started_at",
        "ended_at",
        seconds.alias("seconds"),
        (seconds / (SLOT_MICROS / 1e6)).alias("budget_share"),
    )


def temperature_scenario_forecast(
    spark: SparkSession, data_dir: str, shifts: Sequence[int] = (-10, 0, 10)
) -> DataFrame:
    """Each region's forecast if the coming hours were colder or warmer by ``shifts`` degrees.

    Models are trained on unchanged history and nothing is published. Returns region,
    ts, shift, temperature (shift included) and load (the prediction).
    """
    state, result = tick_over(spark, data_dir, "scenario", through=2)
    shifted = lambda horizon: horizon.withColumn("shift", F.explode(F.array(*map(F.lit, shifts)))).withColumn(
        "temperature", F.col("temperature") + F.col("shift")
    )
    carried = [StructField("shift", IntegerType()), StructField("temperature", DoubleType())]
    score_step(spark, state, result, shifted, carried)
    if result.predictions is None:
        return spark.createDataFrame([], "region string, ts timestamp, shift int, temperature double, load double")
    return result.predictions.select("region", "ts", "shift", "temperature", "load")


def expected_feature_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which build each row of the replaced feature table must come from: region, ts, built_end.

    Follows from the readings alone, so it checks ``feature_series_replace`` without its
    table: a region has the slots of the newest build that none of its temperatures foils.
    """
    x = window_inputs(spark, data_dir)
    latest = latest_micros(x.cd)
    windows = [forecast_window(latest - SLOT_MICROS), forecast_window(latest)]
    builds = [
        x.regions.join(conflicting_regions(x.ct, w), "region", "left_anti").select("region", w.end().alias("built_end"))
        for w in windows
    ]
    newest = builds[0].unionByName(builds[1]).groupBy("region").agg(F.max("built_end").alias("built_end"))
    earlier, later = (slot_sequence(w, w.start_us, w.score_end_us) for w in windows)
    slots = F.when(F.col("built_end") == windows[1].end(), later).otherwise(earlier)
    return by_region(newest, x.regions).select("region", F.explode(slots).alias("ts"), "built_end")


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much this tick's forecast revises the stored one, per region."""
    _, result = tick_over(spark, data_dir, "revisions", through=3)
    stored = read_table(spark, data_dir, "published_forecasts").where(F.col("load").isNotNull())
    new = _predictions(spark, result).where(F.col("load").isNotNull()).withColumnRenamed("load", "new")
    pairs = new.join(stored.withColumnRenamed("load", "stored"), ["region", "ts"], "inner")
    diff = F.col("new") - F.col("stored")
    return pairs.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(diff)).alias("mean_abs_revision"),
        F.max(F.abs(diff)).alias("max_abs_revision"),
        F.avg(diff).alias("mean_revision"),
    )


# ---- SQL of the same jobs ---------------------------------------------------

TRAINING_SET_SPLIT_SQL = f"""
WITH {GRID_SQL.strip()},
c AS (
  SELECT *, ts < (SELECT score_start FROM win) AS hist,
    load IS NOT NULL AND temperature IS NOT NULL AND lag24 IS NOT NULL AND lag25 IS NOT NULL
    AND lag26 IS NOT NULL AND lag27 IS NOT NULL AND lag28 IS NOT NULL AND lag31 IS NOT NULL
    AND lag36 IS NOT NULL AND lag40 IS NOT NULL AND lag48 IS NOT NULL AND lag72 IS NOT NULL
    AND lag96 IS NOT NULL AS complete
  FROM features
)
SELECT region, count(*) FILTER (WHERE hist AND complete) AS n_train,
       count(*) FILTER (WHERE hist AND NOT complete) AS n_dropped,
       count(*) FILTER (WHERE NOT hist) AS n_score,
       min(load) FILTER (WHERE hist AND complete) AS label_min,
       max(load) FILTER (WHERE hist AND complete) AS label_max
FROM c GROUP BY region
"""

IMPUTED_LABEL_SHARE_SQL = f"""
WITH {GRID_SQL.strip()},
h AS (SELECT * FROM filled WHERE ts < (SELECT score_start FROM win))
SELECT region, count(*) AS n_history,
       count(*) FILTER (WHERE load_source = 'observed') AS n_observed,
       count(*) FILTER (WHERE load_source = 'day_before') AS n_day_before,
       count(*) FILTER (WHERE load_source = 'mean') AS n_mean,
       count(*) FILTER (WHERE load_source = 'none') AS n_none,
       (count(*) FILTER (WHERE load_source = 'day_before') + count(*) FILTER (WHERE load_source = 'mean'))
         / count(*) AS share_filled
FROM h GROUP BY region
"""

EXPECTED_FEATURE_BUILDS_SQL = f"""
WITH {STANDARD_WINDOW_SQL},
builds AS (
  SELECT built_end, built_end - INTERVAL 1 YEAR AS first_ts, built_end + INTERVAL 6 HOUR AS last_ts
  FROM (SELECT w_end AS built_end FROM win UNION ALL SELECT w_end - INTERVAL 15 MINUTE FROM win)
),
foiled AS (
  SELECT DISTINCT region, built_end FROM (
    SELECT region, built_end FROM ct JOIN builds ON ts BETWEEN first_ts AND last_ts
    GROUP BY region, built_end, date_trunc('hour', ts) HAVING count(*) >= 2)
),
newest AS (
  SELECT region, max(built_end) AS built_end
  FROM (SELECT region, built_end FROM regions CROSS JOIN builds EXCEPT SELECT region, built_end FROM foiled)
  GROUP BY region
)
SELECT region, unnest(generate_series(first_ts, last_ts, INTERVAL 15 MINUTE)) AS ts, built_end
FROM newest JOIN builds USING (built_end)
"""

MODEL_VERSION_LOOKUP_SQL = f"""
WITH {STANDARD_WINDOW_SQL},
m AS (SELECT region, timezone('UTC', start_time) AS start_time, model_path FROM model_registry)
SELECT r.region, w.score_start AS start_time, m.model_path, m.model_path IS NOT NULL AS found
FROM regions r CROSS JOIN win w LEFT JOIN m ON m.region = r.region AND m.start_time = w.score_start
"""
