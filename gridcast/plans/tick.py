"""The forecast tick: features, per-region training and registration, scoring,
publication and logging, over all regions at once.

Each step logs one row per region it attempts (flag 0 with empty text, or -1
with the error). A region that fails a step is logged and skips its later
steps; the other regions go on. ``as_of`` always comes from the data.

State lives in a :class:`ForecastState`: the feature table (partitioned by
region), the model registry, the published forecasts and the run log, all
Parquet folders under one run folder, plus the stored models.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridcast import schemas
from gridcast.functions.timecols import micros_lit
from gridcast.functions.window import ForecastWindow, forecast_window, from_micros, window_from_data
from gridcast.operators.align import by_region, conflicting_regions
from gridcast.operators.forest import FOLDER, complete_rows, predict_regions, train_forests, training_summary
from gridcast.operators.keys import assert_unique
from gridcast.plans.grid import WindowInputs, features_of, inputs_from
from gridcast.plans.store import (
    append_to_day_table,
    copy_as_day_table,
    merge_into_day_table,
    partition_folder,
    read_day_table,
    replace_partitions,
)
from gridcast.session import checkpoint_root, new_run_folder, prepare
from gridcast.sources.tables import exists, read_parquet, read_table

STEP_FEATURES, STEP_TRAINING, STEP_PREDICTING = 1, 2, 3
STEP_PUBLISHING = 4  # timed, but not in the run log

CONFLICT_ERROR = "feature engineering failed: two temperature rows in one hour of the window"
NO_MODEL_ERROR = "predicting failed: no model registered for this region and window"

STORED_FEATURES = schemas.StructType(
    list(schemas.FEATURES.fields) + [schemas.StructField("built_end", schemas.TS, True)]
)

# Loads hardly repeat within a region, so looking each up in a dictionary only takes time.
FEATURES_FORMAT = {f"parquet.enable.dictionary#{c}": "false" for c in ("load", *schemas.LAG_COLUMNS)}

PREDICTIONS = schemas.StructType(
    [
        schemas.StructField("region", schemas.STR, True),
        schemas.StructField("ts", schemas.TS, True),
        schemas.StructField("load", schemas.DBL, True),
    ]
)


def _clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class ForecastState:
    """Paths of the tables one forecasting deployment keeps."""

    root: str
    features: str
    registry: str
    forecasts: str
    run_log: str
    models: str

    @classmethod
    def under(cls, root: str) -> "ForecastState":
        return cls(
            root=root,
            features=f"{root}/features",
            registry=f"{root}/model_registry",
            forecasts=f"{root}/published_forecasts",
            run_log=f"{root}/run_log",
            models=f"{root}/models",
        )

    def read_features(self, spark: SparkSession) -> DataFrame:
        if not exists(spark, self.features):
            return spark.createDataFrame([], STORED_FEATURES)
        return read_parquet(spark, self.features, STORED_FEATURES)

    def read_registry(self, spark: SparkSession) -> DataFrame:
        return read_day_table(spark, self.registry, schemas.MODEL_REGISTRY)

    def read_forecasts(self, spark: SparkSession) -> DataFrame:
        return read_day_table(spark, self.forecasts, schemas.PUBLISHED_FORECASTS)

    def read_run_log(self, spark: SparkSession) -> DataFrame:
        return read_day_table(spark, self.run_log, schemas.RUN_LOG)


def open_state(spark: SparkSession, data_dir: str, label: str) -> ForecastState:
    """A fresh state folder holding copies of the stored registry, forecasts and run log."""
    state = ForecastState.under(new_run_folder(spark, label))
    copy_as_day_table(read_table(spark, data_dir, "model_registry"), state.registry, ts="start_time")
    copy_as_day_table(read_table(spark, data_dir, "published_forecasts"), state.forecasts)
    copy_as_day_table(read_table(spark, data_dir, "run_log"), state.run_log)
    return state


def empty_state(spark: SparkSession, label: str) -> ForecastState:
    """A fresh state folder with an empty registry, forecast table and run log."""
    state = ForecastState.under(new_run_folder(spark, label))
    copy_as_day_table(spark.createDataFrame([], schemas.MODEL_REGISTRY), state.registry, ts="start_time")
    copy_as_day_table(spark.createDataFrame([], schemas.PUBLISHED_FORECASTS), state.forecasts)
    copy_as_day_table(spark.createDataFrame([], schemas.RUN_LOG), state.run_log)
    return state


@dataclass
class TickResult:
    window: ForecastWindow
    regions: list[str]
    built: list[str] = field(default_factory=list)
    trained: list[str] = field(default_factory=list)
    scored: list[str] = field(default_factory=list)
    log_rows: list[tuple] = field(default_factory=list)
    timings: list[tuple] = field(default_factory=list)  # region, step, success_flag, started_at, ended_at
    training: DataFrame | None = None
    predictions: DataFrame | None = None


def _log(result: TickResult, step: int, region: str, error: str | None) -> None:
    ts = from_micros(result.window.score_start_us)
    flag = 0 if error is None else -1
    result.log_rows.append((step, ts, region, _clock(), flag, "" if error is None else error))


def log_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RUN_LOG)


def append_run_log(spark: SparkSession, state: ForecastState, rows: list[tuple]) -> DataFrame:
    """Add the step outcomes to the run log; the time they ran makes them new."""
    new = log_frame(spark, rows)
    if rows:
        append_to_day_table(new.coalesce(1), state.run_log)
    return new


# ---- steps -----------------------------------------------------------------


def build_step(spark: SparkSession, state: ForecastState, x: WindowInputs, result: TickResult) -> None:
    """Step 1: replace the stored feature rows of every region that builds."""
    w = x.window
    bad = {r["region"] for r in conflicting_regions(x.ct, w).collect()}
    result.built = [r for r in result.regions if r not in bad]
    if result.built:
        rows = features_of(x).withColumn("built_end", micros_lit(w.end_us))
        replace_partitions(
            spark, state.features, rows.select(*STORED_FEATURES.fieldNames()), "region", result.built, STORED_FEATURES,
            **FEATURES_FORMAT,
        )
    for r in result.regions:
        _log(result, STEP_FEATURES, r, CONFLICT_ERROR if r in bad else None)


def model_folder(state: ForecastState, w: ForecastWindow) -> str:
    """Where the models of one window go, each region's in a partition of its own."""
    return f"{state.models}/start={from_micros(w.score_start_us).strftime('%Y-%m-%dT%H-%M-%S')}"


def train_step(spark: SparkSession, state: ForecastState, result: TickResult) -> None:
    """Step 2: fit and register one forest per built region with complete training rows.

    ``result.training`` is computed when it is read, from the features stored by then.
    """
    w = result.window
    if not result.built:
        return
    built = spark.createDataFrame([(r,) for r in result.built], "region string")
    history = state.read_features(spark).where(F.col("ts") < w.score_start())
    train = complete_rows(history).join(F.broadcast(built), "region", "left_semi")
    folder = model_folder(state, w)
    errors = train_forests(by_region(train, len(result.built)), folder, expected=result.built)
    for r in result.built:
        _log(result, STEP_TRAINING, r, errors.get(r))
    result.trained = [r for r in result.built if r not in errors]
    start = from_micros(w.score_start_us)
    registered = spark.createDataFrame(
        [(r, start, partition_folder(spark, folder, FOLDER, r)) for r in result.trained], schemas.MODEL_REGISTRY
    )
    if result.trained:
        merge_into_day_table(
            spark, state.registry, registered, schemas.MODEL_REGISTRY,
            keys=("region", "start_time"), order=None, ts="start_time",
        )
    result.training = training_summary(train).join(
        registered.select("region", "start_time", "model_path"), "region", "inner"
    ).select("region", "start_time", "model_path", "n_train_rows", "label_min", "label_max")


def lookup_models(registry: DataFrame, regions: DataFrame, w: ForecastWindow) -> DataFrame:
    """Each region's model for exactly (region, score_start); no fallback to another version."""
    wanted = regions.select("region", micros_lit(w.score_start_us).alias("start_time"))
    found = registry.select("region", "start_time", "model_path")
    return wanted.join(found, ["region", "start_time"], "left").select(
        "region", "start_time", "model_path", F.col("model_path").isNotNull().alias("found")
    )


def score_step(
    spark: SparkSession, state: ForecastState, result: TickResult, vary=None, carried: Sequence[StructField] = ()
) -> None:
    """Step 3: score the horizon rows of every trained region with its registered model.

    ``vary`` may change or multiply the horizon rows first; the predictions then keep
    the ``carried`` columns too.
    """
    w = result.window
    if not result.trained:
        return
    attempted = spark.createDataFrame([(r,) for r in result.trained], "region string")
    paths = {
        r["region"]: r["model_path"]
        for r in lookup_models(state.read_registry(spark), attempted, w).collect()
        if r["found"]
    }
    horizon = state.read_features(spark).where(F.col("ts") >= w.score_start())
    if vary:
        horizon = vary(horizon)
    for r in result.trained:
        if r not in paths:
            _log(result, STEP_PREDICTING, r, NO_MODEL_ERROR)
    if not paths:
        return
    start = from_micros(w.score_start_us).strftime("%Y%m%dT%H%M%S")
    out = f"{state.root}/predictions/{start}-{uuid.uuid4().hex[:12]}"
    errors, folders = predict_regions(paths, horizon, out, [c.name for c in carried])
    for r, error in errors.items():
        _log(result, STEP_PREDICTING, r, error)
    result.scored = [r for r, error in errors.items() if error is None]
    if result.scored:
        schema = StructType([*PREDICTIONS.fields, *carried])
        result.predictions = spark.read.schema(schema).parquet(*folders)


def publish(spark: SparkSession, state: ForecastState, predictions: DataFrame) -> None:
    """Upsert predictions into the published forecasts by (ts, region), newest run winning."""
    assert_unique(predictions, ["ts", "region"], "predictions")
    merge_into_day_table(
        spark, state.forecasts, predictions.select("ts", "region", "load"), schemas.PUBLISHED_FORECASTS,
        keys=("ts", "region"), order=None,
    )


def run_tick(
    spark: SparkSession,
    state: ForecastState,
    cd: DataFrame,
    ct: DataFrame,
    as_of_us: int | None = None,
    through: int = 4,
    regions: Sequence[str] | None = None,
) -> TickResult:
    """Run one tick over every region of ``cd``, or over ``regions`` alone, which
    leaves all that is stored for others as it is. ``through`` stops after a step
    (1 features, 2 training, 3 scoring, 4 publication). Each step is logged as it ends."""
    prepare(spark)
    checkpoint_root(spark)
    w = forecast_window(as_of_us) if as_of_us is not None else window_from_data(cd)
    if regions is not None:
        cd, ct = (df.where(F.col("region").isin(list(regions))) for df in (cd, ct))
    x = inputs_from(cd, ct, w)
    result = TickResult(window=x.window, regions=sorted(r["region"] for r in x.regions.collect()))
    x.regions = spark.createDataFrame([(r,) for r in result.regions], "region string")  # no step looks for them again
    steps = [
        lambda: build_step(spark, state, x, result),
        lambda: train_step(spark, state, result),
        lambda: score_step(spark, state, result),
    ]
    for step in steps[:through]:
        logged, started = len(result.log_rows), _clock()
        step()
        ended, attempts = _clock(), result.log_rows[logged:]
        result.timings += [(region, number, flag, started, ended) for number, _, region, _, flag, _ in attempts]
        append_run_log(spark, state, attempts)
    if through >= 4 and result.predictions is not None:
        started = _clock()
        publish(spark, state, result.predictions)
        ended = _clock()
        result.timings += [(region, STEP_PUBLISHING, 0, started, ended) for region in result.scored]
    return result
