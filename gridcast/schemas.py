"""Explicit schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TS = TimestampType()
STR = StringType()
DBL = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOL = BooleanType()

# Raw feeds, in arrival order.
LOAD_READINGS = _schema(
    ("reading_id", LONG), ("ts", TS), ("region", STR), ("load", DBL), ("received_at", TS)
)
WEATHER_READINGS = _schema(
    ("reading_id", LONG),
    ("ts", TS),
    ("region", STR),
    ("temperature", DBL),
    ("flag", INT),
    ("received_at", TS),
)

# Dimensions.
REGION_INFO = _schema(("region_id", LONG), ("name", STR), ("latitude", DBL), ("longitude", DBL))
RUN_STEPS = _schema(("step", INT), ("step_name", STR))

# Raw lines of the two seed files.
SEED_LINES = _schema(("line_id", LONG), ("file_name", STR), ("line", STR))

# State tables written by the forecast tick.
PUBLISHED_FORECASTS = _schema(("ts", TS), ("region", STR), ("load", DBL))
MODEL_REGISTRY = _schema(("region", STR), ("start_time", TS), ("model_path", STR))
RUN_LOG = _schema(
    ("step", INT),
    ("ts", TS),
    ("region", STR),
    ("run_ts", TS),
    ("success_flag", INT),
    ("error_message", STR),
)

# Current tables: the newest reading per (region, ts).
CURRENT_DEMAND = _schema(
    ("ts", TS), ("region", STR), ("load", DBL), ("reading_id", LONG), ("received_at", TS)
)
CURRENT_TEMPERATURE = _schema(
    ("ts", TS),
    ("region", STR),
    ("temperature", DBL),
    ("flag", INT),
    ("reading_id", LONG),
    ("received_at", TS),
)

# Seed tables, parsed from the seed files.
DEMAND_SEED = _schema(("ts", TS), ("region", STR), ("load", DBL), ("line_id", LONG))
TEMPERATURE_SEED = _schema(
    ("ts", TS), ("region", STR), ("temperature", DBL), ("flag", INT), ("line_id", LONG)
)

LAGS = (24, 25, 26, 27, 28, 31, 36, 40, 48, 72, 96)
LAG_COLUMNS = tuple(f"lag{k}" for k in LAGS)
CALENDAR_COLUMNS = ("hourofday", "dayinweek", "monofyear", "weekend", "businesstime", "ismorning")
FOURIER_COLUMNS = (
    "wk_cos1", "wk_sin1", "wd_cos1", "wd_sin1", "wk_cos2", "wk_sin2", "wd_cos2", "wd_sin2",
)
# The 27 predictors, in table order.
PREDICTORS = ("temperature",) + LAG_COLUMNS + CALENDAR_COLUMNS + ("linear_trend",) + FOURIER_COLUMNS
# The 30 columns of the feature table, in order.
FEATURE_COLUMNS = ("ts", "region", "load") + PREDICTORS

FEATURES = StructType(
    [StructField("ts", TS, True), StructField("region", STR, True), StructField("load", DBL, True)]
    + [
        StructField(c, INT if c in CALENDAR_COLUMNS else DBL, True)
        for c in PREDICTORS
    ]
)

TABLE_SCHEMAS = {
    "load_readings": LOAD_READINGS,
    "weather_readings": WEATHER_READINGS,
    "region_info": REGION_INFO,
    "run_steps": RUN_STEPS,
    "seed_lines": SEED_LINES,
    "published_forecasts": PUBLISHED_FORECASTS,
    "model_registry": MODEL_REGISTRY,
    "standby_model_registry": MODEL_REGISTRY,
    "run_log": RUN_LOG,
}
