"""Setting up a new deployment from its two history files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.functions.window import to_micros
from gridcast.plans.history import backfill, load_target_us, weather_target_us, write_seed
from gridcast.plans.tick import PREDICTIONS, ForecastState, TickResult, empty_state, run_tick
from gridcast.session import new_run_folder, prepare
from gridcast.sources.seeds import LOAD_SEED, WEATHER_SEED, SeedFormat, parse_seed, read_seed_text


def seed_from_file(spark: SparkSession, path: str, fmt: SeedFormat, label: str, schema) -> DataFrame:
    """Parse one history file, whatever it is called, into a stored seed table and its quarantine."""
    lines = read_seed_text(spark, path).withColumn("file_name", F.lit(fmt.file_name))
    return write_seed(spark, label, *parse_seed(lines, fmt), schema)


def install(
    spark: SparkSession, load_file: str, weather_file: str, as_of: dt.datetime
) -> tuple[ForecastState, TickResult]:
    """Start a deployment that has nothing stored yet, and run its first tick at ``as_of``.

    Both files become seed tables, and these, shifted as a whole onto the present, the
    demand and temperature tables. Every region of the load file is forecast, known to a
    region dimension or not. Empty files give an empty deployment without forecasts.
    Each call makes a new deployment in a folder of its own, so an installation that
    failed half-way is simply run again.
    """
    prepare(spark)
    loads = seed_from_file(spark, load_file, LOAD_SEED, "demand-seed", schemas.DEMAND_SEED)
    temperatures = seed_from_file(spark, weather_file, WEATHER_SEED, "temperature-seed", schemas.TEMPERATURE_SEED)
    tables = new_run_folder(spark, "installed-feeds")
    cd = backfill(spark, loads, f"{tables}/demand", schemas.CURRENT_DEMAND, load_target_us(as_of))
    ct = backfill(spark, temperatures, f"{tables}/temperature", schemas.CURRENT_TEMPERATURE, weather_target_us(as_of))
    state = empty_state(spark, "installed")
    return state, run_tick(spark, state, cd, ct, as_of_us=to_micros(as_of))


def first_forecast(spark: SparkSession, load_file: str, weather_file: str, as_of: dt.datetime) -> DataFrame:
    """The forecasts that a new deployment publishes first: region, ts, load."""
    _, result = install(spark, load_file, weather_file, as_of)
    return spark.createDataFrame([], PREDICTIONS) if result.predictions is None else result.predictions
