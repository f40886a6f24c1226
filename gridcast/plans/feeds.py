"""Feed merges: the raw load and temperature feeds into the current tables.

A feed row is valid when its time is present and its region text is exactly
a known region code. Per ``(region, ts)`` the current table keeps the reading
that arrived last (ties to the larger reading id); its value is kept even when
NULL, so a later NULL overwrites an earlier value. Off-grid times are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.operators.keys import newest_per_key, region_codes, screen_feed
from gridcast.plans.store import merge_into_day_table, read_day_table, write_table
from gridcast.session import new_run_folder, prepare
from gridcast.sources.tables import read_table

DEMAND_COLUMNS = ["ts", "region", "load", "reading_id", "received_at"]
TEMPERATURE_COLUMNS = ["ts", "region", "temperature", "flag", "reading_id", "received_at"]


def codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_codes(read_table(spark, data_dir, "region_info"))


def screened_load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return screen_feed(read_table(spark, data_dir, "load_readings"), codes(spark, data_dir))


def screened_weather(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return screen_feed(read_table(spark, data_dir, "weather_readings"), codes(spark, data_dir))


def current_demand_of(valid: DataFrame) -> DataFrame:
    """The current demand table of a screened load feed."""
    return newest_per_key(valid, ["region", "ts"], out=DEMAND_COLUMNS)


def current_temperature_of(valid: DataFrame) -> DataFrame:
    return newest_per_key(valid, ["region", "ts"], out=TEMPERATURE_COLUMNS)


def current_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """CD: newest valid load reading per (region, ts), as a lazy plan."""
    prepare(spark)
    return current_demand_of(screened_load(spark, data_dir)[0])


def current_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """CT: newest valid temperature reading per (region, ts), as a lazy plan."""
    prepare(spark)
    return current_temperature_of(screened_weather(spark, data_dir)[0])


def quarantine_of(rejected: DataFrame) -> DataFrame:
    """One row per rejected reading (exact copies collapse): reading_id, region, ts, reason."""
    return rejected.select("reading_id", "region", "ts", "reason").dropDuplicates(["reading_id"])


def _store_feed(spark, data_dir, label, screened, schema, columns) -> str:
    prepare(spark)
    valid, rejected = screened(spark, data_dir)
    folder = new_run_folder(spark, label)
    write_table(quarantine_of(rejected), f"{folder}/quarantine")
    table = f"{folder}/current"
    merge_into_day_table(spark, table, valid.select(*columns), schema)
    return table


def store_demand(spark: SparkSession, data_dir: str) -> str:
    """Validate the load feed, quarantine rejects, write the current demand table; its path."""
    return _store_feed(spark, data_dir, "demand", screened_load, schemas.CURRENT_DEMAND, DEMAND_COLUMNS)


def store_temperature(spark: SparkSession, data_dir: str) -> str:
    """Validate the temperature feed, quarantine rejects, write the current temperature table; its path."""
    return _store_feed(
        spark, data_dir, "temperature", screened_weather, schemas.CURRENT_TEMPERATURE, TEMPERATURE_COLUMNS
    )


def demand_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the load feed, quarantine rejects and write the current demand table.

    Returns the stored table: ts, region, load, reading_id, received_at.
    Merging the same feed again leaves the table unchanged.
    """
    return read_day_table(spark, store_demand(spark, data_dir), schemas.CURRENT_DEMAND)


def weather_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the temperature feed, quarantine rejects and write the current
    temperature table: ts, region, temperature, flag, reading_id, received_at."""
    return read_day_table(spark, store_temperature(spark, data_dir), schemas.CURRENT_TEMPERATURE)


def unknown_region_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw load rows that cannot enter the demand table, one per reading id,
    with reason ``null_ts`` or ``unknown_region``."""
    prepare(spark)
    return quarantine_of(screened_load(spark, data_dir)[1])


def feed_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys (region text as sent, ts) that the raw load feed reports under two or
    more distinct reading ids, with the count of distinct non-NULL values and
    whether any report is NULL."""
    prepare(spark)
    raw = read_table(spark, data_dir, "load_readings").where(F.col("ts").isNotNull())
    readings = raw.select("reading_id", "region", "ts", "load").dropDuplicates(["reading_id"])
    return (
        readings.groupBy("region", "ts")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.countDistinct("load").alias("n_values"),
            F.max(F.col("load").isNull()).alias("has_null"),
        )
        .where(F.col("n_reports") >= 2)
    )


UNKNOWN_REGION_READINGS_SQL = """
SELECT DISTINCT r.reading_id, r.region, timezone('UTC', r.ts) AS ts,
       CASE WHEN r.ts IS NULL THEN 'null_ts' ELSE 'unknown_region' END AS reason
FROM load_readings r
WHERE r.ts IS NULL
   OR r.region NOT IN (SELECT CAST(region_id AS VARCHAR) FROM region_info WHERE region_id IS NOT NULL)
"""

FEED_KEY_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT reading_id, region, ts, load FROM load_readings WHERE ts IS NOT NULL)
SELECT region, timezone('UTC', ts) AS ts, count(*) AS n_reports, count(DISTINCT load) AS n_values,
       bool_or(load IS NULL) AS has_null
FROM d GROUP BY region, ts HAVING count(*) >= 2
"""

# The current tables as SQL: valid rows, newest arrival per (region, ts).
CURRENT_DEMAND_SQL = """
SELECT timezone('UTC', ts) AS ts, region, load, reading_id, timezone('UTC', received_at) AS received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY region, ts ORDER BY received_at DESC, reading_id DESC) AS rn
  FROM load_readings
  WHERE ts IS NOT NULL
    AND region IN (SELECT CAST(region_id AS VARCHAR) FROM region_info WHERE region_id IS NOT NULL)
) WHERE rn = 1
"""

CURRENT_TEMPERATURE_SQL = """
SELECT timezone('UTC', ts) AS ts, region, temperature, flag, reading_id,
       timezone('UTC', received_at) AS received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY region, ts ORDER BY received_at DESC, reading_id DESC) AS rn
  FROM weather_readings
  WHERE ts IS NOT NULL
    AND region IN (SELECT CAST(region_id AS VARCHAR) FROM region_info WHERE region_id IS NOT NULL)
) WHERE rn = 1
"""
