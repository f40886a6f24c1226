"""Seed files, the history backfill, seasonal lookups and what-if noise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast import schemas
from gridcast.functions.timecols import HOUR_MICROS, SLOT_MICROS
from gridcast.functions.window import to_micros
from gridcast.operators.history import (
    rebase_offset_micros,
    rebase_series,
    seasonal_lookup,
    target_slots,
    with_jitter,
)
from gridcast.plans.feeds import (
    CURRENT_DEMAND_SQL,
    CURRENT_TEMPERATURE_SQL,
    current_demand,
    store_demand,
    store_temperature,
)
from gridcast.plans.store import merge_into_day_table, read_day_table, write_table
from gridcast.session import new_run_folder, prepare
from gridcast.sources.seeds import LOAD_SEED, WEATHER_SEED, parse_seed
from gridcast.sources.seeds import seed_key_violations as file_key_violations
from gridcast.sources.tables import read_table

UTC = dt.timezone.utc
# Clock reading of the history backfill.
BACKFILL_AS_OF = dt.datetime(2025, 12, 1, 0, 7, 0, tzinfo=UTC)
# Targets of the seasonal scenario: every slot of 27-29 February 2028.
SCENARIO_FIRST = dt.datetime(2028, 2, 27, 0, 0, tzinfo=UTC)
SCENARIO_LAST = dt.datetime(2028, 2, 29, 23, 45, tzinfo=UTC)
JITTER_SEED = 0


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "seed_lines")


def load_seed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_seed(_lines(spark, data_dir), LOAD_SEED)


def weather_seed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_seed(_lines(spark, data_dir), WEATHER_SEED)


def write_seed(spark: SparkSession, label: str, seed: DataFrame, quarantine: DataFrame, schema) -> DataFrame:
    """Store a parsed seed and its quarantine, and read the seed table back."""
    folder = new_run_folder(spark, label)
    write_table(quarantine, f"{folder}/quarantine")
    write_table(seed, f"{folder}/seed")
    return spark.read.schema(schema).parquet(f"{folder}/seed")


def load_seed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the load history file into the demand seed table (ts, region, load, line_id),
    quarantining malformed lines and lines that repeat a key."""
    seed, quarantine = load_seed(spark, data_dir)
    return write_seed(spark, "demand-seed", seed, quarantine, schemas.DEMAND_SEED)


def weather_seed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather history file into the temperature seed table
    (ts, region, temperature, flag, line_id), with the same quarantine."""
    seed, quarantine = weather_seed(spark, data_dir)
    return write_seed(spark, "temperature-seed", seed, quarantine, schemas.TEMPERATURE_SEED)


def seed_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on two or more well-formed lines of a seed file, per file."""
    lines = _lines(spark, data_dir)
    return file_key_violations(lines, LOAD_SEED).unionByName(file_key_violations(lines, WEATHER_SEED))


def load_target_us(as_of: dt.datetime = BACKFILL_AS_OF) -> int:
    """Where the load seed's latest time lands: ``as_of`` floored to the slot."""
    us = to_micros(as_of)
    return us - us % SLOT_MICROS


def weather_target_us(as_of: dt.datetime = BACKFILL_AS_OF) -> int:
    """Where the weather seed's latest time lands: ``as_of + 6 h`` floored to the hour."""
    us = to_micros(as_of) + 6 * HOUR_MICROS
    return us - us % HOUR_MICROS


def seed_rebase_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one offset per seed file that the backfill applies."""
    rows = []
    for name, (seed, _), target in (
        ("load", load_seed(spark, data_dir), load_target_us()),
        ("weather", weather_seed(spark, data_dir), weather_target_us()),
    ):
        stats = seed.agg(
            F.max("ts").alias("latest_seed_ts"), F.countDistinct("region").alias("n_regions")
        ).select(
            F.lit(name).alias("seed"),
            "latest_seed_ts",
            F.timestamp_micros(F.lit(target)).alias("target_ts"),
            F.floor(
                (F.lit(target) - F.unix_micros("latest_seed_ts")) / F.lit(60_000_000)
            ).cast("long").alias("offset_minutes"),
            "n_regions",
        )
        rows.append(stats)
    return rows[0].unionByName(rows[1])


def backfill(spark: SparkSession, seed: DataFrame, table: str, schema: StructType, target_us: int) -> DataFrame:
    """Shift a seed so that its latest time is the target, upsert it into the current table and return that.

    The table is created where there is none. Seed rows have no reading id or arrival time.
    """
    offset = rebase_offset_micros(seed, target_us)
    shifted = rebase_series(seed, offset or 0).select(
        *(F.col(c.name) if c.name in seed.columns else F.lit(None).cast(c.dataType).alias(c.name) for c in schema)
    )
    merge_into_day_table(spark, table, shifted, schema, order=None)
    return read_day_table(spark, table, schema, with_day=True)


def demand_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the load seed onto the current slot and upsert it into the demand table."""
    seed, _ = load_seed(spark, data_dir)
    table = backfill(spark, seed, store_demand(spark, data_dir), schemas.CURRENT_DEMAND, load_target_us())
    return table.select("ts", "region", "load")


def weather_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the temperature seed six hours ahead of the current slot and upsert it
    into the temperature table."""
    seed, _ = weather_seed(spark, data_dir)
    table = backfill(spark, seed, store_temperature(spark, data_dir), schemas.CURRENT_TEMPERATURE, weather_target_us())
    return table.select("ts", "region", "temperature", "flag")


def scenario_targets(seed: DataFrame) -> DataFrame:
    regions = seed.select("region").distinct()
    return target_slots(regions, to_micros(SCENARIO_FIRST), to_micros(SCENARIO_LAST))


def seasonal_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seed region's seed-year load for every slot of 27-29 February 2028."""
    seed, _ = load_seed(spark, data_dir)
    return seasonal_lookup(scenario_targets(seed), seed, "load")


def seasonal_jitter_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stand-in three-day load feed: the seasonal profile with repeatable noise."""
    seed, _ = load_seed(spark, data_dir)
    base = seasonal_lookup(scenario_targets(seed), seed, "load").withColumnRenamed("load", "base_load")
    return with_jitter(base, "base_load", "load", JITTER_SEED).select("region", "ts", "load", "base_load")


def load_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current load perturbed by a repeatable factor in [0.9499, 1.0599)."""
    cd = current_demand(spark, data_dir).select("region", "ts", "load")
    return with_jitter(cd, "load", "jittered", JITTER_SEED)


# ---- SQL of the seed jobs --------------------------------------------------

_PARSED_LOAD_LINES = r"""
j AS (
  SELECT line_id, t, string_split(t, chr(9)) AS f FROM (
    SELECT line_id, regexp_replace(line, '\r$', '') AS t FROM seed_lines WHERE file_name = 'load_history.tsv'
  ) WHERE t <> ''
),
p AS (
  SELECT line_id, f, len(f) = 3
     AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
     AND (f[3] = '' OR regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')) AS ok
  FROM j
),
good AS (
  SELECT line_id, strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts, f[2] AS region,
         CASE WHEN f[3] = '' THEN NULL ELSE CAST(f[3] AS DOUBLE) END AS load
  FROM p WHERE coalesce(ok, false)
)"""

LOAD_SEED_PARSE_SQL = f"""
WITH {_PARSED_LOAD_LINES.strip()},
k AS (SELECT *, count(*) OVER (PARTITION BY ts, region) AS n FROM good)
SELECT ts, region, load, line_id FROM k WHERE n = 1
"""

SEASONAL_PROFILE_LOOKUP_SQL = f"""
WITH {_PARSED_LOAD_LINES.strip()},
seed AS (SELECT ts, region, load FROM (SELECT *, count(*) OVER (PARTITION BY ts, region) AS n FROM good) WHERE n = 1),
targets AS (
  SELECT region, unnest(generate_series(TIMESTAMP '2028-02-27 00:00:00', TIMESTAMP '2028-02-29 23:45:00',
                                        INTERVAL 15 MINUTE)) AS ts
  FROM (SELECT DISTINCT region FROM seed)
),
keyed AS (
  SELECT region, ts, CASE WHEN month(ts) = 2 AND day(ts) = 29 THEN strftime(ts, '%m-%d %H:%M:%S')
                          ELSE strftime(ts + INTERVAL 1 DAY, '%m-%d %H:%M:%S') END AS k
  FROM targets
)
SELECT t.region, t.ts, s.load, s.ts AS profile_ts
FROM keyed t JOIN seed s ON t.region = s.region AND t.k = strftime(s.ts, '%m-%d %H:%M:%S')
"""

_PARSED_WEATHER_LINES = r"""
j AS (
  SELECT line_id, string_split(t, chr(9)) AS f FROM (
    SELECT line_id, regexp_replace(line, '\r$', '') AS t FROM seed_lines WHERE file_name = 'weather_history.tsv'
  ) WHERE t <> ''
),
p AS (
  SELECT line_id, f, len(f) = 4
     AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
     AND (f[3] = '' OR regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'))
     AND regexp_full_match(f[4], '[+-]?[0-9]+') AS ok
  FROM j
),
wgood AS (
  SELECT line_id, strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts, f[2] AS region,
         CASE WHEN f[3] = '' THEN NULL ELSE CAST(f[3] AS DOUBLE) END AS temperature, CAST(f[4] AS INTEGER) AS flag
  FROM p WHERE coalesce(ok, false)
)"""

WEATHER_SEED_PARSE_SQL = f"""
WITH {_PARSED_WEATHER_LINES.strip()},
k AS (SELECT *, count(*) OVER (PARTITION BY ts, region) AS n FROM wgood)
SELECT ts, region, temperature, flag, line_id FROM k WHERE n = 1
"""

SEED_KEY_VIOLATIONS_SQL = f"""
WITH {_PARSED_LOAD_LINES.strip()},
{_PARSED_WEATHER_LINES.strip().replace("j AS (", "wj AS (", 1).replace("FROM j", "FROM wj").replace("p AS (", "wp AS (", 1).replace("FROM p WHERE", "FROM wp WHERE")}
SELECT 'load_history.tsv' AS file_name, ts, region, count(*) AS n_lines, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id FROM good GROUP BY ts, region HAVING count(*) >= 2
UNION ALL
SELECT 'weather_history.tsv', ts, region, count(*), min(line_id), max(line_id)
FROM wgood GROUP BY ts, region HAVING count(*) >= 2
"""

SEED_REBASE_OFFSETS_SQL = f"""
WITH {_PARSED_LOAD_LINES.strip()},
{_PARSED_WEATHER_LINES.strip().replace("j AS (", "wj AS (", 1).replace("FROM j", "FROM wj").replace("p AS (", "wp AS (", 1).replace("FROM p WHERE", "FROM wp WHERE")},
ls AS (SELECT ts, region FROM (SELECT *, count(*) OVER (PARTITION BY ts, region) AS n FROM good) WHERE n = 1),
ws AS (SELECT ts, region FROM (SELECT *, count(*) OVER (PARTITION BY ts, region) AS n FROM wgood) WHERE n = 1)
SELECT 'load' AS seed, max(ts) AS latest_seed_ts, TIMESTAMP '2025-12-01 00:00:00' AS target_ts,
       CAST(floor((epoch_us(TIMESTAMP '2025-12-01 00:00:00') - epoch_us(max(ts))) / 60000000) AS BIGINT) AS offset_minutes,
       count(DISTINCT region) AS n_regions FROM ls
UNION ALL
SELECT 'weather', max(ts), TIMESTAMP '2025-12-01 06:00:00',
       CAST(floor((epoch_us(TIMESTAMP '2025-12-01 06:00:00') - epoch_us(max(ts))) / 60000000) AS BIGINT),
       count(DISTINCT region) FROM ws
"""

DEMAND_HISTORY_BACKFILL_SQL = f"""
WITH {_PARSED_LOAD_LINES.strip()},
cd AS ({CURRENT_DEMAND_SQL}),
seed AS (SELECT ts, region, load FROM (SELECT *, count(*) OVER (PARTITION BY ts, region) AS n FROM good) WHERE n = 1),
off AS (SELECT TIMESTAMP '2025-12-01 00:00:00' - max(ts) AS o FROM seed),
s AS (SELECT ts + o AS ts, region, load FROM seed, off)
SELECT ts, region, load FROM cd ANTI JOIN s USING (ts, region)
UNION ALL
SELECT ts, region, load FROM s
"""

WEATHER_HISTORY_BACKFILL_SQL = f"""
WITH {_PARSED_WEATHER_LINES.strip()},
ct AS ({CURRENT_TEMPERATURE_SQL}),
seed AS (SELECT ts, region, temperature, flag
         FROM (SELECT *, count(*) OVER (PARTITION BY ts, region) AS n FROM wgood) WHERE n = 1),
off AS (SELECT TIMESTAMP '2025-12-01 06:00:00' - max(ts) AS o FROM seed),
s AS (SELECT ts + o AS ts, region, temperature, flag FROM seed, off)
SELECT ts, region, temperature, flag FROM ct ANTI JOIN s USING (ts, region)
UNION ALL
SELECT ts, region, temperature, flag FROM s
"""
