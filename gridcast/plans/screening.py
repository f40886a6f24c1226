"""Checks of the stored loads: outages to request again, and values that can't be real."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.functions.timecols import SLOT_MICROS, SLOT_MINUTES, add_minutes, micros_lit, on_grid, slots_between
from gridcast.functions.window import latest_micros
from gridcast.plans.feeds import CURRENT_DEMAND_SQL, current_demand, current_demand_of, screened_load
from gridcast.plans.store import copy_as_day_table, day_of, read_day_table
from gridcast.session import new_run_folder, prepare

# Shorter gaps are no outages.
OUTAGE_SLOTS = 4

# How many times above or below the day's median a load can't be real.
SPIKE_FACTOR = 3

SCREENED_DEMAND = schemas.StructType([
    *schemas.CURRENT_DEMAND.fields,
    schemas.StructField("rejected_load", schemas.DBL),
    schemas.StructField("day_median", schemas.DBL),
    schemas.StructField("reason", schemas.STR),
])


def outages(cd: DataFrame, end_us: int, min_slots: int = OUTAGE_SLOTS) -> DataFrame:
    """Runs of slots without a load, from each region's first slot to ``end_us``.

    Works on the rows that exist: a gap lies between two reported loads, so a region
    that is silent for months costs no more than one that isn't.
    """
    in_time = Window.partitionBy("region").orderBy("ts")
    # Rows between two reported loads share the number of loads reported before them.
    rows = cd.where(on_grid("ts")).select("region", "ts", "load", F.count("load").over(in_time).alias("gap"))
    gaps = rows.groupBy("region", "gap").agg(
        F.min("ts").alias("first_row"),
        F.max(F.when(F.col("load").isNotNull(), F.col("ts"))).alias("reported"),
        F.sum(F.col("load").isNull().cast("long")).alias("n_null"),
    )
    following = F.lead("reported").over(Window.partitionBy("region").orderBy("gap"))
    bounds = gaps.select(
        "region",
        F.coalesce(add_minutes("reported", SLOT_MINUTES), "first_row").alias("first_slot"),
        F.coalesce(add_minutes(following, -SLOT_MINUTES), micros_lit(end_us)).alias("last_slot"),
        "n_null",
    )
    n_slots = slots_between("last_slot", "first_slot") + 1
    return bounds.select(
        "region", "first_slot", "last_slot", n_slots.alias("n_slots"), "n_null",
        (F.col("last_slot") == micros_lit(end_us)).alias("ongoing"),
    ).where(F.col("n_slots") >= min_slots)


def load_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of an hour or more in which a region's load is missing."""
    prepare(spark)
    valid, _ = screened_load(spark, data_dir)
    latest = latest_micros(valid)
    end_us = 0 if latest is None else latest - latest % SLOT_MICROS
    return outages(current_demand_of(valid), end_us)


def judged_loads(cd: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """The demand table with impossible loads blanked, and beside them what they were and why.

    A load is judged by the median of its region's loads on the same day, so the size of
    a region doesn't matter.
    """
    median, load = F.col("day_median"), F.col("load")
    reason = (
        F.when(load < 0, "negative")
        .when((median > 0) & (load > factor * median), "high")
        .when((median > 0) & (load < median / factor), "low")
    )
    of_day = F.median("load").over(Window.partitionBy("region", day_of()))
    judged = cd.withColumn("day_median", of_day).withColumn("reason", reason)
    spike = F.col("reason").isNotNull()
    return judged.select(
        *(c for c in cd.columns if c != "load"),
        F.when(~spike, load).alias("load"),
        *(F.when(spike, c).alias(name) for name, c in (("rejected_load", load), ("day_median", median))),
        "reason",
    )


def load_spike_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the demand table with impossible loads blanked; returns these loads and the reasons."""
    prepare(spark)
    path = f"{new_run_folder(spark, 'screened-demand')}/current"
    copy_as_day_table(judged_loads(current_demand(spark, data_dir)).select(*SCREENED_DEMAND.fieldNames()), path)
    return (
        read_day_table(spark, path, SCREENED_DEMAND)
        .where(F.col("reason").isNotNull())
        .select("region", "ts", F.col("rejected_load").alias("load"), "day_median", "reason")
    )


LOAD_OUTAGE_PERIODS_SQL = f"""
WITH cd AS ({CURRENT_DEMAND_SQL}),
last AS (SELECT time_bucket(INTERVAL 15 MINUTE, max(ts)) AS slot FROM cd),
slots AS (
  SELECT region, unnest(generate_series(min(ts), (SELECT slot FROM last), INTERVAL 15 MINUTE)) AS ts
  FROM cd WHERE epoch_us(ts) % 900000000 = 0 GROUP BY region
),
missing AS (
  SELECT region, ts, cd.reading_id IS NOT NULL AS is_null,
         ts - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY region ORDER BY ts) AS run
  FROM slots LEFT JOIN cd USING (region, ts) WHERE cd.load IS NULL
)
SELECT region, min(ts) AS first_slot, max(ts) AS last_slot, count(*) AS n_slots,
       count(*) FILTER (WHERE is_null) AS n_null, max(ts) = (SELECT slot FROM last) AS ongoing
FROM missing GROUP BY region, run HAVING count(*) >= {OUTAGE_SLOTS}
"""

LOAD_SPIKE_SCREENING_SQL = f"""
WITH cd AS ({CURRENT_DEMAND_SQL}),
m AS (SELECT region, CAST(ts AS DATE) AS d, median(load) AS day_median FROM cd GROUP BY 1, 2)
SELECT cd.region, ts, load, day_median,
       CASE WHEN load < 0 THEN 'negative' WHEN load > day_median THEN 'high' ELSE 'low' END AS reason
FROM cd JOIN m ON m.region = cd.region AND m.d = CAST(ts AS DATE)
WHERE load < 0 OR (day_median > 0 AND (load > {SPIKE_FACTOR} * day_median OR load < day_median / {SPIKE_FACTOR}))
"""
