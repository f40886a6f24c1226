"""Alignment of the two resolutions on the grid, and seasonal gap filling.

Load is on a 15-minute grid and temperature hourly. A load reading (or a
horizon slot) takes the temperature row of its hour: an exact match on the
hour, never the nearest reading and never an interpolation. A reading whose
hour has no temperature row is dropped, as is a history slot without a load
row; both end up as gaps on the grid and are filled from the day before or
from the window mean.

The densified grid is built in one shuffle: regions, load rows and
temperature rows are unioned and hash-partitioned by region once, and every
later step (making the slots, grouping by slot, the per-hour and per-region windows, lags and
row numbers) runs inside that partitioning. A region's partition holds at
most the window's slots plus its temperature hours, however many raw
readings the region sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.timecols import hour_floor, on_grid
from gridcast.functions.window import ForecastWindow, between, slot_sequence

KIND_SLOT, KIND_LOAD, KIND_TEMP = 0, 1, 2

# A task sorts the year of so many regions about, however many regions there are.
REGIONS_PER_TASK = 4


def history_rows(cd: DataFrame, w: ForecastWindow) -> DataFrame:
    """CD rows with ``start <= ts <= end``, any minute."""
    return between(cd, w.start_us, w.end_us)


def window_temperatures(ct: DataFrame, w: ForecastWindow) -> DataFrame:
    """CT rows with ``start <= ts <= score_end`` on the raw time."""
    return between(ct, w.start_us, w.score_end_us)


def hour_conflicts(ct: DataFrame) -> DataFrame:
    """(region, hour) holding two or more temperature rows: hour, n_rows, first_ts, last_ts."""
    return (
        ct.groupBy("region", hour_floor("ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("n_rows") >= 2)
    )


def conflicting_regions(ct: DataFrame, w: ForecastWindow) -> DataFrame:
    """Regions with two temperature rows in one hour of the window: they fail to build."""
    return hour_conflicts(window_temperatures(ct, w)).select("region").distinct()


def align_hourly(cd: DataFrame, ct: DataFrame, regions: DataFrame, w: ForecastWindow) -> DataFrame:
    """Pair each history row and each horizon slot with the temperature rows of its hour.

    Output: region, ts, load, temperature_ts, temperature, is_horizon. Rows whose
    hour has no temperature row drop; two rows in one hour give two pairs.
    """
    hist = history_rows(cd, w).select("region", "ts", "load", F.lit(False).alias("is_horizon"))
    horizon = regions.select(
        "region",
        F.explode(slot_sequence(w, w.score_start_us, w.score_end_us)).alias("ts"),
        F.lit(None).cast("double").alias("load"),
        F.lit(True).alias("is_horizon"),
    )
    rows = hist.unionByName(horizon).withColumn("hour", hour_floor("ts"))
    temps = window_temperatures(ct, w).select(
        "region",
        hour_floor("ts").alias("hour"),
        F.col("ts").alias("temperature_ts"),
        "temperature",
    )
    return rows.join(temps, on=["region", "hour"], how="inner").select(
        "region", "ts", "load", "temperature_ts", "temperature", "is_horizon"
    )


def by_region(rows: DataFrame, regions: DataFrame | int) -> DataFrame:
    """Rows dealt by region, to more tasks than usual where there are many regions. These may be given by number."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = (regions if isinstance(regions, int) else regions.count()) // REGIONS_PER_TASK
    return rows.repartition(wanted, "region") if wanted > usual else rows.repartition("region")


def densify(cd: DataFrame, ct: DataFrame, regions: DataFrame, w: ForecastWindow) -> DataFrame:
    """Every region's slots from ``start`` to ``score_end`` with aligned load and temperature.

    Output: region, ts, load, temperature, has_load_row, conflict. A slot takes the
    load and temperature of its exact time from the paired rows, else NULL.
    ``conflict`` marks every row of a region with two temperature rows in one
    hour of the window; callers leave those regions out.
    """
    starts = regions.select(
        "region",
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(KIND_SLOT).alias("kind"),
        F.lit(None).cast("double").alias("value"),
        F.lit(0).cast("long").alias("n_temp"),
    )
    loads = (
        history_rows(cd, w)
        .where(on_grid("ts"))
        .select("region", "ts", F.lit(KIND_LOAD).alias("kind"), F.col("load").alias("value"), F.lit(0).cast("long").alias("n_temp"))
    )
    # Reduced to hours first, so that a region that reports often sends no more rows than others.
    temps = (
        window_temperatures(ct, w)
        .groupBy("region", hour_floor("ts").alias("ts"))
        .agg(F.max("temperature").alias("value"), F.count("*").alias("n_temp"))
        .select("region", "ts", F.lit(KIND_TEMP).alias("kind"), "value", "n_temp")
    )
    kind = F.col("kind")
    # The slots are made by the tasks that hold the regions: one row for each region is dealt, not a year of them.
    times = F.when(kind == KIND_SLOT, slot_sequence(w, w.start_us, w.score_end_us)).otherwise(F.array("ts"))
    per_slot = (
        by_region(starts.unionByName(loads).unionByName(temps), regions)
        .withColumn("ts", F.explode(times))
        .groupBy("region", "ts")
        .agg(
            F.max(kind == KIND_SLOT).alias("is_slot"),
            F.max(kind == KIND_LOAD).alias("has_load_row"),
            F.max(F.when(kind == KIND_LOAD, F.col("value"))).alias("load_value"),
            F.max(F.when(kind == KIND_TEMP, F.col("value"))).alias("temp_value"),
            F.sum("n_temp").alias("n_temp"),
        )
    )
    by_hour = Window.partitionBy("region", hour_floor("ts"))
    of_region = Window.partitionBy("region")
    hourly = per_slot.select(
        "*",
        F.sum("n_temp").over(by_hour).alias("n_temp_hour"),
        F.max("temp_value").over(by_hour).alias("temp_hour"),
    )
    marked = hourly.select("*", (F.max("n_temp_hour").over(of_region) >= 2).alias("conflict"))
    is_horizon = F.col("ts") >= w.score_start()
    paired = (F.col("has_load_row") | is_horizon) & (F.col("n_temp_hour") >= 1)
    return marked.where(F.col("is_slot")).select(
        "region",
        "ts",
        F.when(paired & F.col("has_load_row"), F.col("load_value")).alias("load"),
        F.when(paired, F.col("temp_hour")).alias("temperature"),
        "has_load_row",
        "conflict",
    )


def densified_grid(cd: DataFrame, ct: DataFrame, regions: DataFrame, w: ForecastWindow) -> DataFrame:
    """The grid of regions that build (no two temperature rows in one hour):
    region, ts, load, temperature."""
    return densify(cd, ct, regions, w).where(~F.col("conflict")).select(
        "region", "ts", "load", "temperature"
    )


def series_means(grid: DataFrame, cols=("load", "temperature")) -> DataFrame:
    """Per region, the mean of each column's non-NULL grid values (NULL if none)."""
    return grid.groupBy("region").agg(*[F.avg(c).alias(f"mean_{c}") for c in cols])


def impute_seasonal(grid: DataFrame, cols=("load", "temperature"), period: int = 96) -> DataFrame:
    """Fill each column from the raw value ``period`` rows earlier, else the region mean.

    Fills do not chain: the earlier value is the unfilled one. Adds a
    ``<col>_source`` column: observed, day_before, mean or none.
    """
    by_time = Window.partitionBy("region").orderBy("ts")
    by_region = Window.partitionBy("region")
    prev = {c: F.lag(c, period).over(by_time) for c in cols}
    mean = {c: F.avg(c).over(by_region) for c in cols}
    staged = grid.select(
        "*",
        *[prev[c].alias(f"_prev_{c}") for c in cols],
        *[mean[c].alias(f"_mean_{c}") for c in cols],
    )
    out = staged
    for c in cols:
        p, m = F.col(f"_prev_{c}"), F.col(f"_mean_{c}")
        out = out.withColumn(
            f"{c}_source",
            F.when(F.col(c).isNotNull(), F.lit("observed"))
            .when(p.isNotNull(), F.lit("day_before"))
            .when(m.isNotNull(), F.lit("mean"))
            .otherwise(F.lit("none")),
        ).withColumn(c, F.coalesce(F.col(c), p, m))
    return out.drop(*[f"_prev_{c}" for c in cols], *[f"_mean_{c}" for c in cols])
