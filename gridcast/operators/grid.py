"""Row generators and window filters: the regular 15-minute grid of every region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.timecols import slots_between
from gridcast.functions.window import ForecastWindow, slot_sequence


def time_grid(keys: DataFrame, w: ForecastWindow, key: str = "region") -> DataFrame:
    """Every slot from ``start`` to ``score_end`` inclusive for each key.

    Columns: key, ts, slot_no (1 at ``start``), is_horizon (ts >= score_start).
    There is no cap on the number of slots.
    """
    grid = keys.select(key).select(key, F.explode(slot_sequence(w, w.start_us, w.score_end_us)).alias("ts"))
    return grid.select(
        key,
        "ts",
        (slots_between("ts", w.start()) + 1).alias("slot_no"),
        (F.col("ts") >= w.score_start()).alias("is_horizon"),
    )


def horizon_grid(keys: DataFrame, w: ForecastWindow, key: str = "region") -> DataFrame:
    """The future slots ``score_start`` to ``score_end``, with ``lead`` 1, 2, ..."""
    grid = keys.select(key).select(
        key, F.explode(slot_sequence(w, w.score_start_us, w.score_end_us)).alias("ts")
    )
    return grid.select(key, "ts", (slots_between("ts", w.score_start()) + 1).cast("int").alias("lead"))


def regions_of(df: DataFrame, key: str = "region") -> DataFrame:
    """The distinct series keys of a table (the regions to forecast)."""
    return df.select(key).distinct()
