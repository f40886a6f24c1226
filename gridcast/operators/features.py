"""Predictors of the feature table: lags, calendar parts, trend and Fourier terms.

All windows are partitioned by region and ordered by time, so the whole
feature derivation shares one partitioning and one sort with gap filling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.schemas import FEATURE_COLUMNS, LAGS

# Time-index rows per unit: t advances every 24 slots (6 hours).
ROWS_PER_UNIT = 24
# Period of the trend and of the Fourier waves, in units of t.
PERIOD = 365.25


def _by_time() -> Window:
    return Window.partitionBy("region").orderBy("ts")


def lag_features(df: DataFrame, col: str = "load", lags=LAGS) -> DataFrame:
    """``lag<K>`` = the value K grid rows earlier in the same region, NULL for the first K."""
    w = _by_time()
    return df.select("*", *[F.lag(col, k).over(w).alias(f"lag{k}") for k in lags])


def time_index(df: DataFrame, rows_per_unit: int = ROWS_PER_UNIT) -> DataFrame:
    """``row_no`` from 1 at the window start and ``t = floor((row_no - 1) / rows_per_unit)``."""
    row_no = F.row_number().over(_by_time())
    staged = df.select("*", row_no.cast("long").alias("row_no"))
    return staged.withColumn("t", F.floor((F.col("row_no") - 1) / F.lit(rows_per_unit)).cast("long"))


def _flag(cond: Column) -> Column:
    return cond.cast("int")


def calendar_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """UTC hour 0-23, weekday 1 (Sunday) to 7, month 1-12 and the weekend flag."""
    t = F.col(ts)
    return (
        df.withColumn("hourofday", F.hour(t))
        .withColumn("dayinweek", F.dayofweek(t))
        .withColumn("monofyear", F.month(t))
        .withColumn("weekend", _flag(F.col("dayinweek").isin(1, 7)))
    )


def daypart_flags(df: DataFrame, hour: str = "hourofday") -> DataFrame:
    """``businesstime`` for hours 8-18 and ``ismorning`` for 5-8, both inclusive."""
    h = F.col(hour)
    return df.withColumn("businesstime", _flag(h.between(8, 18))).withColumn(
        "ismorning", _flag(h.between(5, 8))
    )


def linear_trend(df: DataFrame, t: str = "t", period: float = PERIOD) -> DataFrame:
    return df.withColumn("linear_trend", F.col(t).cast("double") / F.lit(float(period)))


def fourier_features(
    df: DataFrame, t: str = "t", weekend: str = "weekend", period: float = PERIOD, order: int = 2
) -> DataFrame:
    """cos and sin of ``2 pi k t / period`` for k = 1..order, split into weekend
    (``wk_``) and weekday (``wd_``) columns; the other half is 0."""
    wk = F.col(weekend).cast("double")
    wd = F.lit(1.0) - wk
    out = df
    for k in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * k / period) * F.col(t).cast("double")
        c, s = F.cos(angle), F.sin(angle)
        out = (
            out.withColumn(f"wk_cos{k}", c * wk)
            .withColumn(f"wk_sin{k}", s * wk)
            .withColumn(f"wd_cos{k}", c * wd)
            .withColumn(f"wd_sin{k}", s * wd)
        )
    return out


def derive_features(filled: DataFrame) -> DataFrame:
    """The 30 feature columns from a gap-filled grid (region, ts, load, temperature)."""
    lagged = lag_features(filled.select("region", "ts", "load", "temperature"))
    indexed = time_index(lagged)
    dated = daypart_flags(calendar_features(indexed))
    terms = fourier_features(linear_trend(dated))
    return terms.select(*FEATURE_COLUMNS)
