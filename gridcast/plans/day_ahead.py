"""Forecasts further ahead than the shortest load lag, such as the next day's.

Beyond six hours some lags of a slot lie in the forecast period itself. The period is
therefore scored in blocks as long as the shortest lag: each block takes the predictions
of the blocks before it as its lags. Four blocks make a day, whatever the number of regions.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from gridcast.functions.timecols import HOUR_MICROS, SLOT_MICROS
from gridcast.functions.window import between, window_from_data
from gridcast.plans.forecast import stored_inputs
from gridcast.plans.grid import inputs_from
from gridcast.plans.tick import STORED_FEATURES, TickResult, build_step, empty_state, score_step, train_step
from gridcast.schemas import LAGS
from gridcast.session import checkpoint_root, prepare
from gridcast.sources.tables import read_parquet

DAY_AHEAD = "region string, ts timestamp, lead int, temperature double, lag24 double, load double"


def with_predicted_lags(horizon: DataFrame, predictions: DataFrame) -> DataFrame:
    """Feature rows whose lags on slots of `predictions` (region, ts, load) are the predicted loads."""
    reached = F.timestamp_micros(F.unix_micros("ts") + F.col("lag").cast("long") * SLOT_MICROS)
    predicted = (
        predictions.select("region", "ts", "load", F.explode(F.array(*map(F.lit, LAGS))).alias("lag"))
        .groupBy("region", reached.alias("ts"))
        .agg(*[F.max(F.when(F.col("lag") == k, F.col("load"))).alias(f"predicted{k}") for k in LAGS])
    )
    lags = {f"lag{k}": F.coalesce(f"predicted{k}", f"lag{k}") for k in LAGS}
    return horizon.join(predicted, ["region", "ts"], "left").withColumns(lags).select(horizon.columns)


def forecast_ahead(spark: SparkSession, cd: DataFrame, ct: DataFrame, hours: int = 24) -> DataFrame:
    """Forecast all regions of `cd` for the `hours` after its latest time.

    Returns region, ts, lead (from 1), temperature and lag24 as the model saw them, and
    load (the prediction). A region that fails anywhere has no rows. Works on tables of its
    own, so no stored forecast or model changes.
    """
    prepare(spark)
    checkpoint_root(spark)
    window = window_from_data(cd)
    window = replace(window, score_end_us=window.end_us + hours * HOUR_MICROS)
    x = inputs_from(cd, ct, window)
    state = empty_state(spark, "ahead")
    result = TickResult(window=window, regions=sorted(r.region for r in x.regions.collect()))
    build_step(spark, state, x, result)
    train_step(spark, state, result)

    blocks: list[DataFrame] = []
    length = min(LAGS) * SLOT_MICROS
    for first in range(window.score_start_us, window.score_end_us + 1, length):

        def block(horizon: DataFrame) -> DataFrame:
            rows = between(horizon, first, first + length - SLOT_MICROS)
            if not blocks:
                return rows
            # Written once by region, as each region's rows are then read by its own model.
            path = f"{state.root}/horizon/{first}"
            filled = with_predicted_lags(rows, reduce(DataFrame.unionByName, blocks))
            filled.repartition("region").write.partitionBy("region").parquet(path)
            return read_parquet(spark, path, STORED_FEATURES)

        score_step(spark, state, result, block, [StructField(c, DoubleType()) for c in ("temperature", "lag24")])
        if not result.scored:
            return spark.createDataFrame([], DAY_AHEAD)
        blocks.append(result.predictions)
        result.trained = result.scored

    lead = (F.unix_micros("ts") - F.lit(window.end_us)) / SLOT_MICROS
    forecast = reduce(DataFrame.unionByName, blocks).where(F.col("region").isin(result.scored))
    return forecast.select("region", "ts", lead.cast("int").alias("lead"), "temperature", "lag24", "load")


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 24 hours of every region, for day-ahead planning and trading."""
    return forecast_ahead(spark, *stored_inputs(spark, data_dir))
