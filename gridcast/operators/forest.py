"""One regression forest per region, all regions fitted and applied together.

Spark brings the rows of each region together and works on many regions side by side;
a region has a year of slots at most, whatever the number of regions. A forest depends
only on its region's rows and the fixed seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.functions.trees import apply_forest, fit_region, predictors_of
from gridcast.schemas import PREDICTORS

# Forest settings: fixed, with a fixed seed, so that reruns agree.
FOREST_PARAMS = dict(n_trees=10, max_depth=8, seed=20240229)

# A stored forest: its trees one after the other, each with room for all nodes down to the
# greatest depth. Node i has the children 2i + 1 and 2i + 2; a leaf has the feature -1.
FOREST = "region string, n_trees int, feature array<int>, threshold array<double>, value array<double>"

NO_TRAINING_ROWS_ERROR = "training failed: no complete training row"

# The partition column that gives each region's forest a folder of its own.
FOLDER = "forest_of"


def complete_rows(df: DataFrame, label: str = "load", predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    """Rows whose label and every predictor are present."""
    cond = F.col(label).isNotNull()
    for c in predictors:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def design_matrix(df: DataFrame, predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    """Every predictor additively, no encoding or scaling, as a ``features`` vector."""
    return VectorAssembler(inputCols=list(predictors), outputCol="features", handleInvalid="error").transform(df)


def training_summary(train: DataFrame) -> DataFrame:
    """Per region: n_train_rows, label_min and label_max of the complete training rows."""
    return train.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_train_rows"),
        F.min("load").alias("label_min"),
        F.max("load").alias("label_max"),
    )


def train_forests(
    train: DataFrame, folder: str, params: dict | None = None, fit: Callable = fit_region, expected: Sequence[str] = ()
) -> dict[str, str]:
    """Fit a forest for each region of ``train`` (complete training rows) and store it in a folder of its own.

    The folders are partitions of ``folder`` by FOLDER; those of other regions stay. Returns
    the errors of the regions whose fit failed, and of the ``expected`` ones without rows.
    """
    params = params or FOREST_PARAMS

    def one(rows: pa.Table) -> pa.Table:
        region = rows["region"][0].as_py()
        found = {"region": [region], "n_trees": [params["n_trees"]], "error": [None]}
        try:
            arrays = {name: [a.ravel()] for name, a in fit(rows, **params).items()}
        except Exception as exc:
            found["error"] = [f"training failed: {type(exc).__name__}: {exc}"]
            arrays = dict.fromkeys(("feature", "threshold", "value"), [None])
        return pa.table(found | arrays, schema=fitted)

    fitted = pa.schema(
        [("region", pa.string()), ("n_trees", pa.int32()), ("feature", pa.list_(pa.int32()))]
        + [(name, pa.list_(pa.float64())) for name in ("threshold", "value")]
        + [("error", pa.string())]
    )
    forests = train.select("region", "ts", "load", *PREDICTORS).groupBy("region").applyInArrow(one, f"{FOREST}, error string")
    seen = Observation()
    (
        forests.observe(seen, F.collect_list(F.struct("region", "error")).alias("fits"))
        .where(F.col("error").isNull())
        .select("*", F.col("region").alias(FOLDER))
        .drop("error")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FOLDER)
        .parquet(folder)
    )
    fits = {r["region"]: r["error"] for r in seen.get["fits"] or []}
    return {r: error for r, error in (dict.fromkeys(expected, NO_TRAINING_ROWS_ERROR) | fits).items() if error}


def predict_rows(paths: dict[str, str], rows: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Score each region's rows with its stored forest: region, ts, the `carried` columns, load (the prediction)."""
    forests = rows.sparkSession.read.schema(FOREST).parquet(*paths.values())
    kept = ["region", "ts", *carried]
    schema = StructType([*rows.select(*kept).schema.fields, *rows.select("load").schema.fields])

    def one(rows: pa.Table, stored: pa.Table) -> pa.Table:
        if not rows.num_rows or not stored.num_rows:
            return rows.select([*kept, "load"]).slice(0, 0)
        shape = (stored["n_trees"][0].as_py(), -1)
        forest = {c: stored[c].combine_chunks().flatten().to_numpy().reshape(shape) for c in ("feature", "threshold", "value")}
        return rows.select(kept).append_column("load", pa.array(apply_forest(forest, predictors_of(rows))))

    needed = rows.select(*dict.fromkeys([*kept, "load", *PREDICTORS]))
    return needed.groupBy("region").cogroup(forests.groupBy("region")).applyInArrow(one, schema)


def predict_regions(
    paths: dict[str, str], rows: DataFrame, out: str, carried: Sequence[str] = ()
) -> tuple[dict[str, str | None], list[str]]:
    """Score each region's rows with its own stored forest, and write them in new folders under ``out``.

    Returns each region's error, None for success, and the folders. One job writes all
    regions; if it fails, each half gets its own, and so on, so that a model that can't be
    read or applied fails its region alone.
    """
    errors: dict[str, str | None] = dict.fromkeys(paths)
    folders: list[str] = []
    waiting = [list(paths)]
    while waiting:
        regions = waiting.pop()
        folder = f"{out}/regions-{len(folders)}-{len(waiting)}-{len(regions)}"
        try:
            predict_rows({r: paths[r] for r in regions}, rows, carried).write.parquet(folder)
            folders.append(folder)
        except Exception as exc:
            if len(regions) == 1:
                errors[regions[0]] = f"predicting failed: {type(exc).__name__}: {exc}"
            else:
                waiting += [regions[: len(regions) // 2], regions[len(regions) // 2 :]]
    return errors, folders
