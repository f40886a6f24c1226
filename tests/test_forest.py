"""Forests of many regions, fitted and applied together."""

from pyspark.sql import functions as F

from gridcast.functions import trees
from gridcast.operators import forest
from gridcast.schemas import PREDICTORS


def training_rows(spark, n_regions, n_rows=60):
    rows = spark.range(n_regions * n_rows).select(
        (F.col("id") % n_regions).cast("string").alias("region"), F.timestamp_seconds("id").alias("ts"), (F.col("id") % 7).cast("double").alias("load")
    )
    return rows.select("*", *[(F.col("load") * (i % 3)).alias(c) for i, c in enumerate(PREDICTORS)])


def test_more_regions_need_no_more_jobs(spark, tmp_path):
    jobs = {}
    for n in (2, 12):
        rows, group = training_rows(spark, n), f"forests-{n}"
        spark.sparkContext.setJobGroup(group, group)
        assert forest.train_forests(rows, f"{tmp_path}/{n}") == {}
        paths = {str(r): f"{tmp_path}/{n}/{forest.FOLDER}={r}" for r in range(n)}
        errors, folders = forest.predict_regions(paths, rows, f"{tmp_path}/predicted-{n}")
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        assert set(errors.values()) == {None} and set(errors) == set(paths)
        assert spark.read.parquet(*folders).count() == rows.count()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[2] == jobs[12] > 0


def test_a_failing_fit_and_a_damaged_model_fail_their_region_alone(spark, tmp_path):
    def fit(rows, **params):
        if rows["region"][0].as_py() == "1":
            raise ValueError("made up for this test")
        return trees.fit_region(rows, **params)

    rows = training_rows(spark, 5)
    assert forest.train_forests(rows, f"{tmp_path}/models", fit=fit) == {"1": "training failed: ValueError: made up for this test"}
    paths = {r: f"{tmp_path}/models/{forest.FOLDER}={r}" for r in "0234"}
    for part in (tmp_path / "models" / f"{forest.FOLDER}=3").glob("*.parquet"):
        part.write_bytes(b"damaged for this test")
        part.with_name(f".{part.name}.crc").unlink()
    errors, folders = forest.predict_regions(paths, rows, f"{tmp_path}/predicted")
    assert [r for r, error in errors.items() if error] == ["3"]
    assert {r.region for r in spark.read.parquet(*folders).select("region").distinct().collect()} == {"0", "2", "4"}


def test_regions_without_rows_are_found_by_the_fit(spark, tmp_path):
    errors = forest.train_forests(training_rows(spark, 1), f"{tmp_path}/models", expected=["0", "1"])
    assert errors == {"1": forest.NO_TRAINING_ROWS_ERROR}
