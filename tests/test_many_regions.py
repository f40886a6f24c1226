"""Tasks hold a few regions each, however many regions there are."""

from pyspark.sql import functions as F

from gridcast.functions.window import forecast_window
from gridcast.operators.align import REGIONS_PER_TASK, by_region, densify


def test_many_regions_are_dealt_to_more_tasks(spark):
    regions = spark.range(20 * REGIONS_PER_TASK).selectExpr("cast(id as string) AS region")
    dealt = by_region(regions, regions)
    assert dealt.rdd.getNumPartitions() == 20
    assert sorted(dealt.collect()) == sorted(regions.collect())


def test_slots_are_made_where_their_regions_are(spark):
    regions = spark.range(3).selectExpr("cast(id as string) AS region")
    w = forecast_window(1_700_000_000_000_000)
    cd = regions.select("region", w.end().alias("ts"), F.lit(1.0).alias("load"))
    ct = regions.select("region", w.end().alias("ts"), F.lit(50.0).alias("temperature"))
    grid = densify(cd, ct, regions, w)
    assert grid.count() == grid.select("region", "ts").distinct().count() == 3 * w.n_slots
    plan = grid._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan.split("Exchange hashpartitioning(region")[0]
