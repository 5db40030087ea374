"""Quotients are rounded once."""

import pytest
from pyspark.sql import functions as F

from marketlens.functions.numbers import rounded_quotient
from marketlens.operators.geo import zip_region_clustering


def test_rounded_once(spark):
    rows = spark.createDataFrame([(1, 20_100, 4), (1, 20_000, 4), (10_000, 20_001, 0), (-1, 2, 0), (5, 0, 0)], "a long, b long, places int")
    got = {(r.a, r.b): r for r in rows.select("*", rounded_quotient(F.col("a"), F.col("b"), 4).alias("four"),
                                              rounded_quotient(F.col("a"), F.col("b"), 0).alias("whole")).collect()}
    assert got[1, 20_100].four == 0 and got[1, 20_000].four == 0.0001
    assert got[10_000, 20_001].whole == 0 and got[-1, 2].whole == -1 and got[5, 0].four is None


def test_too_few_points_for_the_regions(spark):
    points = spark.createDataFrame([(str(i), float(i % 3), 0.0) for i in range(30)], "zip_code_prefix string, lat double, lng double")
    with pytest.raises(ValueError):
        zip_region_clustering(points, k=4)
    assert zip_region_clustering(points, k=3).select("cluster_id").distinct().count() == 3
