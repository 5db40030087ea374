"""Approximate and iterative queries checked against brute-force answers."""

import os

import numpy as np
from pyspark.sql import functions as F

from marketlens.jobs import batch
from tests.support import duck_connection


def _source(data_root, name="sf0.01"):
    return os.path.join(data_root, name)


def test_unique_customers_within_two_percent(spark, data_root):
    source = _source(data_root)
    got = {r[0]: r[1] for r in batch.approx_unique_customers_by_month(spark, source).collect()}
    exact = {r["purchase_month"]: (r["n"], r["orders"]) for r in batch.fact_orders(spark, source)
             .groupBy("purchase_month").agg(F.countDistinct("customer_unique_id").alias("n"),
                                            F.count("order_id").alias("orders")).collect()}
    assert got.keys() == exact.keys()
    for month, (n, orders) in exact.items():
        assert abs(got[month] - n) <= 0.02 * n, month
        assert 0 <= got[month] <= orders


def test_quantiles_are_values_of_the_right_rank(spark, data_root):
    source = _source(data_root)
    got = batch.approx_delivery_days_quantiles(spark, source).collect()
    orders = batch.clean_orders(spark, source).select(
        "purchase_month", "is_delivered", "delivery_days").toPandas()
    months = set(orders["purchase_month"].where(orders["purchase_month"].notna(), None))
    assert {r["purchase_month"] for r in got} == months
    for r in got:
        sel = orders[(orders["purchase_month"].isna() if r["purchase_month"] is None
                      else orders["purchase_month"] == r["purchase_month"])
                     & orders["is_delivered"] & orders["delivery_days"].notna()]
        values = np.sort(sel["delivery_days"].to_numpy())
        n = len(values)
        assert r["delivered_with_days"] == n
        for q, v in ((0.5, r["p50_delivery_days"]), (0.9, r["p90_delivery_days"]),
                     (0.99, r["p99_delivery_days"])):
            if n == 0:
                assert v is None
                continue
            assert v in values
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_sellers_match_exact_counts(spark, data_root):
    source = _source(data_root)
    got = {r[0]: r[1] for r in batch.approx_top_sellers(spark, source).collect()}
    con = duck_connection(source)
    counts = dict(con.sql("SELECT seller_id, count(*) FROM order_items GROUP BY 1").fetchall())
    n = sum(counts.values())
    for seller, c in counts.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.009 * n:
            assert seller not in got
    for seller, est in got.items():
        assert abs(est - counts[seller]) <= 0.001 * n


def test_region_clustering_is_a_fixed_point(spark, data_root):
    source = _source(data_root, "sf0.001")
    got = batch.zip_region_clustering(spark, source).toPandas()
    pts = batch.geolocation_by_zip(spark, source).toPandas().dropna(subset=["lat", "lng"])
    assert sorted(got["zip_code_prefix"]) == sorted(pts["zip_code_prefix"])
    assert set(got["cluster_id"]) == set(range(27))
    merged = got.merge(pts, on="zip_code_prefix")
    centers = merged.groupby("cluster_id")[["center_lat", "center_lng"]].first()
    means = merged.groupby("cluster_id")[["lat", "lng"]].mean()
    assert np.allclose(centers.to_numpy(), means.to_numpy(), atol=1e-6)
    c = centers.to_numpy()
    xy = merged[["lat", "lng"]].to_numpy()
    d = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(xy)), merged["cluster_id"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)
