"""Sketch-based and bounded-error estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size as log2 of its buckets: 2^16 buckets give a relative
# standard error near 0.4 %, so a 2 % bound holds at about five standard
# errors; small months are counted exactly by the sketch's list mode.
DISTINCT_LG_K = 16
# Rank error of the quantile sketch is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_unique_customers_by_month(fact_orders: DataFrame,
                                     lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """HLL-sketch distinct customers per month, capped by the order count.

    Sketches merge map-side like any partial aggregate and can be stored and
    merged later, so months can also be combined incrementally.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k))
    return fact_orders.groupBy("purchase_month").agg(
        F.least(estimate, F.count("order_id")).cast("double").alias("approx_unique_customers"))


def approx_delivery_days_quantiles(clean_orders: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, p90 and p99 of delivery days of delivered orders per month."""
    days = F.when(F.col("is_delivered"), F.col("delivery_days"))
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return clean_orders.groupBy("purchase_month").agg(
        F.count(days).alias("delivered_with_days"), q.alias("_q")).select(
        "purchase_month", "delivered_with_days",
        F.col("_q")[0].alias("p50_delivery_days"),
        F.col("_q")[1].alias("p90_delivery_days"),
        F.col("_q")[2].alias("p99_delivery_days"))


def heavy_sellers(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all lines.

    Counts are exact: one grouped count whose partial aggregation runs in
    every task, so even a seller with a large share of the lines is combined
    map-side. The total is summed from the same grouped result, a one-row
    frame joined back, so the lines are read once.
    """
    counts = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c").alias("_n"))
    return counts.crossJoin(total).filter(
        F.col("_c") >= F.lit(share) * F.col("_n")).select(
        "seller_id", F.col("_c").cast("double").alias("approx_line_count"))
