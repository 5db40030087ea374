"""What customers complain about, and who causes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.parse import day_span
from marketlens.operators.kpi import exact_mean


def late_delivery_causes(clean_orders: DataFrame, clean_order_items: DataFrame) -> DataFrame:
    """Late orders of each seller, by who caused the delay.

    A seller did if the carrier got the order after the earliest shipping deadline of the seller's lines in
    it. Otherwise transit did. The cause is unknown if either time is missing.
    """
    late = clean_orders.filter("is_late_delivery").select("order_id", F.col("order_delivered_carrier_date").alias("handover"))
    deadlines = clean_order_items.join(late, "order_id").groupBy("seller_id", "order_id", "handover").agg(
        F.min("shipping_limit_date").alias("deadline"))
    by_seller = F.col("handover") > F.col("deadline")
    return deadlines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("late_orders"), F.count_if(by_seller).alias("seller_caused"),
        F.count_if(~by_seller).alias("transit_caused"), F.count_if(by_seller.isNull()).alias("unknown_cause"),
        exact_mean(F.when(by_seller, day_span(F.col("handover"), F.col("deadline")))).alias("avg_handover_delay_days"))


def response_to_late_deliveries(scorecard: DataFrame, monthly_kpis: DataFrame) -> DataFrame:
    """Rank sellers by how their review scores change after months with many late deliveries.

    A month counts if the seller's late rate exceeds that of the whole market. Its score is compared with
    the seller's next month that has one. Equal changes share the lowest rank.
    """
    market = monthly_kpis.select("purchase_month", F.col("late_delivery_rate").alias("market_rate"))
    later = F.lead("avg_review_score").over(Window.partitionBy("seller_id").orderBy("purchase_month"))
    changes = (scorecard.filter("purchase_month is not null and avg_review_score is not null")
               .withColumn("change", later - F.col("avg_review_score"))
               .join(market, "purchase_month").filter("late_delivery_rate > market_rate and change is not null"))
    sellers = changes.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("high_late_months"),
        F.round(F.avg(F.col("change").cast("decimal(38,18)")), 6).cast("double").alias("avg_score_change"))
    # Scores lie within a fixed range, so there are at most some million rounded changes to put in order.
    higher = Window.orderBy(F.desc("avg_score_change")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sellers.groupBy("avg_score_change").agg(F.count(F.lit(1)).alias("sellers")).select(
        "avg_score_change", (F.coalesce(F.sum("sellers").over(higher), F.lit(0)) + 1).alias("recovery_rank"))
    return sellers.join(ranks, "avg_score_change").select("seller_id", "high_late_months", "avg_score_change", "recovery_rank")


def review_word_scores(clean_reviews: DataFrame) -> DataFrame:
    """For each word of the comments, how many scored reviews use it and their mean score.

    Words are runs of letters and combining marks in lower case. A review is a pair of review and order id;
    repeated rows and repeated words count once.
    """
    reviews = clean_reviews.filter("review_score is not null and has_review_comment").dropDuplicates(["review_id", "order_id"])
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    return reviews.select("review_score", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("review_score").alias("avg_review_score"))
