"""KPIs, rankings and the business reports built on the facts.

Aggregations are grouped aggregates with map-side partial aggregation, so a
hot month, seller or state is pre-combined in every task before the shuffle.
Ratios divide doubles with ``try_divide`` (null instead of an error on 0).
Order ids are unique in the order fact, so orders are counted without DISTINCT.
Top-k reports use ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import rounded_quotient

MONEY_SUM = "decimal(38,2)"

MONTHLY_KPI_COLUMNS = (
    "purchase_month", "total_revenue", "item_price_revenue",
    "freight_revenue", "payment_revenue", "payment_order_variance",
    "total_orders", "delivered_orders", "late_delivery_count",
    "avg_delivery_days", "unique_customers", "unique_sellers",
    "average_order_value", "late_delivery_rate")

# Columns of the order fact behind the monthly figures and the control totals.
MONTHLY_ORDER_INPUTS = (
    "order_id", "customer_unique_id", "purchase_month", "is_delivered",
    "is_late_delivery", "delivery_days", "item_price_total", "freight_total",
    "total_revenue", "payment_total", "payment_order_variance")

CONTROL_METRICS = (
    "total_orders", "delivered_orders", "late_delivery_count",
    "unique_customers", "item_price_revenue", "freight_revenue",
    "total_revenue", "payment_revenue", "payment_order_variance_total",
    "payment_variance_order_count", "average_order_value",
    "missing_product_category_count", "unique_sellers",
    "data_quality_issue_count")


def ratio(numerator, denominator):
    """Double division that gives null on a zero or null denominator."""
    num = numerator if not isinstance(numerator, str) else F.col(numerator)
    den = denominator if not isinstance(denominator, str) else F.col(denominator)
    return F.try_divide(num.cast("double"), den.cast("double"))


def exact_mean(c) -> Column:
    """Mean of a double column summed as decimals, so the result does not
    depend on the order in which partitions are combined."""
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast("decimal(38,18)")).cast("double")


def _order_measures():
    return [
        F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("item_price_total").cast(MONEY_SUM).alias("item_price_revenue"),
        F.sum("freight_total").cast(MONEY_SUM).alias("freight_revenue"),
        F.sum("payment_total").cast(MONEY_SUM).alias("payment_revenue"),
        F.sum("payment_order_variance").cast(MONEY_SUM).alias(
            "payment_order_variance"),
        F.count("order_id").alias("total_orders"),
        F.count_if(F.col("is_delivered")).alias("delivered_orders"),
        F.count_if(F.col("is_late_delivery")).alias("late_delivery_count"),
        exact_mean("delivery_days").alias("avg_delivery_days"),
        F.countDistinct("customer_unique_id").alias("unique_customers"),
    ]


def monthly_kpi_summary(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Thirteen measures per purchase month, null month first.

    Sellers come from the line fact; the null month matches the null month.
    """
    months = fact_orders.groupBy("purchase_month").agg(*_order_measures())
    sellers = fact_items.groupBy(F.col("purchase_month").alias("_month")).agg(
        F.countDistinct("seller_id").alias("unique_sellers"))
    joined = months.join(
        sellers, months["purchase_month"].eqNullSafe(sellers["_month"]), "left")
    return joined.select(
        "purchase_month", "total_revenue", "item_price_revenue",
        "freight_revenue", "payment_revenue", "payment_order_variance",
        "total_orders", "delivered_orders", "late_delivery_count",
        "avg_delivery_days", "unique_customers",
        F.coalesce("unique_sellers", F.lit(0).cast("bigint")).alias("unique_sellers"),
        ratio("total_revenue", "total_orders").alias("average_order_value"),
        ratio("late_delivery_count", "delivered_orders").alias("late_delivery_rate"),
    ).orderBy(F.col("purchase_month").asc_nulls_first())


def monthly_revenue_trend(kpis: DataFrame) -> DataFrame:
    return kpis.select("purchase_month", "total_revenue").orderBy(
        F.col("purchase_month").asc_nulls_first())


def control_totals(fact_orders: DataFrame, fact_items: DataFrame,
                   issue_count: DataFrame | None = None,
                   clean_products: DataFrame | None = None,
                   clean_geo: DataFrame | None = None) -> DataFrame:
    """Fourteen whole-data metrics as (metric, value) rows.

    ``issue_count`` is a one-row frame holding ``data_quality_issue_count``
    (for a published issue log). Without it the count is derived from the
    rule inputs: the four order rules are counted in the same aggregate
    that computes the order totals, so the order fact is read once, and the
    product and geolocation rules add their own counts. The one-row
    aggregates are combined by a cross join of single rows and unpivoted;
    sums of empty input are 0 and the order value is null.
    """
    from marketlens.operators import quality

    zero = F.lit(0)
    rule_counts = []
    if issue_count is None:
        rule_counts = [F.count_if(F.coalesce(c, F.lit(False))).alias(f"_rule_{i}")
                       for i, c in enumerate(quality.order_rule_conditions().values())]
    orders = fact_orders.agg(*rule_counts,
        F.count("order_id").alias("total_orders"),
        F.count_if(F.col("is_delivered")).alias("delivered_orders"),
        F.count_if(F.col("is_late_delivery")).alias("late_delivery_count"),
        F.countDistinct("customer_unique_id").alias("unique_customers"),
        F.coalesce(F.sum("item_price_total"), zero).alias("item_price_revenue"),
        F.coalesce(F.sum("freight_total"), zero).alias("freight_revenue"),
        F.coalesce(F.sum("total_revenue"), zero).alias("total_revenue"),
        F.coalesce(F.sum("payment_total"), zero).alias("payment_revenue"),
        F.coalesce(F.sum("payment_order_variance"), zero).alias(
            "payment_order_variance_total"),
        F.count_if(F.col("has_payment_variance_flag")).alias(
            "payment_variance_order_count"))
    items = fact_items.agg(
        F.count_if(F.col("missing_product_category_flag")).alias(
            "missing_product_category_count"),
        F.countDistinct("seller_id").alias("unique_sellers"))
    wide = orders.crossJoin(items)
    if issue_count is None:
        products = quality.dq_missing_category(clean_products).agg(
            F.count(F.lit(1)).alias("_rule_products"))
        geo = quality.duplicate_row_count(clean_geo).select(
            F.when(F.col("duplicate_rows") > 0, 1).otherwise(0).alias("_rule_geo"))
        rules = [F.col(f"_rule_{i}") for i in range(len(rule_counts))]
        wide = wide.crossJoin(products).crossJoin(geo).withColumn(
            "data_quality_issue_count",
            sum(rules, F.col("_rule_products") + F.col("_rule_geo")))
    else:
        wide = wide.crossJoin(issue_count.select("data_quality_issue_count"))
    money = ("item_price_revenue", "freight_revenue", "total_revenue",
             "payment_revenue", "payment_order_variance_total")
    values = {m: F.col(m).cast("double") for m in CONTROL_METRICS}
    for m in money:
        values[m] = F.round(F.col(m), 2).cast("double")
    values["average_order_value"] = rounded_quotient(
        F.round(F.col("total_revenue") * 100).cast("decimal(30,0)"), F.col("total_orders"), 0) / 100
    typed = wide.select(*[values[m].alias(m) for m in CONTROL_METRICS])
    return typed.unpivot([], list(CONTROL_METRICS), "metric", "value")


def executive_kpis(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """One row of headline figures computed from the facts."""
    orders = fact_orders.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        F.count_if(F.col("is_delivered")).alias("delivered_orders"),
        F.count_if(F.col("is_late_delivery")).alias("_late"),
        exact_mean("delivery_days").alias("avg_delivery_days"),
        F.coalesce(F.sum("payment_order_variance"), F.lit(0)).cast(MONEY_SUM).alias(
            "payment_order_variance_total"))
    items = fact_items.agg(F.count_if(F.col("missing_product_category_flag")).alias(
        "missing_product_category_count"))
    return orders.crossJoin(items).select(
        "total_revenue", "total_orders",
        ratio("total_revenue", "total_orders").alias("average_order_value"),
        "delivered_orders",
        ratio("_late", "delivered_orders").alias("late_delivery_rate"),
        "avg_delivery_days", "missing_product_category_count",
        "payment_order_variance_total")


def _ranked(df: DataFrame, order_cols: list, k: int, rank_name: str) -> DataFrame:
    """Top-k rows by ``order_cols`` with a 1-based rank (k rows at most)."""
    top = df.orderBy(*order_cols).limit(k)
    w = Window.orderBy(*order_cols)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_categories(fact_items: DataFrame, k: int = 10) -> DataFrame:
    grouped = fact_items.groupBy("product_category_label").agg(
        F.sum("line_revenue").cast(MONEY_SUM).alias("line_revenue"))
    return _ranked(grouped, [F.col("line_revenue").desc(),
                             F.col("product_category_label").asc_nulls_last()],
                   k, "revenue_rank")


def customer_state_totals(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.groupBy("customer_state").agg(
        F.count("order_id").alias("order_count"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"))


def top_customer_states(fact_orders: DataFrame, by: str = "order_count",
                        k: int = 10) -> DataFrame:
    """States ranked by ``order_count`` or ``total_revenue``; ties by state."""
    if by not in ("order_count", "total_revenue"):
        raise ValueError(f"cannot rank states by {by!r}")
    return _ranked(customer_state_totals(fact_orders),
                   [F.col(by).desc(), F.col("customer_state").asc_nulls_last()],
                   k, "state_rank")


def top_sellers(fact_items: DataFrame, k: int = 10) -> DataFrame:
    grouped = fact_items.groupBy("seller_id").agg(
        F.sum("line_revenue").cast(MONEY_SUM).alias("line_revenue"),
        F.count(F.lit(1)).alias("line_count"))
    return _ranked(grouped, [F.col("line_revenue").desc(),
                             F.col("seller_id").asc_nulls_last()],
                   k, "seller_rank")


def category_revenue_mix(fact_items: DataFrame) -> DataFrame:
    """Each label's line revenue and its share of all line revenue.

    The grand total is a one-row aggregate of the grouped result, joined back
    by a single-row cross join (Spark broadcasts the one row).
    """
    grouped = fact_items.groupBy("product_category_label").agg(
        F.sum("line_revenue").cast(MONEY_SUM).alias("line_revenue"),
        F.count(F.lit(1)).alias("line_count"))
    total = grouped.agg(F.sum("line_revenue").alias("_total"))
    return grouped.crossJoin(total).select(
        "product_category_label", "line_revenue", "line_count",
        F.when(F.col("_total") != 0, ratio("line_revenue", "_total")).alias(
            "revenue_share"))


def category_monthly_revenue(fact_items: DataFrame) -> DataFrame:
    return fact_items.groupBy("purchase_month", "product_category_label").agg(
        F.sum("line_revenue").cast(MONEY_SUM).alias("line_revenue"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_id").alias("order_count"))


def _distinct_order_flags(fact_items: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (group, order) with the order's flags (any line sets it)."""
    return fact_items.groupBy(*keys, "order_id").agg(
        F.bool_or(F.coalesce("is_delivered", F.lit(False))).alias("_delivered"),
        F.bool_or(F.coalesce("is_late_delivery", F.lit(False))).alias("_late"))


def delivery_risk(fact_items: DataFrame, by: str) -> DataFrame:
    """Late ÷ delivered orders per group, each order counted once per group."""
    per_order = _distinct_order_flags(fact_items, [by])
    return per_order.groupBy(by).agg(
        F.count("order_id").alias("order_count"),
        F.count_if("_delivered").alias("delivered_orders"),
        F.count_if("_late").alias("late_orders"),
    ).withColumn("late_delivery_rate", ratio("late_orders", "delivered_orders"))


def seller_monthly_scorecard(fact_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per seller and month: revenue, distinct orders, flags and review score.

    Lines are first combined per (seller, month, order), which both counts
    each order once and pre-aggregates the revenue, then rolled up per group.
    """
    per_order = fact_items.groupBy("seller_id", "purchase_month", "order_id").agg(
        F.sum("line_revenue").alias("_revenue"),
        F.bool_or(F.coalesce("is_delivered", F.lit(False))).alias("_delivered"),
        F.bool_or(F.coalesce("is_late_delivery", F.lit(False))).alias("_late"))
    scores = fact_orders.filter(F.col("avg_review_score").isNotNull()).groupBy(
        F.col("order_id").alias("_oid")).agg(
        F.avg("avg_review_score").alias("_score"))
    scored = per_order.join(scores, per_order["order_id"] == scores["_oid"], "left")
    return scored.groupBy("seller_id", "purchase_month").agg(
        F.sum("_revenue").cast(MONEY_SUM).alias("line_revenue"),
        F.count("order_id").alias("order_count"),
        F.count_if("_delivered").alias("delivered_orders"),
        F.count_if("_late").alias("late_orders"),
        F.avg("_score").alias("avg_review_score"),
    ).select("seller_id", "purchase_month", "line_revenue", "order_count",
             "delivered_orders", "late_orders",
             ratio("late_orders", "delivered_orders").alias("late_delivery_rate"),
             "avg_review_score")


def customer_state_delivery(delivery: DataFrame) -> DataFrame:
    return delivery.groupBy("customer_state", "purchase_month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if("is_delivered").alias("delivered_orders"),
        F.count_if("is_late_delivery").alias("late_orders"),
        exact_mean(F.when(F.col("is_delivered"), F.col("delivery_days"))).alias(
            "avg_delivery_days"),
    ).withColumn("late_delivery_rate", ratio("late_orders", "delivered_orders")).select(
        "customer_state", "purchase_month", "order_count", "delivered_orders",
        "late_orders", "late_delivery_rate", "avg_delivery_days")


def review_score_by_delivery_status(fact_orders: DataFrame) -> DataFrame:
    """Review figures per delivery risk status, over delivery x order rows.

    The delivery fact is a projection of the order fact, so pairing the two
    by ``order_id`` is computed without a join: every order-fact row carries
    its order's review totals (a window per order, which needs no shuffle
    because the fact is partitioned by ``order_id``) and is weighted by them.
    """
    per_order = Window.partitionBy("order_id")
    status = (F.when(F.col("is_late_delivery"), F.lit("Delivered Late"))
              .when(F.col("is_delivered"), F.lit("Delivered On Time"))
              .otherwise(F.lit("Not Delivered")))
    rows = fact_orders.select(
        status.alias("delivery_risk_status"),
        F.count(F.lit(1)).over(per_order).alias("_m"),
        F.count_if(F.col("review_count") > 0).over(per_order).alias("_reviewed"),
        F.sum("avg_review_score").over(per_order).alias("_score_sum"),
        F.count("avg_review_score").over(per_order).alias("_score_n"),
        F.count_if("has_review_comment").over(per_order).alias("_comments"))
    return rows.groupBy("delivery_risk_status").agg(
        F.sum("_m").alias("order_count"),
        F.sum("_reviewed").alias("reviewed_orders"),
        F.try_divide(F.sum("_score_sum"), F.sum("_score_n").cast("double")).alias(
            "avg_review_score"),
        ratio(F.sum("_comments"), F.sum("_m")).alias("comment_share"))


def payment_method_mix_by_month(fact_pays: DataFrame) -> DataFrame:
    grouped = fact_pays.groupBy("purchase_month", "payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").cast(MONEY_SUM).alias("payment_value"),
        F.avg("payment_installments").alias("avg_installments"))
    month_total = grouped.groupBy(F.col("purchase_month").alias("_m")).agg(
        F.sum("payment_value").alias("_month_value"))
    joined = grouped.join(
        month_total, grouped["purchase_month"].eqNullSafe(month_total["_m"]), "left")
    share = F.when(F.col("_month_value") != 0, ratio("payment_value", "_month_value"))
    return joined.select("purchase_month", "payment_type", "payment_count",
                         "payment_value", share.alias("value_share"),
                         "avg_installments")


def customer_order_history(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.groupBy("customer_unique_id").agg(
        F.count("order_id").alias("order_count"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.countDistinct("customer_state").alias("state_count"),
    ).withColumn("is_repeat_customer", F.col("order_count") >= 2).select(
        "customer_unique_id", "order_count", "total_revenue", "first_purchase",
        "last_purchase", "is_repeat_customer", "state_count")


def seller_customer_state_flows(fact_items: DataFrame) -> DataFrame:
    return fact_items.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        F.sum("line_revenue").cast(MONEY_SUM).alias("line_revenue"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight"))


def review_response_times(clean_reviews: DataFrame) -> DataFrame:
    """Review rows, answered rows and mean answer delay per creation month and score.

    The delay is answer time minus creation time in hours; rows with either
    time missing are counted but carry no delay.
    """
    from marketlens.functions.parse import day_span, month_key

    hours = day_span(F.col("review_answer_timestamp"), F.col("review_creation_date")) * 24
    return clean_reviews.groupBy(
        month_key(F.col("review_creation_date").cast("date")).alias("review_month"),
        "review_score",
    ).agg(F.count(F.lit(1)).alias("review_count"),
          F.count(hours).alias("answered_count"),
          exact_mean(hours).alias("avg_answer_hours"),
          F.count_if("has_review_comment").alias("commented_count"))


REPEAT_WINDOWS_DAYS = (30, 90, 180)


def repeat_purchase_cohorts(fact_orders: DataFrame) -> DataFrame:
    """Per first-purchase month: customers and those buying again within 30/90/180 days.

    A person's first and second distinct purchase times come from a
    ``dense_rank() <= 2`` window per person, which Spark plans as a group
    limit that keeps two times per person in every task before the shuffle.
    """
    from marketlens.functions.parse import day_span, month_key

    person = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp")
    times = (fact_orders.filter(F.col("customer_unique_id").isNotNull()
                                & F.col("order_purchase_timestamp").isNotNull())
             .select("customer_unique_id", "order_purchase_timestamp")
             .withColumn("_rank", F.dense_rank().over(person))
             .filter(F.col("_rank") <= 2))
    firsts = times.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("_first"),
        F.min(F.when(F.col("_rank") == 2, F.col("order_purchase_timestamp"))).alias("_second"))
    gap = day_span(F.col("_second"), F.col("_first"))
    return firsts.groupBy(month_key(F.col("_first").cast("date")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(gap <= days).alias(f"repeat_within_{days}d") for days in REPEAT_WINDOWS_DAYS])
