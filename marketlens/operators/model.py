"""Dimensional model: dimensions, facts, per-order rollups and variance.

Children are aggregated per order *before* they meet the order table, so no
join fans out. The joins that end on ``order_id`` are written last, which
lets the rollup aggregations and the order join share one hash partitioning
on ``order_id`` instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.clean import PRODUCT_MEASURES

VARIANCE_TOLERANCE = "0.05"

DIM_CUSTOMER_COLUMNS = ("customer_id", "customer_unique_id",
                        "customer_zip_code_prefix", "customer_city",
                        "customer_state")
DIM_PRODUCT_COLUMNS = ("product_id", "product_category_name",
                       "product_category_name_english",
                       "product_category_label", *PRODUCT_MEASURES)
DIM_SELLER_COLUMNS = ("seller_id", "seller_zip_code_prefix", "seller_city",
                      "seller_state")

FACT_ORDER_ITEMS_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "customer_id",
    "customer_unique_id", "order_status", "order_purchase_timestamp",
    "purchase_month", "product_category_name",
    "product_category_name_english", "product_category_label",
    "seller_state", "seller_city", "customer_state", "shipping_limit_date",
    "price", "freight_value", "line_revenue", "is_delivered",
    "is_late_delivery", "missing_product_category_flag")

FACT_PAYMENTS_COLUMNS = ("order_id", "payment_sequential", "payment_type",
                         "payment_installments", "payment_value",
                         "order_status", "order_purchase_timestamp",
                         "purchase_month")

FACT_ORDERS_COLUMNS = (
    "order_id", "customer_id", "customer_unique_id", "customer_city",
    "customer_state", "order_status", "order_purchase_timestamp",
    "purchase_date", "purchase_month", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "is_delivered", "delivery_days",
    "estimated_delivery_days", "days_late", "is_late_delivery",
    "item_price_total", "freight_total", "total_revenue", "payment_total",
    "payment_order_variance", "payment_variance_abs",
    "has_payment_variance_flag", "order_item_count", "unique_product_count",
    "unique_seller_count", "missing_product_category_count", "payment_count",
    "payment_methods", "max_payment_installments", "avg_review_score",
    "review_count", "has_review_comment", "average_order_value")

DELIVERY_COLUMNS = (
    "order_id", "customer_id", "customer_state", "order_status",
    "purchase_month", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date",
    "is_delivered", "delivery_days", "estimated_delivery_days", "days_late",
    "is_late_delivery", "total_revenue")

MONEY_TOTAL = "decimal(28,2)"

# Columns of the facts that come from a parent table. Parent ids are unique, so
# leaving out a parent whose columns nobody reads changes no row.
FROM_PRODUCTS = frozenset({"product_category_name", "product_category_name_english",
                           "product_category_label", "missing_product_category_flag"})
FROM_SELLERS = frozenset({"seller_state", "seller_city"})
FROM_CUSTOMERS = frozenset({"customer_unique_id", "customer_city", "customer_state"})
FROM_ORDERS = frozenset({"customer_id", "order_status", "order_purchase_timestamp",
                         "purchase_month", "is_delivered", "is_late_delivery"})

# Columns of the line fact that the per-order rollup reads.
ROLLUP_INPUTS = ("order_id", "order_item_id", "product_id", "seller_id", "price",
                 "freight_value", "line_revenue", "missing_product_category_flag")


def dim_customer(clean_customers: DataFrame) -> DataFrame:
    """Distinct cleaned customer records over all five columns."""
    return clean_customers.select(*DIM_CUSTOMER_COLUMNS).distinct()


def dim_product(clean_products: DataFrame) -> DataFrame:
    return clean_products.select(*DIM_PRODUCT_COLUMNS).distinct()


def dim_seller(clean_sellers: DataFrame) -> DataFrame:
    return clean_sellers.select(*DIM_SELLER_COLUMNS).distinct()


def with_customer(clean_orders: DataFrame, clean_customers: DataFrame,
                  columns: Sequence[str]) -> DataFrame:
    """Orders, joined to their customers only if ``columns`` names customer columns."""
    if FROM_CUSTOMERS.isdisjoint(columns):
        return clean_orders
    customers = clean_customers.select(
        F.col("customer_id").alias("_customer_id"), "customer_unique_id",
        "customer_city", "customer_state")
    return clean_orders.join(
        customers, clean_orders["customer_id"] == customers["_customer_id"],
        "left").drop("_customer_id")


def fact_order_items(clean_items: DataFrame, clean_orders: DataFrame,
                     clean_customers: DataFrame, clean_products: DataFrame,
                     clean_sellers: DataFrame,
                     columns: Sequence[str] = FACT_ORDER_ITEMS_COLUMNS) -> DataFrame:
    """Every cleaned line with its product, seller, order and customer context.

    With fewer ``columns``, only the parents that hold them are joined. Lines whose parents are absent are kept with nulls. Product and seller
    tables grow with the data, so no broadcast is forced: Spark broadcasts
    them only while their measured size is below the threshold, and AQE
    splits the partitions of hot sellers or products in a sort-merge join.
    """
    lines = clean_items
    if not FROM_PRODUCTS.isdisjoint(columns):
        products = clean_products.select(
            F.col("product_id").alias("_product_id"), "product_category_name",
            "product_category_name_english", "product_category_label")
        missing = (F.col("product_category_name").isNull()
                   | F.col("product_category_name_english").isNull()
                   | (F.col("product_category_name_english") == F.lit("unknown")))
        lines = lines.join(
            products, F.col("product_id") == F.col("_product_id"), "left").withColumn(
            "missing_product_category_flag", F.coalesce(missing, F.lit(True)))
    if not FROM_SELLERS.isdisjoint(columns):
        sellers = clean_sellers.select(F.col("seller_id").alias("_seller_id"),
                                       "seller_state", "seller_city")
        lines = lines.join(sellers, F.col("seller_id") == F.col("_seller_id"), "left")
    wanted = (FROM_ORDERS | FROM_CUSTOMERS).intersection(columns)
    if wanted:
        orders = with_customer(clean_orders, clean_customers, columns).select(
            F.col("order_id").alias("_order_id"), *sorted(wanted))
        lines = lines.join(orders, F.col("order_id") == F.col("_order_id"), "left")
    return lines.select(*columns)


def fact_payments(clean_payments: DataFrame, clean_orders: DataFrame) -> DataFrame:
    orders = clean_orders.select(F.col("order_id").alias("_order_id"),
                                 "order_status", "order_purchase_timestamp",
                                 "purchase_month")
    return clean_payments.join(
        orders, clean_payments["order_id"] == orders["_order_id"], "left"
    ).select(*FACT_PAYMENTS_COLUMNS)


def order_item_rollup(fact_items: DataFrame) -> DataFrame:
    """Per-order sums and counts of the line fact (also for unknown orders).

    Lines without the missing-category flag give no count of flagged lines. The few ids of an order are
    gathered and counted: distinct counts of two columns would copy every line twice before the shuffle.
    """
    figures = [
        F.sum("price").cast(MONEY_TOTAL).alias("item_price_total"),
        F.sum("freight_value").cast(MONEY_TOTAL).alias("freight_total"),
        F.sum("line_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        F.count("order_item_id").alias("order_item_count"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("unique_product_count"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("unique_seller_count")]
    if "missing_product_category_flag" in fact_items.columns:
        figures.append(F.count_if(F.col("missing_product_category_flag")).alias(
            "missing_product_category_count"))
    return fact_items.groupBy("order_id").agg(*figures)


def order_payment_rollup(clean_payments: DataFrame) -> DataFrame:
    """Per-order amount paid, payment count, most instalments, methods used.

    The method list names each type once, in order, and is null without any type. It is made from the set
    of the order's types, so payments are shuffled once, by order.
    """
    methods = F.array_sort(F.collect_set("payment_type"))
    return clean_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY_TOTAL).alias("payment_total"),
        F.count("payment_sequential").alias("payment_count"),
        F.max("payment_installments").alias("max_payment_installments"),
        F.when(F.size(methods) > 0, F.array_join(methods, ", ")).alias("payment_methods"))


def order_review_rollup(clean_reviews: DataFrame) -> DataFrame:
    return clean_reviews.groupBy("order_id").agg(
        F.avg("review_score").cast("double").alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_count"),
        F.coalesce(F.bool_or("has_review_comment"), F.lit(False)).alias(
            "has_review_comment"))


def payment_variance(df: DataFrame, tolerance: str = VARIANCE_TOLERANCE) -> DataFrame:
    """Paid minus revenue, its absolute value and a strictly-above flag.

    Money is decimal, so the comparison is exact in cents: a gap of exactly
    the tolerance is not flagged.
    """
    gap = (F.col("payment_total") - F.col("total_revenue")).cast(MONEY_TOTAL)
    return df.withColumns({
        "payment_order_variance": gap,
        "payment_variance_abs": F.abs(gap).cast(MONEY_TOTAL),
    }).withColumn(
        "has_payment_variance_flag",
        F.col("payment_variance_abs") > F.lit(tolerance).cast("decimal(10,2)"))


def fact_orders(clean_orders: DataFrame, clean_customers: DataFrame,
                fact_items: DataFrame, clean_payments: DataFrame,
                clean_reviews: DataFrame,
                columns: Sequence[str] = FACT_ORDERS_COLUMNS) -> DataFrame:
    """Each order with its customer, rollups and payment variance.

    With fewer ``columns``, customers are joined only where they are read, and
    Spark drops the rollups that no column needs.
    Lines, payments and reviews of unknown orders never appear: they are
    aggregated per order and then left-joined to the orders.
    """
    items = order_item_rollup(fact_items).withColumnRenamed("order_id", "_i")
    pays = order_payment_rollup(clean_payments).withColumnRenamed("order_id", "_p")
    revs = order_review_rollup(clean_reviews).withColumnRenamed("order_id", "_r")
    orders = with_customer(clean_orders, clean_customers, columns)
    joined = (orders
              .join(items, orders["order_id"] == items["_i"], "left")
              .join(pays, orders["order_id"] == pays["_p"], "left")
              .join(revs, orders["order_id"] == revs["_r"], "left"))
    zero_money = F.lit(0).cast(MONEY_TOTAL)
    defaults = {
        "item_price_total": F.coalesce("item_price_total", zero_money),
        "freight_total": F.coalesce("freight_total", zero_money),
        "total_revenue": F.coalesce("total_revenue", zero_money),
        "payment_total": F.coalesce("payment_total", zero_money),
        "order_item_count": F.coalesce("order_item_count", F.lit(0).cast("bigint")),
        "unique_product_count": F.coalesce("unique_product_count", F.lit(0).cast("bigint")),
        "unique_seller_count": F.coalesce("unique_seller_count", F.lit(0).cast("bigint")),
        "missing_product_category_count": F.coalesce(
            "missing_product_category_count", F.lit(0).cast("bigint")),
        "payment_count": F.coalesce("payment_count", F.lit(0).cast("bigint")),
        "max_payment_installments": F.coalesce("max_payment_installments", F.lit(0)),
        "review_count": F.coalesce("review_count", F.lit(0).cast("bigint")),
        "has_review_comment": F.coalesce("has_review_comment", F.lit(False)),
    }
    filled = joined.withColumns({c: v for c, v in defaults.items() if c in joined.columns})
    return payment_variance(filled).withColumn(
        "average_order_value", F.col("total_revenue").cast("double")
    ).select(*columns)


def fact_delivery_performance(fact_orders_df: DataFrame) -> DataFrame:
    status = (F.when(F.col("is_late_delivery"), F.lit("Delivered Late"))
              .when(F.col("is_delivered"), F.lit("Delivered On Time"))
              .otherwise(F.lit("Not Delivered")))
    return fact_orders_df.select(*DELIVERY_COLUMNS,
                                 status.alias("delivery_risk_status"))


def order_payment_variance(fact_orders_df: DataFrame) -> DataFrame:
    """Orders whose payments miss price plus freight by more than the tolerance."""
    return fact_orders_df.filter(F.col("has_payment_variance_flag")).select(
        "order_id", "total_revenue", "payment_total", "payment_order_variance",
        "payment_variance_abs")


def build_model(cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Dimensions and facts from the cleaned mapping (lazy)."""
    items = fact_order_items(cleaned["clean_order_items"],
                             cleaned["clean_orders"],
                             cleaned["clean_customers"],
                             cleaned["clean_products"],
                             cleaned["clean_sellers"])
    orders = fact_orders(cleaned["clean_orders"], cleaned["clean_customers"],
                         items, cleaned["clean_payments"],
                         cleaned["clean_reviews"])
    return {
        "dim_customer": dim_customer(cleaned["clean_customers"]),
        "dim_product": dim_product(cleaned["clean_products"]),
        "dim_seller": dim_seller(cleaned["clean_sellers"]),
        "fact_order_items": items,
        "fact_payments": fact_payments(cleaned["clean_payments"],
                                       cleaned["clean_orders"]),
        "fact_orders": orders,
        "fact_delivery_performance": fact_delivery_performance(orders),
    }
