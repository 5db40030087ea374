"""Cleaning operators: one row out per row in, types parsed, text normalised.

No operator here drops or adds rows (a repeated translation key would repeat
its products, exactly as an equi-join does). Every expression is a built-in,
so each table is cleaned inside one whole-stage-codegen span of its scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parse import (day_span, month_key, parse_money,
                                        parse_timestamp, parse_truncated_int)
from marketlens.functions.text import (category_label, has_visible_text,
                                       strip_text)

ORDER_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date",
                    "order_delivered_customer_date",
                    "order_estimated_delivery_date")

#: How each raw text column is read. Text that a parser turns into null is unreadable: cleaning puts null or
#: zero in its place, and the log of discarded values lists it.
PARSERS = {
    "order_headers": dict.fromkeys(ORDER_TIMESTAMPS, parse_timestamp),
    "order_items": {"shipping_limit_date": parse_timestamp, "price": parse_money, "freight_value": parse_money},
    "order_payments": {"payment_installments": parse_truncated_int, "payment_value": parse_money},
    "order_reviews": {"review_score": parse_truncated_int, "review_creation_date": parse_timestamp,
                      "review_answer_timestamp": parse_timestamp},
}

PRODUCT_MEASURES = ("product_name_lenght", "product_description_lenght",
                    "product_photos_qty", "product_weight_g",
                    "product_length_cm", "product_height_cm",
                    "product_width_cm")


def _parsed(table: str, column: str) -> Column:
    return PARSERS[table][column](F.col(column)).alias(column)


def normalize_place(df: DataFrame, city: str, state: str) -> DataFrame:
    """Strip city and state of Unicode whitespace; city lower, state upper."""
    return df.withColumns({
        city: F.lower(strip_text(F.col(city))),
        state: F.upper(strip_text(F.col(state))),
    })


def clean_customers(customers: DataFrame) -> DataFrame:
    return normalize_place(customers, "customer_city", "customer_state").select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state")


def clean_sellers(sellers: DataFrame) -> DataFrame:
    return normalize_place(sellers, "seller_city", "seller_state").select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    return normalize_place(geolocation, "geolocation_city",
                           "geolocation_state").select(
        "geolocation_zip_code_prefix",
        F.col("geolocation_lat").cast("double").alias("geolocation_lat"),
        F.col("geolocation_lng").cast("double").alias("geolocation_lng"),
        "geolocation_city", "geolocation_state")


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Attach the English category (``unknown`` when absent) and its label.

    The translation table is a small fixed lookup. No hint is given: Spark
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a sort-merge join otherwise.
    """
    lookup = translation.select(
        F.col("product_category_name").alias("_category"),
        "product_category_name_english")
    joined = products.join(
        lookup,
        products["product_category_name"] == lookup["_category"], "left")
    english = F.coalesce(F.col("product_category_name_english"),
                         F.lit("unknown"))
    return joined.select(
        "product_id", "product_category_name",
        english.alias("product_category_name_english"),
        category_label(english).alias("product_category_label"),
        *[F.col(m).cast("double").alias(m) for m in PRODUCT_MEASURES])


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse the five timestamps and derive dates, flags and day spans."""
    parsed = orders.withColumns(
        {c: _parsed("order_headers", c) for c in ORDER_TIMESTAMPS})
    purchase = F.col("order_purchase_timestamp")
    receipt = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    purchase_date = purchase.cast("date")
    is_delivered = F.coalesce(F.col("order_status") == F.lit("delivered"),
                              F.lit(False))
    days_late = day_span(receipt, estimate)
    return parsed.select(
        "order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS,
        purchase_date.alias("purchase_date"),
        month_key(purchase_date).alias("purchase_month"),
        is_delivered.alias("is_delivered"),
        day_span(receipt, purchase).alias("delivery_days"),
        day_span(estimate, purchase).alias("estimated_delivery_days"),
        days_late.alias("days_late"),
        F.coalesce(is_delivered & (days_late > 0), F.lit(False)).alias(
            "is_late_delivery"))


def clean_order_items(items: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(18,2)")
    price, freight = (F.coalesce(_parsed("order_items", c), zero) for c in ("price", "freight_value"))
    return items.select(
        "order_id", F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id", "seller_id",
        _parsed("order_items", "shipping_limit_date"),
        price.alias("price"), freight.alias("freight_value"),
        (price + freight).cast("decimal(18,2)").alias("line_revenue"))


def clean_payments(payments: DataFrame) -> DataFrame:
    return payments.select(
        "order_id",
        F.col("payment_sequential").cast("int").alias("payment_sequential"),
        "payment_type",
        F.coalesce(_parsed("order_payments", "payment_installments"), F.lit(0)).alias("payment_installments"),
        F.coalesce(_parsed("order_payments", "payment_value"), F.lit(0).cast("decimal(18,2)")).alias("payment_value"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id", "order_id",
        _parsed("order_reviews", "review_score"),
        "review_comment_title", "review_comment_message",
        _parsed("order_reviews", "review_creation_date"),
        _parsed("order_reviews", "review_answer_timestamp"),
        has_visible_text(F.col("review_comment_message")).alias(
            "has_review_comment"))


def discarded_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw value that is present but unreadable, once per row and column.

    Blank text is unreadable too. `record_part` tells the rows of one `record_id` apart: the line or payment
    number, for reviews the order; orders have none.
    """
    keys = {"order_headers": ("order_id", None), "order_items": ("order_id", "order_item_id"),
            "order_payments": ("order_id", "payment_sequential"), "order_reviews": ("review_id", "order_id")}
    logs = []
    for table, parsers in PARSERS.items():
        record, part = keys[table]
        values = F.array(*(F.when(F.col(c).isNotNull() & parse(F.col(c)).isNull(),
                                  F.struct(F.lit(c).alias("field_name"), F.col(c).alias("raw_value")))
                           for c, parse in parsers.items()))
        logs.append(raw[table].select(
            F.lit(table).alias("source_table"), F.col(record).alias("record_id"),
            (F.col(part) if part else F.lit(None)).cast("string").alias("record_part"),
            F.explode(F.array_compact(values)).alias("value")).select("source_table", "record_id", "record_part", "value.*"))
    return reduce(DataFrame.unionByName, logs)


CLEANED_TABLES = ("clean_customers", "clean_sellers", "clean_products",
                  "clean_orders", "clean_order_items", "clean_payments",
                  "clean_reviews", "clean_geolocation")


CLEANERS = {
    "clean_customers": lambda raw: clean_customers(raw["customers"]),
    "clean_sellers": lambda raw: clean_sellers(raw["sellers"]),
    "clean_products": lambda raw: clean_products(raw["products"], raw["category_translation"]),
    "clean_orders": lambda raw: clean_orders(raw["order_headers"]),
    "clean_order_items": lambda raw: clean_order_items(raw["order_items"]),
    "clean_payments": lambda raw: clean_payments(raw["order_payments"]),
    "clean_reviews": lambda raw: clean_reviews(raw["order_reviews"]),
    "clean_geolocation": lambda raw: clean_geolocation(raw["geolocation"]),
}


def clean_all(raw) -> dict[str, DataFrame]:
    """All eight cleaned tables from the raw mapping."""
    return {name: build(raw) for name, build in CLEANERS.items()}
