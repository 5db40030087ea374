"""The nine raw marketplace tables: names, declared schemas and loading.

Raw exports keep timestamps, money, instalments and scores as text; the
cleaning operators parse them leniently. Loading uses a declared schema so a
file with drifted types fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, StringType,
                               StructField, StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, D = StringType(), IntegerType(), DoubleType()

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S),
        ("customer_zip_code_prefix", S), ("customer_city", S),
        ("customer_state", S)),
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S),
        ("seller_id", S), ("shipping_limit_date", S), ("price", S),
        ("freight_value", S)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", S), ("payment_value", S)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", S),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S),
        ("product_name_lenght", D), ("product_description_lenght", D),
        ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S)),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S),
        ("geolocation_state", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


class LazyTables(Mapping):
    """A name-to-DataFrame mapping that builds each plan on first use."""

    def __init__(self, names, build: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._build = build
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, source_dir: str, name: str,
                   declared: bool = True) -> DataFrame:
    """Read one raw table stored as ``<source_dir>/<name>.parquet``."""
    reader = spark.read
    if declared and name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


def load_sources(spark: SparkSession, source_dir: str,
                 names: tuple[str, ...] = RAW_TABLES,
                 declared: bool = True) -> dict[str, DataFrame]:
    """Read the raw tables into a name-to-DataFrame mapping (lazy scans)."""
    return {name: read_raw_table(spark, source_dir, name, declared)
            for name in names}


def register_views(tables: Mapping[str, DataFrame], prefix: str = "") -> None:
    """Expose tables to Spark SQL as temporary views ``<prefix><name>``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
