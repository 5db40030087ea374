"""Lazy wiring of raw sources, cleaned tables and the curated model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import clean, kpi, model, quality
from marketlens.sources.tables import RAW_TABLES, LazyTables, read_raw_table


class Layers:
    """Raw, cleaned and curated DataFrames of one source folder.

    Everything is a lazy plan; properties only memoise the plan objects so
    that one query reuses the same sub-plans (and Spark can reuse exchanges).
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @cached_property
    def raw(self) -> Mapping[str, DataFrame]:
        return LazyTables(RAW_TABLES, lambda n: read_raw_table(self.spark, self.source_dir, n))

    @cached_property
    def cleaned(self) -> Mapping[str, DataFrame]:
        return LazyTables(clean.CLEANED_TABLES, lambda n: clean.CLEANERS[n](self.raw))

    def lines(self, *columns: str) -> DataFrame:
        """These columns of the line fact, joining only the parents that hold them."""
        c = self.cleaned
        return model.fact_order_items(c["clean_order_items"], c["clean_orders"],
                                      c["clean_customers"], c["clean_products"],
                                      c["clean_sellers"], columns)

    def orders(self, *columns: str) -> DataFrame:
        """These columns of the order fact, joining only the tables that they need."""
        c = self.cleaned
        inputs = [i for i in model.ROLLUP_INPUTS if i != "missing_product_category_flag"
                  or "missing_product_category_count" in columns]
        return model.fact_orders(c["clean_orders"], c["clean_customers"],
                                 self.lines(*inputs), c["clean_payments"],
                                 c["clean_reviews"], columns)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self.lines(*model.FACT_ORDER_ITEMS_COLUMNS)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.orders(*model.FACT_ORDERS_COLUMNS)

    @cached_property
    def fact_payments(self) -> DataFrame:
        c = self.cleaned
        return model.fact_payments(c["clean_payments"], c["clean_orders"])

    @cached_property
    def fact_delivery_performance(self) -> DataFrame:
        return model.fact_delivery_performance(self.orders(*model.DELIVERY_COLUMNS))

    @cached_property
    def monthly_kpi_summary(self) -> DataFrame:
        return kpi.monthly_kpi_summary(self.orders(*kpi.MONTHLY_ORDER_INPUTS),
                                       self.lines("purchase_month", "seller_id"))

    @cached_property
    def rule_violations(self) -> DataFrame:
        c = self.cleaned
        return quality.rule_violations(c["clean_products"],
                                       self.orders(*quality.ORDER_RULE_INPUTS),
                                       c["clean_geolocation"])

    @cached_property
    def data_quality_issues(self) -> DataFrame:
        return quality.data_quality_issues(self.rule_violations)

    @cached_property
    def control_totals(self) -> DataFrame:
        c = self.cleaned
        columns = dict.fromkeys((*kpi.MONTHLY_ORDER_INPUTS, *quality.ORDER_RULE_INPUTS))
        return kpi.control_totals(self.orders(*columns),
                                  self.lines("missing_product_category_flag", "seller_id"),
                                  clean_products=c["clean_products"],
                                  clean_geo=c["clean_geolocation"])
