"""The separately written SQL build returns the same rows as the DataFrame build."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.jobs.context import Layers
from marketlens.operators import model
from marketlens.plans.sql_path import build_sql_layer


@pytest.fixture(scope="module")
def builds(spark, data_root):
    layers = Layers(spark, os.path.join(data_root, "odd"))
    c = layers.cleaned
    left = {
        "dim_customer": model.dim_customer(c["clean_customers"]),
        "dim_product": model.dim_product(c["clean_products"]),
        "dim_seller": model.dim_seller(c["clean_sellers"]),
        "fact_order_items": layers.fact_order_items,
        "fact_payments": layers.fact_payments,
        "fact_orders": layers.fact_orders,
        "fact_delivery_performance": layers.fact_delivery_performance,
        "monthly_kpi_summary": layers.monthly_kpi_summary,
        "rule_violations": layers.rule_violations,
        "control_totals": layers.control_totals,
    }
    return left, build_sql_layer(spark, layers.raw)


@pytest.mark.parametrize("name", [
    "dim_customer", "dim_product", "dim_seller", "fact_order_items", "fact_payments",
    "fact_orders", "fact_delivery_performance", "monthly_kpi_summary", "rule_violations",
    "control_totals"])
def test_same_rows(builds, name):
    left, right = builds
    a, b = left[name], right[name]
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_issue_ids_use_their_own_prefix(builds):
    _, right = builds
    ids = right["data_quality_issues"].select(F.min("issue_id"), F.count("issue_id")).first()
    assert ids[0] == "DQ-SQL-000001" and ids[1] > 0


def test_saved_facts_feed_later_tables_and_issues_wait(spark, data_root, scratch, monkeypatch):
    def no_numbering(*_):
        raise AssertionError("the issue log was numbered without need")

    def save(name, df):
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    monkeypatch.setattr("marketlens.plans.sql_path.data_quality_issues", no_numbering)
    raw = Layers(spark, os.path.join(data_root, "odd")).raw
    tables = build_sql_layer(spark, raw, save=save)
    assert all(f.startswith(f"file://{scratch}/monthly_kpi_summary/") or f.startswith(f"file:{scratch}/monthly_kpi_summary/")
               for f in tables["monthly_kpi_summary"].inputFiles())
    plain = build_sql_layer(spark, raw)["control_totals"]
    assert tables["control_totals"].exceptAll(plain).count() == 0
