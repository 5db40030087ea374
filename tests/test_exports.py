"""Curated CSV exports read back to the same rows and replace earlier ones."""

import os

import pytest

from marketlens.jobs.context import Layers
from marketlens.operators import model
from marketlens.plans import layers as builds
from marketlens.plans.exports import (curated_csv_export, dashboard_extract_package, dashboard_package, read_exported,
                                      reporting_extracts_export)
from marketlens.sources.store import read_markers, read_published


def test_export_round_trip_and_replace(spark, data_root, scratch):
    layers = Layers(spark, os.path.join(data_root, "odd"))
    tables = {"fact_orders": layers.fact_orders,
              "dim_customer": model.dim_customer(layers.cleaned["clean_customers"]),
              "data_quality_issues": layers.data_quality_issues}
    first = {r[0]: r[1] for r in curated_csv_export(spark, tables, scratch).collect()}
    for name, df in tables.items():
        back = read_exported(spark, scratch, name, df.schema)
        assert first[name] == df.count()
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name
    curated_csv_export(spark, tables, scratch)
    again = read_exported(spark, scratch, "fact_orders", tables["fact_orders"].schema)
    assert again.count() == tables["fact_orders"].count()


def test_stopped_build_resumes_under_its_id(spark, data_root, scratch, monkeypatch):
    source, root = os.path.join(data_root, "odd"), f"{scratch}/{builds.CURATED_SQL}"

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("marketlens.plans.sql_path.data_quality_issues", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            builds.sql_curated_layer_build(spark, source, scratch, "first")
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "fact_orders")
    before = read_markers(spark, root, "run-first")
    totals = builds.sql_curated_layer_build(spark, source, scratch, "first")
    after = read_markers(spark, root, "run-first")
    assert totals.count() > 0 and set(builds.CURATED_TABLES) <= set(after)
    assert before and all(after[name] == place for name, place in before.items())


def test_row_with_two_broken_links_counts_once(spark, scratch):
    tables = {"dim_seller": spark.createDataFrame([("s1", 'a "b",\nc')], "seller_id string, seller_city string"),
              "dim_product": spark.createDataFrame([("p1",), ("p1",)], "product_id string"),
              "lines": spark.createDataFrame([("s1", "p1"), ("s2", "p2"), (None, "p1")], "seller_id string, product_id string")}
    got = dashboard_package(spark, tables, scratch)
    assert sorted(map(tuple, got.collect())) == [("dim_product", 2, 0), ("dim_seller", 1, 0), ("lines", 3, 2)]
    with pytest.raises(Exception, match="already exists"):
        dashboard_package(spark, tables, scratch)


def test_own_ids_are_checked_without_a_join(spark):
    from marketlens.plans.exports import unlinked_rows
    tables = {"fact_orders": spark.createDataFrame([("o1", "c1"), ("o1", "c2"), (None, "c1"), ("o2", None)], "order_id string, customer_id string"),
              "dim_customer": spark.createDataFrame([("c1",), ("c1",), (None,)], "customer_id string")}
    orders, customers = (unlinked_rows(tables[n], tables) for n in ("fact_orders", "dim_customer"))
    assert [tuple(df.first()) for df in (orders, customers)] == [(4, 3), (3, 1)]
    assert [df._jdf.queryExecution().optimizedPlan().toString().count("Join ") for df in (orders, customers)] == [1, 0]
