"""Layer builds: profiling, cleaned layer, both curated builds, reconciliation.

Each build publishes its tables through a ``RunPublisher``: every table is
written once per run and read back before later steps use it, which cuts
the lineage at each published table (a lost executor recomputes from the
last written table, not from the raw files) and lets a restarted run with
the same ``run_id`` skip what is already written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import clean, kpi, model, profile, quality, reconcile
from marketlens.plans.sql_path import build_sql_layer
from marketlens.session import new_run_id, output_root
from marketlens.sources.store import RunPublisher, read_published
from marketlens.sources.tables import RAW_TABLES, load_sources

PROFILING = "profiling"
CLEANED = "cleaned"
CURATED = "curated"
CURATED_SQL = "curated_sql"
RECONCILIATION = "reconciliation"
ROW_RECONCILIATION = "row_reconciliation"

CURATED_TABLES = ("dim_customer", "dim_product", "dim_seller", "fact_order_items",
                  "fact_payments", "fact_orders", "fact_delivery_performance",
                  "monthly_kpi_summary", "data_quality_issues", "control_totals")


def layers_root(spark: SparkSession, out_root: str | None) -> str:
    return (out_root or output_root(spark, "layers")).rstrip("/")


def raw_profiling_run(spark: SparkSession, source_dir: str, out_root: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Profile the raw tables as stored and publish six validation reports.

    Returns the key-check report.
    """
    pub = RunPublisher(spark, f"{layers_root(spark, out_root)}/{PROFILING}", run_id or new_run_id())
    raw = load_sources(spark, source_dir, declared=False)
    pub.write("raw_file_profile", profile.file_profile(raw))
    pub.write("raw_column_profile", profile.column_profile(raw))
    pub.write("raw_date_profile", profile.date_profile(raw))
    pub.write("raw_numeric_profile", profile.numeric_profile(raw))
    keys = pub.write("raw_primary_key_checks", profile.check_primary_keys(raw))
    pub.write("raw_relationship_checks", profile.check_relationships(raw))
    pub.commit()
    return keys


def cleaned_layer_build(spark: SparkSession, source_dir: str, out_root: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Clean eight raw tables (declared schemas), publish them and a manifest."""
    pub = RunPublisher(spark, f"{layers_root(spark, out_root)}/{CLEANED}", run_id or new_run_id())
    raw = load_sources(spark, source_dir, RAW_TABLES, declared=True)
    written = {name: pub.write(name, df) for name, df in clean.clean_all(raw).items()}
    manifest = pub.write("manifest", profile.table_manifest(written))
    pub.commit()
    return manifest


def read_cleaned(spark: SparkSession, out_root: str | None = None, run: str | None = None) -> dict[str, DataFrame]:
    """The cleaned tables of one run, or else of the latest."""
    root = f"{layers_root(spark, out_root)}/{CLEANED}"
    return {name: read_published(spark, root, name, run=run) for name in clean.CLEANED_TABLES}


def curated_layer_build(spark: SparkSession, source_dir: str, out_root: str | None = None,
                        run_id: str | None = None, cleaned: dict[str, DataFrame] | None = None
                        ) -> DataFrame:
    """Dimensions, facts, monthly KPIs, numbered issues and control totals.

    Reads the published cleaned layer (building it first when absent). The
    line fact is published before the order fact is derived from it, and the
    order fact before the KPIs and rules, so each later step starts from a
    written table. Returns the control totals.
    """
    run = run_id or new_run_id()
    if cleaned is None:
        cleaned_layer_build(spark, source_dir, out_root, run)
        cleaned = read_cleaned(spark, out_root, run)
    pub = RunPublisher(spark, f"{layers_root(spark, out_root)}/{CURATED}", run)
    c = cleaned
    pub.write("dim_customer", model.dim_customer(c["clean_customers"]))
    pub.write("dim_product", model.dim_product(c["clean_products"]))
    pub.write("dim_seller", model.dim_seller(c["clean_sellers"]))
    items = pub.write("fact_order_items", model.fact_order_items(
        c["clean_order_items"], c["clean_orders"], c["clean_customers"],
        c["clean_products"], c["clean_sellers"]))
    pub.write("fact_payments", model.fact_payments(c["clean_payments"], c["clean_orders"]))
    orders = pub.write("fact_orders", model.fact_orders(
        c["clean_orders"], c["clean_customers"], items, c["clean_payments"], c["clean_reviews"]))
    pub.write("fact_delivery_performance", model.fact_delivery_performance(orders))
    pub.write("monthly_kpi_summary", kpi.monthly_kpi_summary(orders, items))
    violations = quality.rule_violations(c["clean_products"], orders, c["clean_geolocation"])
    issues = pub.write("data_quality_issues", quality.data_quality_issues(violations))
    totals = pub.write("control_totals", kpi.control_totals(
        orders, items, quality.issue_count(issues)))
    pub.commit()
    return totals


def sql_curated_layer_build(spark: SparkSession, source_dir: str, out_root: str | None = None,
                            run_id: str | None = None) -> DataFrame:
    """The curated layer through the separately written SQL statements."""
    run = run_id or new_run_id()
    pub = RunPublisher(spark, f"{layers_root(spark, out_root)}/{CURATED_SQL}", run)
    raw = load_sources(spark, source_dir, RAW_TABLES, declared=True)
    tables = build_sql_layer(spark, raw, save=pub.write)
    pub.write("data_quality_issues", tables["data_quality_issues"])
    pub.commit()
    return read_published(spark, f"{layers_root(spark, out_root)}/{CURATED_SQL}", "control_totals", run=run)


def dual_path_reconciliation_run(spark: SparkSession, source_dir: str,
                                 out_root: str | None = None, run_id: str | None = None,
                                 build: bool = True) -> DataFrame:
    """Compare the two builds' totals and months; publish three reports."""
    root = layers_root(spark, out_root)
    run = run_id or new_run_id()
    if build:
        curated_layer_build(spark, source_dir, out_root, run)
        sql_curated_layer_build(spark, source_dir, out_root, run)
    left = {n: read_published(spark, f"{root}/{CURATED}", n, run=run if run_id or build else None)
            for n in ("control_totals", "monthly_kpi_summary")}
    right = {n: read_published(spark, f"{root}/{CURATED_SQL}", n, run=run if run_id or build else None)
             for n in ("control_totals", "monthly_kpi_summary")}
    pub = RunPublisher(spark, f"{root}/{RECONCILIATION}", run)
    metrics = pub.write("metric_comparison", reconcile.compare_metrics(
        left["control_totals"], right["control_totals"]))
    months = pub.write("monthly_comparison", reconcile.compare_monthly(
        left["monthly_kpi_summary"], right["monthly_kpi_summary"]))
    summary = pub.write("reconciliation_summary", reconcile.reconciliation_summary(
        {reconcile.METRIC_GROUP: metrics, reconcile.MONTHLY_GROUP: months}))
    pub.commit()
    return summary


def row_level_reconciliation(spark: SparkSession, source_dir: str, out_root: str | None = None,
                             run_id: str | None = None) -> DataFrame:
    """Build every curated table twice and compare the builds row by row.

    Publishes `unmatched_rows` (each row without a partner, with its table and side) and `row_comparison`,
    which it returns. A difference is reported, not raised.
    """
    root, run = layers_root(spark, out_root), run_id or new_run_id()
    curated_layer_build(spark, source_dir, out_root, run)
    sql_curated_layer_build(spark, source_dir, out_root, run)
    left, right = ({n: read_published(spark, f"{root}/{layer}", n, run=run) for n in CURATED_TABLES}
                   for layer in (CURATED, CURATED_SQL))
    pub = RunPublisher(spark, f"{root}/{ROW_RECONCILIATION}", run)
    differing = pub.write("differing_rows", reduce(DataFrame.unionByName, (
        reconcile.differing_rows(n, left[n], right[n]) for n in CURATED_TABLES)))
    unmatched = pub.write("unmatched_rows", reduce(DataFrame.unionByName, (
        reconcile.unmatched_rows(n, left[n], right[n], differing) for n in CURATED_TABLES)))
    report = pub.write("row_comparison", reconcile.compare_rows(left, right, unmatched))
    pub.commit()
    return report


def end_to_end_refresh(spark: SparkSession, source_dir: str, out_root: str | None = None,
                       run_id: str | None = None) -> DataFrame:
    """Profiling, cleaning, both builds and reconciliation as one run.

    Restarting with the same ``run_id`` after a stop resumes: tables already
    committed for the run are kept, the rest are written, and nothing is
    visible to readers until each layer commits the run.
    """
    run = run_id or new_run_id()
    raw_profiling_run(spark, source_dir, out_root, run)
    cleaned_layer_build(spark, source_dir, out_root, run)
    curated_layer_build(spark, source_dir, out_root, run, cleaned=read_cleaned(spark, out_root, run))
    sql_curated_layer_build(spark, source_dir, out_root, run)
    return dual_path_reconciliation_run(spark, source_dir, out_root, run, build=False)
