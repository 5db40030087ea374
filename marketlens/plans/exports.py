"""CSV exports of the curated layer and the data behind the report charts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import kpi, reconcile
from marketlens.plans.layers import CURATED, CURATED_TABLES, curated_layer_build, layers_root
from marketlens.session import new_run_id
from marketlens.sources.csv import read_csv_table, write_csv
from marketlens.sources.store import RunPublisher, read_published, write_once

EXPORTS = "csv_exports"


def curated_csv_export(spark: SparkSession, curated: dict[str, DataFrame], out_root: str,
                       run_id: str | None = None) -> DataFrame:
    """Export each table as a headed CSV folder and count what reads back.

    Every export is a new committed version, so a second export replaces
    the first for readers without appending to it.
    """
    from marketlens.sources.csv import CSV_OPTIONS
    run = run_id or new_run_id()
    root = f"{out_root.rstrip('/')}/{EXPORTS}"
    counts = []
    pub = RunPublisher(spark, root, run)
    for name, df in curated.items():
        path = write_once(df, root, pub.group, name, "csv", CSV_OPTIONS, committed=pub.done)
        back = read_csv_table(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    pub.commit()
    return reduce(lambda a, b: a.unionByName(b), counts)


def read_exported(spark: SparkSession, out_root: str, name: str, schema) -> DataFrame:
    from marketlens.sources.csv import READ_OPTIONS
    return read_published(spark, f"{out_root.rstrip('/')}/{EXPORTS}", name, schema, READ_OPTIONS)


def curated_csv_export_job(spark: SparkSession, source_dir: str,
                           out_root: str | None = None) -> DataFrame:
    root = layers_root(spark, out_root)
    run = new_run_id()
    curated_layer_build(spark, source_dir, root, run)
    tables = {n: read_published(spark, f"{root}/{CURATED}", n, run=run) for n in CURATED_TABLES}
    return curated_csv_export(spark, tables, root, run)


DASHBOARD_TABLES = ("monthly_kpi_summary", "fact_orders", "fact_order_items", "fact_delivery_performance",
                    "data_quality_issues", "dim_customer", "dim_product", "dim_seller")
#: Columns by which dashboard tables are linked, and the table that must hold their values.
LINKS = {"customer_id": "dim_customer", "order_id": "fact_orders", "product_id": "dim_product", "seller_id": "dim_seller"}


def unlinked_rows(table: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows have a link that is null or leads nowhere (``unlinked_rows``), and all rows (``row_count``)."""
    links = [c for c in LINKS if c in table.columns]
    # A table holds its own ids. A link that was followed is kept as a flag, as ids are long.
    own = [c for c in links if tables[LINKS[c]] is table]
    rows = table.select(*[F.when(F.col(c).isNotNull(), True).alias(f"_{c}") if c in own else c for c in links])
    for column in links:
        if column not in own:
            known = tables[LINKS[column]].select(F.col(column).alias("_known")).distinct().withColumn(f"_{column}", F.lit(True))
            rows = rows.join(known, rows[column] == known["_known"], "left").drop(column, "_known")
    broken = reduce(lambda a, b: a | b, (F.col(f"_{c}").isNull() for c in links), F.lit(False))
    return rows.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(broken).alias("unlinked_rows"))


def dashboard_package(spark: SparkSession, tables: dict[str, DataFrame], export_root: str) -> DataFrame:
    """Write the tables a dashboard reads as ``<export_root>/<table>.csv`` and check what was written.

    Returns rows and rows with a broken link per table, counted in the files. Each package takes a root of
    its own: a path that exists is refused, as nothing that lies there may be deleted.
    """
    paths = {name: f"{export_root.rstrip('/')}/{name}.csv" for name in tables}
    for name, table in tables.items():
        write_csv(table, paths[name])
    written = {name: read_csv_table(spark, paths[name], table.schema) for name, table in tables.items()}
    return reduce(DataFrame.unionByName, (
        unlinked_rows(table, written).select(F.lit(name).alias("table_name"), "row_count", "unlinked_rows")
        for name, table in written.items()))


def dashboard_extract_package(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the curated tables and hand the dashboard's eight over as CSV."""
    root, run = layers_root(spark, out_root), new_run_id()
    curated_layer_build(spark, source_dir, root, run)
    tables = {n: read_published(spark, f"{root}/{CURATED}", n, run=run) for n in DASHBOARD_TABLES}
    return dashboard_package(spark, tables, f"{root}/dashboard/{run}")


def reporting_extracts(curated: dict[str, DataFrame], metric_comparison: DataFrame,
                       monthly_comparison: DataFrame) -> dict[str, DataFrame]:
    """The four small data sets behind the report charts."""
    summary = reconcile.reconciliation_summary({
        reconcile.METRIC_GROUP: metric_comparison, reconcile.MONTHLY_GROUP: monthly_comparison})
    return {
        "revenue_trend": kpi.monthly_revenue_trend(curated["monthly_kpi_summary"]),
        "top_categories": kpi.top_categories(curated["fact_order_items"]),
        "validation_summary": summary,
        "revenue_checks": reconcile.revenue_checks(metric_comparison),
    }


def reporting_extracts_export(spark: SparkSession, source_dir: str,
                              out_root: str | None = None) -> DataFrame:
    """Build, publish and list the chart extracts as (extract, rows)."""
    from marketlens.plans.layers import RECONCILIATION, dual_path_reconciliation_run
    root = layers_root(spark, out_root)
    run = new_run_id()
    dual_path_reconciliation_run(spark, source_dir, root, run)
    curated = {n: read_published(spark, f"{root}/{CURATED}", n, run=run)
               for n in ("monthly_kpi_summary", "fact_order_items")}
    extracts = reporting_extracts(
        curated, read_published(spark, f"{root}/{RECONCILIATION}", "metric_comparison", run=run),
        read_published(spark, f"{root}/{RECONCILIATION}", "monthly_comparison", run=run))
    pub = RunPublisher(spark, f"{root}/report_extracts", run)
    listed = []
    for name, df in extracts.items():
        back = pub.write(name, df)
        listed.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("extract_name"), "row_count"))
    pub.commit()
    return reduce(lambda a, b: a.unionByName(b), listed)
