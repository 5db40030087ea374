"""The curated layer built a second time from separately written Spark SQL.

The statements in ``sql/`` restate the cleaning, modelling, rule and total
definitions directly in SQL over the raw tables (registered as
``raw_<name>`` views), without reusing the DataFrame operators, so that a
reconciliation of the two builds can catch a mistake in either. Only the
gap-free numbering of the issue log reuses the shared distributed helper.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.quality import data_quality_issues
from marketlens.sources.tables import LazyTables, register_views

SQL_DIR = Path(__file__).parent / "sql"
VIEW_PREFIX = "sqlpath_"
SQL_ISSUE_PREFIX = "DQ-SQL-"

CURATED_VIEWS = ("dim_customer", "dim_product", "dim_seller", "fact_order_items",
                 "fact_payments", "fact_orders", "fact_delivery_performance",
                 "monthly_kpi_summary", "rule_violations", "control_totals")


def statements() -> list[str]:
    """The SQL statements in execution order."""
    out = []
    for path in sorted(SQL_DIR.glob("*.sql")):
        text = "\n".join(line for line in path.read_text().splitlines()
                         if not line.lstrip().startswith("--"))
        out += [s.strip() for s in re.split(r";\s*\n", text) if s.strip()]
    return out


def build_sql_layer(spark: SparkSession, raw: Mapping[str, DataFrame],
                    issue_prefix: str = SQL_ISSUE_PREFIX,
                    save: Callable[[str, DataFrame], DataFrame] | None = None
                    ) -> Mapping[str, DataFrame]:
    """Run the statements over ``raw`` and return the curated tables (lazy).

    ``save`` writes a curated table and returns it read back; later
    statements then start from the written table, so each fact is computed
    once. The issue log is numbered only when it is asked for. The views are
    session-scoped; the returned DataFrames keep their plans, so a later
    build in the same session does not change them.
    """
    register_views(raw, prefix="raw_")
    for statement in statements():
        spark.sql(statement)
        view = re.match(r"CREATE OR REPLACE TEMPORARY VIEW (\w+)", statement)
        name = view and view[1].removeprefix(VIEW_PREFIX)
        if save and name in CURATED_VIEWS:
            save(name, spark.table(view[1])).createOrReplaceTempView(view[1])
    tables = {name: spark.table(VIEW_PREFIX + name) for name in CURATED_VIEWS}
    return LazyTables((*CURATED_VIEWS, "data_quality_issues"), lambda name: tables[name] if name in tables
                      else data_quality_issues(tables["rule_violations"], issue_prefix))
