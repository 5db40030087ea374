"""Plan properties: no Python evaluation, pruned scans, partitioned windows."""

import os

import pytest

from marketlens.jobs import batch

CHECKED = ["clean_orders", "fact_orders", "monthly_kpi_summary", "control_totals",
           "rule_violations", "column_profile", "geolocation_by_zip", "order_line_distance",
           "seller_monthly_scorecard", "issue_breakdown_by_seller", "approx_top_sellers",
           "customer_order_history", "relationship_checks"]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(batch, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "FlatMapGroupsInPandas" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(batch.monthly_kpi_summary(spark, os.path.join(data_root, "sf0.001")))
    assert "review_comment_title" not in plan
    assert "product_weight_g" not in plan


def test_unused_rollups_are_not_computed(spark, data_root):
    plan = _plan(batch.review_score_by_delivery_status(spark, os.path.join(data_root, "sf0.001")))
    assert "payment_value" not in plan and "freight_value" not in plan


#: Joins of each report when no side is small enough to broadcast.
MOST_JOINS = {"top_sellers_by_revenue": 0, "top_categories_by_revenue": 2, "order_line_distance": 5,
              "monthly_kpi_summary": 5, "fact_orders": 6, "control_totals": 9}


@pytest.mark.parametrize("name", sorted(MOST_JOINS))
def test_reports_join_only_what_they_read(spark, data_root, name):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = getattr(batch, name)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution()
        joins = plan.optimizedPlan().toString().count("Join ")
    finally:
        spark.conf.set(setting, before)
    assert joins <= MOST_JOINS[name]
