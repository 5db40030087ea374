"""Batch report jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.context import Layers
from marketlens.operators import approx, clean, customers, feedback, geo, kpi, model, profile, quality, risk_model
from marketlens.session import new_run_id, output_root
from marketlens.sources.store import RunPublisher


def _cleaned(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return Layers(spark, source_dir).cleaned[name]
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` table cleaned from its raw source."
    return job


clean_customers = _cleaned("clean_customers")
clean_sellers = _cleaned("clean_sellers")
clean_products = _cleaned("clean_products")
clean_orders = _cleaned("clean_orders")
clean_order_items = _cleaned("clean_order_items")
clean_payments = _cleaned("clean_payments")
clean_reviews = _cleaned("clean_reviews")
clean_geolocation = _cleaned("clean_geolocation")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_customer(Layers(spark, source_dir).cleaned["clean_customers"])


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_product(Layers(spark, source_dir).cleaned["clean_products"])


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_seller(Layers(spark, source_dir).cleaned["clean_sellers"])


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).fact_order_items


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).fact_payments


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).fact_orders


def fact_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).fact_delivery_performance


def order_item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.order_item_rollup(Layers(spark, source_dir).lines(*model.ROLLUP_INPUTS))


def order_payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.order_payment_rollup(Layers(spark, source_dir).cleaned["clean_payments"])


def order_review_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.order_review_rollup(Layers(spark, source_dir).cleaned["clean_reviews"])


def order_payment_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.order_payment_variance(Layers(spark, source_dir).orders(
        "order_id", "total_revenue", "payment_total", "payment_order_variance",
        "payment_variance_abs", "has_payment_variance_flag"))


def monthly_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).monthly_kpi_summary


def monthly_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.monthly_revenue_trend(Layers(spark, source_dir).monthly_kpi_summary)


def control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).control_totals


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return kpi.executive_kpis(layers.orders(*kpi.MONTHLY_ORDER_INPUTS),
                              layers.lines("missing_product_category_flag"))


def top_categories_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.top_categories(Layers(spark, source_dir).lines(
        "product_category_label", "line_revenue"))


def top_customer_states_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.top_customer_states(Layers(spark, source_dir).orders(
        "order_id", "customer_state", "total_revenue"), "order_count")


def top_customer_states_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.top_customer_states(Layers(spark, source_dir).orders(
        "order_id", "customer_state", "total_revenue"), "total_revenue")


def top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.top_sellers(Layers(spark, source_dir).lines("seller_id", "line_revenue"))


def category_revenue_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.category_revenue_mix(Layers(spark, source_dir).lines(
        "product_category_label", "line_revenue"))


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.category_monthly_revenue(Layers(spark, source_dir).lines(
        "order_id", "purchase_month", "product_category_label", "line_revenue"))


def delivery_risk_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.delivery_risk(Layers(spark, source_dir).lines(
        "order_id", "product_category_label", "is_delivered", "is_late_delivery"),
        "product_category_label")


def delivery_risk_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.delivery_risk(Layers(spark, source_dir).lines(
        "order_id", "seller_id", "is_delivered", "is_late_delivery"), "seller_id")


def seller_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return kpi.seller_monthly_scorecard(
        layers.lines("order_id", "seller_id", "purchase_month", "line_revenue", "is_delivered",
                     "is_late_delivery"),
        layers.orders("order_id", "avg_review_score"))


def customer_state_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.customer_state_delivery(Layers(spark, source_dir).fact_delivery_performance)


def review_score_by_delivery_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.review_score_by_delivery_status(Layers(spark, source_dir).orders(
        "order_id", "is_delivered", "is_late_delivery", "review_count", "avg_review_score",
        "has_review_comment"))


def payment_method_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.payment_method_mix_by_month(Layers(spark, source_dir).fact_payments)


def customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.customer_order_history(Layers(spark, source_dir).orders(
        "order_id", "customer_unique_id", "customer_state", "order_purchase_timestamp",
        "total_revenue"))


def seller_customer_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.seller_customer_state_flows(Layers(spark, source_dir).lines(
        "order_id", "seller_state", "customer_state", "line_revenue", "freight_value"))


def _order_rule(rule: quality.Rule):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return quality.order_rule(Layers(spark, source_dir).orders(*quality.ORDER_RULE_INPUTS), rule)
    job.__name__ = rule.name
    job.__doc__ = f"Issue rows of the rule '{rule.issue_type}'."
    return job


dq_delivered_missing_receipt = _order_rule(quality.DELIVERED_MISSING_RECEIPT)
dq_negative_delivery_days = _order_rule(quality.NEGATIVE_DELIVERY_DAYS)
dq_payment_mismatch = _order_rule(quality.PAYMENT_MISMATCH)
dq_order_missing_items = _order_rule(quality.ORDER_MISSING_ITEMS)


def dq_missing_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_missing_category(Layers(spark, source_dir).cleaned["clean_products"])


def dq_duplicate_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_duplicate_geolocation(
        Layers(spark, source_dir).cleaned["clean_geolocation"])


def rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).rule_violations


def data_quality_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).data_quality_issues


def issue_counts_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.issue_counts_by_rule(Layers(spark, source_dir).rule_violations)


def issue_breakdown_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return quality.issue_breakdown_by_month(layers.data_quality_issues,
                                            layers.orders("order_id", "purchase_month"))


def issue_breakdown_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return quality.issue_breakdown_by_seller(
        layers.data_quality_issues, layers.lines("order_id", "product_id", "seller_id"))


def issue_breakdown_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return quality.issue_breakdown_by_category(
        layers.data_quality_issues, layers.lines("order_id", "product_category_label"),
        layers.cleaned["clean_products"])


def _raw(spark: SparkSession, source_dir: str):
    return Layers(spark, source_dir).raw


def file_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.file_profile(_raw(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.column_profile(_raw(spark, source_dir))


def date_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.date_profile(_raw(spark, source_dir))


def column_type_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.column_type_inference(_raw(spark, source_dir))


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.numeric_profile(_raw(spark, source_dir))


def primary_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.check_primary_keys(_raw(spark, source_dir))


def relationship_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.check_relationships(_raw(spark, source_dir))


def orphan_child_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.orphan_child_rows(_raw(spark, source_dir))


def geolocation_by_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.geolocation_by_zip(Layers(spark, source_dir).cleaned["clean_geolocation"])


def _line_distance(layers: Layers) -> DataFrame:
    c = layers.cleaned
    return geo.order_line_distance(c["clean_order_items"], c["clean_orders"],
                                   c["clean_customers"], c["clean_sellers"],
                                   geo.zip_centroids(c["clean_geolocation"]))


def order_line_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _line_distance(Layers(spark, source_dir))


def zip_region_clustering(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Layers(spark, source_dir).cleaned
    return geo.zip_region_clustering(geo.geolocation_by_zip(c["clean_geolocation"]))


def approx_unique_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_unique_customers_by_month(Layers(spark, source_dir).orders(
        "order_id", "customer_unique_id", "purchase_month"))


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_delivery_days_quantiles(
        Layers(spark, source_dir).cleaned["clean_orders"])


def approx_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.heavy_sellers(Layers(spark, source_dir).cleaned["clean_order_items"])


def late_delivery_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on orders before the split date, save the model, score the rest."""
    layers = Layers(spark, source_dir)
    features = risk_model.order_features(
        layers.orders(*risk_model.ORDER_INPUTS), layers.lines("order_id", "product_id", "seller_state"),
        layers.cleaned["clean_products"], _line_distance(layers))
    root, run = f"{output_root(spark, 'models')}/late_delivery", new_run_id()
    # Every fitting pass and the scoring read the features, so they are computed once.
    features.write.parquet(f"{root}/features-{run}")
    return risk_model.train_and_score(spark.read.parquet(f"{root}/features-{run}"), f"{root}/{run}")


def delivery_by_distance_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery share and delivery days by seller-to-customer distance."""
    layers = Layers(spark, source_dir)
    return geo.delivery_by_distance_band(
        layers.orders("order_id", "is_delivered", "is_late_delivery", "delivery_days", "freight_total"),
        _line_distance(layers))


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.review_response_times(Layers(spark, source_dir).cleaned["clean_reviews"])


def repeat_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.repeat_purchase_cohorts(Layers(spark, source_dir).orders(
        "customer_unique_id", "order_purchase_timestamp"))


def discarded_value_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that cleaning replaces by null or zero."""
    return clean.discarded_values(_raw(spark, source_dir))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish dated postal prefixes and, beside them, the orders that date none; return the former."""
    c = Layers(spark, source_dir).cleaned
    dated = customers.dated_addresses(c["clean_orders"], c["clean_customers"])
    pub = RunPublisher(spark, output_root(spark, "address_history"), new_run_id())
    pub.write("undated_orders", customers.undated_orders(dated))
    history = pub.write("address_history", customers.address_history(dated))
    pub.commit()
    return history


def customer_city_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return customers.city_demand(layers.orders("customer_state", "customer_city", "total_revenue"),
                                 layers.cleaned["clean_customers"], layers.cleaned["clean_geolocation"])


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Layers(spark, source_dir).cleaned
    return feedback.late_delivery_causes(c["clean_orders"], c["clean_order_items"])


def seller_response_to_late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return feedback.response_to_late_deliveries(seller_monthly_scorecard(spark, source_dir),
                                                monthly_kpi_summary(spark, source_dir))


def review_word_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return feedback.review_word_scores(Layers(spark, source_dir).cleaned["clean_reviews"])
