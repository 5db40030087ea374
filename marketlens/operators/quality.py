"""Data-quality rules, the exception log and its breakdowns.

A violation is a row (source_table, record_id, field_name, issue_type,
severity, issue_description). Rules over one table are evaluated in a single
projection of that table: every row yields an array holding one struct per
rule it breaks, and ``inline`` explodes it, so four order rules cost one scan
of the order fact instead of four.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.numbering import number_rows

ISSUE_COLUMNS = ("source_table", "record_id", "field_name", "issue_type",
                 "severity", "issue_description")


@dataclass(frozen=True)
class Rule:
    """A row-level rule: rows where ``condition`` holds are violations."""
    name: str
    source_table: str
    field_name: str
    issue_type: str
    severity: str
    description: str

    def struct(self, record_id: Column) -> Column:
        return F.struct(
            F.lit(self.source_table).alias("source_table"),
            record_id.cast("string").alias("record_id"),
            F.lit(self.field_name).alias("field_name"),
            F.lit(self.issue_type).alias("issue_type"),
            F.lit(self.severity).alias("severity"),
            F.lit(self.description).alias("issue_description"))


# The six rules with their logged texts.
MISSING_CATEGORY = Rule(
    "dq_missing_category", "products", "product_category_name",
    "Missing Product Category", "Medium",
    "Product is missing a source category or English category translation.")
DELIVERED_MISSING_RECEIPT = Rule(
    "dq_delivered_missing_receipt", "orders", "order_delivered_customer_date",
    "Delivered Order Missing Delivery Date", "High",
    "Order status is delivered but customer delivery timestamp is missing.")
NEGATIVE_DELIVERY_DAYS = Rule(
    "dq_negative_delivery_days", "orders", "delivery_days",
    "Negative Delivery Days", "Critical",
    "Customer delivery timestamp occurs before purchase timestamp.")
PAYMENT_MISMATCH = Rule(
    "dq_payment_mismatch", "orders", "payment_order_variance",
    "Payment Does Not Reconcile To Order Total", "High",
    "Payment total differs from item price plus freight total beyond tolerance.")
ORDER_MISSING_ITEMS = Rule(
    "dq_order_missing_items", "orders", "order_item_count",
    "Order Missing Item Detail", "High",
    "Order exists without matching order item rows.")
DUPLICATE_GEOLOCATION = Rule(
    "dq_duplicate_geolocation", "geolocation", "all_columns",
    "Duplicate Geolocation Rows", "Low",
    "Geolocation table contains {n} duplicate rows; this table should be "
    "aggregated before joins.")

RULES = (MISSING_CATEGORY, DELIVERED_MISSING_RECEIPT, NEGATIVE_DELIVERY_DAYS,
         PAYMENT_MISMATCH, ORDER_MISSING_ITEMS, DUPLICATE_GEOLOCATION)

# Severity order of the numbered log: Critical, High, Medium, then the rest.
SEVERITY_RANK = {"Critical": 1, "High": 2, "Medium": 3}


# Columns of the order fact that the order rules read.
ORDER_RULE_INPUTS = ("order_id", "is_delivered", "order_delivered_customer_date",
                     "delivery_days", "has_payment_variance_flag", "order_item_count")


def order_rule_conditions() -> dict[str, Column]:
    return {
        DELIVERED_MISSING_RECEIPT.name:
            F.col("is_delivered") & F.col("order_delivered_customer_date").isNull(),
        NEGATIVE_DELIVERY_DAYS.name: F.col("delivery_days") < 0,
        PAYMENT_MISMATCH.name: F.col("has_payment_variance_flag"),
        ORDER_MISSING_ITEMS.name: F.col("order_item_count") == 0,
    }


def evaluate_rules(df: DataFrame, rules: list[tuple[Rule, Column]],
                   record_id: Column) -> DataFrame:
    """All violations of several rules over one table, in one projection."""
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), rule.struct(record_id))
        for rule, cond in rules]))
    return df.select(F.inline(hits)).select(*ISSUE_COLUMNS)


def dq_missing_category(clean_products: DataFrame) -> DataFrame:
    cond = (F.col("product_category_name").isNull()
            | (F.col("product_category_name_english") == F.lit("unknown")))
    return evaluate_rules(clean_products, [(MISSING_CATEGORY, cond)],
                          F.col("product_id"))


def order_rule(fact_orders: DataFrame, rule: Rule) -> DataFrame:
    cond = order_rule_conditions()[rule.name]
    return evaluate_rules(fact_orders, [(rule, cond)], F.col("order_id"))


def order_rules(fact_orders: DataFrame) -> DataFrame:
    """The four order-level rules in one scan of the order fact."""
    conds = order_rule_conditions()
    rules = [(r, conds[r.name]) for r in (DELIVERED_MISSING_RECEIPT,
                                          NEGATIVE_DELIVERY_DAYS,
                                          PAYMENT_MISMATCH,
                                          ORDER_MISSING_ITEMS)]
    return evaluate_rules(fact_orders, rules, F.col("order_id"))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row ``duplicate_rows``: copies beyond the first of each distinct row.

    Grouping by every column compares values with nulls equal; partial
    aggregation folds exact repeats inside each task before the shuffle.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                      .alias("duplicate_rows"))


def dq_duplicate_geolocation(clean_geo: DataFrame) -> DataFrame:
    rule = DUPLICATE_GEOLOCATION
    head, tail = rule.description.split("{n}")
    counted = duplicate_row_count(clean_geo).filter(F.col("duplicate_rows") > 0)
    return counted.select(
        F.lit(rule.source_table).alias("source_table"),
        F.lit("table_summary").alias("record_id"),
        F.lit(rule.field_name).alias("field_name"),
        F.lit(rule.issue_type).alias("issue_type"),
        F.lit(rule.severity).alias("severity"),
        F.concat(F.lit(head), F.col("duplicate_rows").cast("string"),
                 F.lit(tail)).alias("issue_description"))


def rule_violations(clean_products: DataFrame, fact_orders: DataFrame,
                    clean_geo: DataFrame) -> DataFrame:
    """All violations, unnumbered and not de-duplicated."""
    return (dq_missing_category(clean_products)
            .unionByName(order_rules(fact_orders))
            .unionByName(dq_duplicate_geolocation(clean_geo)))


def severity_rank(c: Column) -> Column:
    expr = F.lit(4)
    for name, rank in sorted(SEVERITY_RANK.items(), key=lambda kv: -kv[1]):
        expr = F.when(c == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def issue_order() -> list[Column]:
    return [F.col("_severity_rank").asc(), F.col("source_table").asc(),
            F.col("issue_type").asc(), F.col("record_id").asc()]


def data_quality_issues(violations: DataFrame, prefix: str = "DQ-") -> DataFrame:
    """Number the violations 1..n in severity order as ``<prefix>000001``."""
    ranked = violations.withColumn("_severity_rank", severity_rank(F.col("severity")))
    numbered = number_rows(ranked, issue_order(), "_n")
    return numbered.select(
        F.concat(F.lit(prefix), F.format_string("%06d", F.col("_n"))).alias("issue_id"),
        *ISSUE_COLUMNS)


def issue_count(violations: DataFrame) -> DataFrame:
    """One row ``data_quality_issue_count`` (numbering does not change it)."""
    return violations.agg(F.count(F.lit(1)).alias("data_quality_issue_count"))


def rule_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(r.issue_type, r.severity) for r in RULES],
        "issue_type string, severity string")


def issue_counts_by_rule(issues: DataFrame) -> DataFrame:
    """Issues per rule, listing rules with none (0)."""
    counts = issues.groupBy(F.col("issue_type").alias("_type")).agg(
        F.count(F.lit(1)).alias("issue_count"))
    rules = rule_table(issues.sparkSession)
    return rules.join(counts, rules["issue_type"] == counts["_type"], "left").select(
        "issue_type", "severity",
        F.coalesce("issue_count", F.lit(0).cast("bigint")).alias("issue_count"))


def issue_breakdown_by_month(issues: DataFrame, fact_orders: DataFrame) -> DataFrame:
    months = fact_orders.select(F.col("order_id").alias("_oid"),
                                "purchase_month").distinct()
    joined = issues.join(
        months, (issues["source_table"] == F.lit("orders"))
        & (issues["record_id"] == months["_oid"]), "left")
    return joined.groupBy("severity", "issue_type", "purchase_month").agg(
        F.countDistinct("issue_id").alias("issue_count"))


def issue_breakdown_by_category(issues: DataFrame, fact_items: DataFrame,
                                clean_products: DataFrame) -> DataFrame:
    """Issues per type and product category label of the affected record.

    An order issue counts once for every label among the order's lines, a
    product issue for the product's own label, sold or not. Issues without a
    label (no lines, unknown product, the geolocation table) form the null group.
    """
    by_order = fact_items.select(F.lit("orders").alias("_table"), F.col("order_id").alias("_rid"),
                                 "product_category_label").distinct()
    by_product = clean_products.select(F.lit("products").alias("_table"),
                                       F.col("product_id").alias("_rid"), "product_category_label")
    links = by_order.unionByName(by_product)
    joined = issues.join(
        links, (issues["source_table"] == links["_table"])
        & (issues["record_id"] == links["_rid"]), "left")
    return joined.groupBy("issue_type", "product_category_label").agg(
        F.countDistinct("issue_id").alias("issue_count"))


def issue_breakdown_by_seller(issues: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Issues per type and seller whose lines touch the affected record.

    Order issues map through (order_id, seller_id) pairs and product issues
    through (product_id, seller_id) pairs, both de-duplicated first so a
    seller with many lines of one order is one match.
    """
    by_order = fact_items.select(F.lit("orders").alias("_table"),
                                 F.col("order_id").alias("_rid"), "seller_id")
    by_product = fact_items.filter(F.col("product_id").isNotNull()).select(
        F.lit("products").alias("_table"), F.col("product_id").alias("_rid"),
        "seller_id")
    links = by_order.unionByName(by_product).distinct()
    joined = issues.join(
        links, (issues["source_table"] == links["_table"])
        & (issues["record_id"] == links["_rid"]), "left")
    return joined.groupBy("issue_type", "seller_id").agg(
        F.countDistinct("issue_id").alias("issue_count"))
