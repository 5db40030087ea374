"""Hand-computed cases for the cleaning, model, rule and reconciliation semantics."""

from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import clean, kpi, model, profile, quality
from tests.cases import (CUSTOMER, PRODUCT, SELLER, TRANSLATION, frames, line, order,
                         payment, review)


def _facts(raw):
    c = clean.clean_all(raw)
    items = model.fact_order_items(c["clean_order_items"], c["clean_orders"],
                                   c["clean_customers"], c["clean_products"], c["clean_sellers"])
    orders = model.fact_orders(c["clean_orders"], c["clean_customers"], items,
                               c["clean_payments"], c["clean_reviews"])
    return c, items, orders


def _one(df, key, value):
    rows = df.filter(F.col(key) == value).collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_one_order_rollup(spark):
    raw = frames(spark, order_headers=[order("o1")],
                 order_items=[line("o1", 1, "10", "2"), line("o1", 2, "20", "3")],
                 order_payments=[payment("o1", 1, "voucher", "30"), payment("o1", 2, "card", "5")],
                 order_reviews=[review("r1", "o1", "4"), review("r2", "o1", "5")],
                 customers=[CUSTOMER], products=[PRODUCT], sellers=[SELLER],
                 category_translation=[TRANSLATION])
    _, _, orders = _facts(raw)
    r = _one(orders, "order_id", "o1")
    assert r.total_revenue == Decimal("35.00") and r.payment_total == Decimal("35.00")
    assert r.payment_methods == "card, voucher"
    assert r.avg_review_score == 4.5 and r.review_count == 2
    assert not r.has_payment_variance_flag


def test_variance_tolerance_is_strict_in_cents(spark):
    rows, pays = [], []
    for i, paid in enumerate(["10.05", "10.06", "9.94"]):
        rows.append(order(f"o{i}"))
        pays.append(payment(f"o{i}", 1, "boleto", paid))
    raw = frames(spark, order_headers=rows, order_payments=pays,
                 order_items=[line(f"o{i}", 1, "10.00", "0.00") for i in range(3)])
    _, _, orders = _facts(raw)
    flags = {r.order_id: r.has_payment_variance_flag for r in orders.collect()}
    assert flags == {"o0": False, "o1": True, "o2": True}


def test_lateness_and_malformed_receipts(spark):
    raw = frames(spark, order_headers=[
        order("exact", receipt="2017-01-20 00:00:00"),
        order("second", receipt="2017-01-20 00:00:01"),
        order("null", receipt=None),
        order("oops", receipt="oops"),
        order("early", purchase="2017-01-10 12:00:00", receipt="2017-01-10 00:00:00")])
    c, _, orders = _facts(raw)
    delivery = model.fact_delivery_performance(orders)
    status = {r.order_id: r.delivery_risk_status for r in delivery.collect()}
    assert status["exact"] == "Delivered On Time"
    assert status["second"] == "Delivered Late"
    assert status["null"] == status["oops"] == "Delivered On Time"
    assert _one(c["clean_orders"], "order_id", "early").delivery_days == -0.5
    violations = quality.rule_violations(c["clean_products"], orders, c["clean_geolocation"])
    issues = quality.data_quality_issues(violations).orderBy("issue_id").collect()
    assert issues[0].record_id == "early" and issues[0].issue_id == "DQ-000001"
    missing = {r.record_id for r in issues
               if r.issue_type == "Delivered Order Missing Delivery Date"}
    assert missing == {"null", "oops"}


def test_lenient_numbers_and_text(spark):
    raw = frames(spark, order_items=[line("o1", 1, "12abc", "1.234,50"), line("o1", 2, "5.005", "-")],
                 order_payments=[payment("o1", 1, "boleto", "7", None),
                                 payment("o1", 2, "boleto", "7", "2.7")],
                 order_reviews=[review("r1", "o1", "4.0", "  "), review("r2", "o1", "five", "ok")],
                 customers=[CUSTOMER])
    c = clean.clean_all(raw)
    prices = sorted((r.price, r.freight_value) for r in c["clean_order_items"].collect())
    assert prices == [(Decimal("0.00"), Decimal("0.00")), (Decimal("5.01"), Decimal("0.00"))]
    assert sorted(r.payment_installments for r in c["clean_payments"].collect()) == [0, 2]
    reviews = {r.review_id: (r.review_score, r.has_review_comment)
               for r in c["clean_reviews"].collect()}
    assert reviews == {"r1": (4, False), "r2": (None, True)}
    cust = c["clean_customers"].first()
    assert (cust.customer_city, cust.customer_state, cust.customer_zip_code_prefix) == (
        "são paulo", "SP", "01234")


def test_geolocation_case_variants_are_duplicates_after_cleaning(spark):
    raw = frames(spark, geolocation=[("01000", -23.5, -46.6, "Sao Paulo", "SP"),
                                     ("01000", -23.5, -46.6, "sao paulo ", "sp")])
    assert profile.file_profile({"g": raw["geolocation"]}).first().duplicate_rows == 0
    dup = quality.dq_duplicate_geolocation(clean.clean_geolocation(raw["geolocation"])).collect()
    assert len(dup) == 1 and " 1 duplicate rows" in dup[0].issue_description


def test_key_and_relationship_counts(spark):
    keyed = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    r = profile.check_primary_keys({"t": keyed}, {"t": ("a", "b")}).first()
    assert (r.distinct_key_count, r.duplicate_key_count, r.missing_key_rows, r.status) == (
        2, 1, 2, "Review")
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (1,)], "k int")
    rel = profile.check_relationships({"c": child, "p": parent}, [("c", "k", "p", "k")]).first()
    assert (rel.child_non_null_keys, rel.orphan_key_count) == (3, 2)


def test_day_span_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        raw = frames(spark, order_headers=[order("o1", purchase="2017-10-14 00:00:00",
                                                 receipt="2017-10-15 00:00:00")])
        r = clean.clean_orders(raw["order_headers"]).first()
        assert r.delivery_days == 1.0 and r.purchase_month == "2017-10"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_issue_ids_do_not_depend_on_partitioning(spark):
    rows = [("orders", f"id{i:05d}", "f", "T", ["Critical", "High", "Low"][i % 3], "d")
            for i in range(500)]
    df = spark.createDataFrame(rows, "source_table string, record_id string, field_name string, "
                                     "issue_type string, severity string, issue_description string")
    a = quality.data_quality_issues(df.repartition(7)).collect()
    b = quality.data_quality_issues(df.repartition(2)).collect()
    assert sorted(a) == sorted(b)
    ids = sorted(int(r.issue_id[3:]) for r in a)
    assert ids == list(range(1, 501))
    first = min(a, key=lambda r: r.issue_id)
    assert first.severity == "Critical" and first.record_id == "id00000"


def test_wide_issue_numbers_are_not_cut(spark):
    value = spark.range(1).select(F.format_string("%06d", F.lit(1234567)).alias("v")).first().v
    assert "DQ-" + value == "DQ-1234567"


def test_empty_tables_give_zero_totals(spark):
    raw = frames(spark)
    c, items, orders = _facts(raw)
    violations = quality.rule_violations(c["clean_products"], orders, c["clean_geolocation"])
    totals = {r.metric: r.value for r in kpi.control_totals(
        orders, items, quality.issue_count(violations)).collect()}
    assert totals["total_revenue"] == 0 and totals["total_orders"] == 0
    assert totals["average_order_value"] is None
    assert totals["data_quality_issue_count"] == 0
    assert kpi.monthly_kpi_summary(orders, items).count() == 0


def test_numbers_are_rounded_and_truncated_once(spark):
    nines = "0.99999999999999999999999"
    raw = frames(spark, order_items=[line("o1", 1, "0.00499999999999999999999", "-0.005"), line("o1", 2, "+7", "1.2345e3")],
                 order_payments=[payment("o1", 1, "card", "9" * 30, nines), payment("o1", 2, "card", "0.995", "-2.7")],
                 order_reviews=[review("r1", "o1", nines)])
    c = clean.clean_all(raw)
    lines = sorted((r.price, r.freight_value) for r in c["clean_order_items"].collect())
    assert lines == [(Decimal("0.00"), Decimal("-0.01")), (Decimal("7.00"), Decimal("0.00"))]
    pays = [(r.payment_installments, r.payment_value) for r in c["clean_payments"].orderBy("payment_sequential").collect()]
    assert pays == [(0, Decimal("0.00")), (-2, Decimal("1.00"))]
    assert c["clean_reviews"].first().review_score == 0
    listed = {(r.source_table, r.record_part, r.field_name, r.raw_value) for r in clean.discarded_values(raw).collect()}
    assert listed == {("order_items", "2", "freight_value", "1.2345e3"), ("order_payments", "1", "payment_value", "9" * 30)}


def test_discarded_values_keep_their_text(spark):
    raw = frames(spark, order_headers=[order("o1", purchase=" ", receipt=None, estimate="2017-02-30 00:00:00")],
                 order_items=[line("o1", 1, "0.00", "")], order_payments=[payment("o1", 1, "card", "12abc", "2.7")],
                 order_reviews=[review("r1", "o1", "five"), review("r1", "o1", "five"), review("r2", "o1", None)])
    listed = sorted(map(tuple, clean.discarded_values(raw).collect()), key=str)
    assert listed == sorted([
        ("order_headers", "o1", None, "order_purchase_timestamp", " "),
        ("order_headers", "o1", None, "order_estimated_delivery_date", "2017-02-30 00:00:00"),
        ("order_items", "o1", "1", "freight_value", ""), ("order_payments", "o1", "1", "payment_value", "12abc"),
        ("order_reviews", "r1", "o1", "review_score", "five"), ("order_reviews", "r1", "o1", "review_score", "five")], key=str)


def test_inferred_types_keep_every_number(spark):
    df = spark.createDataFrame([("1", "1" * 25, "1.5", "x"), ("2", "3", None, "4")], "a string, b string, c string, d string")
    typed = profile.infer_types(df)
    assert [f.dataType.simpleString() for f in typed.schema] == ["bigint", "string", "double", "string"]
    assert sorted(typed.collect()) == [(1, "1" * 25, 1.5, "x"), (2, "3", None, "4")]
