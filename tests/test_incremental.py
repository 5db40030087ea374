"""Incremental stores retract results that later rows clear, and replays change nothing."""

import glob
import os

from pyspark.sql import functions as F

from marketlens.plans.incremental import (FactOrdersStore, IssueLogStore, KeyedLog, Keys, MonthlyKpiStore,
                                          PaymentReconciliationStore, RawAccumulator)
from marketlens.sources.store import read_markers
from tests.cases import CUSTOMER, PRODUCT, TRANSLATION, frames, line, order, payment, review


def _static(spark, scratch):
    """Static tables (made up) written where the stores read them."""
    static = os.path.join(scratch, "static")
    for name, df in frames(spark, products=[PRODUCT], category_translation=[TRANSLATION]).items():
        df.write.parquet(os.path.join(static, f"{name}.parquet"))
    return static


def test_cleared_issues_are_retracted(spark, scratch):
    store = IssueLogStore(spark, os.path.join(scratch, "issues"), _static(spark, scratch))
    first = frames(spark, order_headers=[order("o1")],
                   order_payments=[payment("o1", 1, "boleto", "12.00")])
    batch0 = {k: first[k] for k in ("order_headers", "order_items", "order_payments")}
    store.apply(0, batch0)
    kinds = {r.issue_type for r in store.current().collect()}
    assert kinds == {"Order Missing Item Detail", "Payment Does Not Reconcile To Order Total"}
    later = frames(spark, order_items=[line("o1", 1, "10.00", "2.00")])
    batch1 = {k: later[k] for k in ("order_headers", "order_items", "order_payments")}
    store.apply(1, batch1)
    assert store.current().count() == 0
    store.apply(1, batch1)
    assert store.current().count() == 0


def test_payment_gap_appears_and_clears(spark, scratch):
    store = PaymentReconciliationStore(spark, os.path.join(scratch, "pay"), _static(spark, scratch))
    names = ("order_headers", "order_items", "order_payments")
    b0 = frames(spark, order_headers=[order("o1")], order_items=[line("o1", 1, "10.00", "0.00")])
    store.apply(0, {k: b0[k] for k in names})
    assert [r.order_id for r in store.current().collect()] == ["o1"]
    b1 = frames(spark, order_payments=[payment("o1", 1, "boleto", "10.00")])
    store.apply(1, {k: b1[k] for k in names})
    assert store.current().count() == 0


def test_changed_order_replaces_its_row(spark, scratch):
    store = FactOrdersStore(spark, os.path.join(scratch, "orders"), _static(spark, scratch))
    names = ("order_headers", "order_items", "order_payments", "order_reviews")
    for batch, status in enumerate(("shipped", "delivered")):
        rows = frames(spark, order_headers=[order("o1")], order_items=[line("o1", 1, "10.00", "2.00")],
                      order_payments=[payment("o1", 1, "boleto", "12.00")])
        rows["order_headers"] = rows["order_headers"].withColumn("order_status", F.lit(status))
        store.apply(batch, {name: rows[name] for name in names})
    got = store.current().collect()
    assert [(r.order_status, float(r.total_revenue), float(r.payment_total)) for r in got] == [("delivered", 12.0, 12.0)]


def test_customers_are_joined_once_for_all_batches(spark, scratch):
    store = FactOrdersStore(spark, os.path.join(scratch, "orders"), os.path.join(scratch, "static"))
    tables = frames(spark, customers=[CUSTOMER], order_headers=[order("o1"), order("o2")],
                    order_reviews=[review("r1", "o1", "4", "made up"), review("r2", "o2", "1")])
    for name, df in tables.items():
        df.write.parquet(os.path.join(scratch, "static", f"{name}.parquet"))
    streamed = {name: tables[name] for name in store.STREAMED}
    store.apply(0, streamed)
    store.apply(1, {name: rows.filter("order_id = 'o1'") for name, rows in streamed.items()})
    assert "customer_city" not in store.log.current().columns
    got = {r.order_id: (r.customer_city, r.customer_state, r.review_count, r.avg_review_score, r.has_review_comment)
           for r in store.current().collect()}
    assert got == {"o1": ("são paulo", "SP", 2, 4.0, True), "o2": ("são paulo", "SP", 1, 1.0, False)}


def test_reader_between_two_writes_sees_the_batch_before(spark, scratch, monkeypatch):
    log = KeyedLog(spark, scratch, "t", ["k"])
    log.append(0, spark.createDataFrame([(1,)], "k int"), spark.createDataFrame([(1, "a")], "k int, v string"))
    from marketlens.plans import incremental
    write, seen = incremental.write_once, []

    def watched(*args, **kwargs):
        path = write(*args, **kwargs)
        seen.append([r.v for r in log.current().collect()])
        return path

    monkeypatch.setattr(incremental, "write_once", watched)
    log.append(1, spark.createDataFrame([(1,)], "k int"), spark.createDataFrame([(1, "b")], "k int, v string"))
    assert seen == [["a"], ["b"]]


def test_small_batch_reads_only_its_buckets(spark, scratch):
    acc = RawAccumulator(spark, scratch)
    acc.add(0, {"order_items": frames(spark, order_items=[line(f"o{i}", 1, "1", "1") for i in range(300)])["order_items"]})
    late = frames(spark, order_items=[line("o7", 2, "5", "0")])
    keys = Keys.of(late["order_items"], "order_id")
    acc.add(1, {"order_items": late["order_items"]})
    path, _ = read_markers(spark, scratch, "raw-order_items")["000000000000"]
    others = [f for f in glob.glob(f"{path}/*/*.parquet") if f"_bucket={keys.buckets[0]}/" not in f]
    for file in others:  # unreadable on purpose: a read of any other bucket fails
        with open(file, "wb") as out:
            out.write(b"not a table")
    assert len(keys.buckets) == 1 and len(others) > 40
    assert sorted(r.price for r in acc.table("order_items", keys).collect()) == ["1", "5"]


def test_batch_is_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for batch in rows:
            read.add(batch.num_rows)
            yield batch

    names = ("order_headers", "order_items", "order_payments", "order_reviews")
    rows = frames(spark, order_headers=[order("o1")], order_items=[line("o1", 1, "10.00", "2.00")],
                  order_payments=[payment("o1", 1, "boleto", "12.00")])
    store = MonthlyKpiStore(spark, os.path.join(scratch, "once"), _static(spark, scratch))
    store.apply(0, {name: rows[name].mapInArrow(counted, rows[name].schema) for name in names})
    assert [float(r.total_revenue) for r in store.current().collect()] == [12.0]
    assert read.value == 3


def test_month_follows_moved_orders_and_early_lines(spark, scratch):
    store = MonthlyKpiStore(spark, os.path.join(scratch, "months"), _static(spark, scratch))
    names = ("order_headers", "order_items", "order_payments", "order_reviews")

    def apply(batch, **rows):
        tables = frames(spark, **rows)
        store.apply(batch, {name: tables[name] for name in names})
        return {r.purchase_month: (r.total_orders, float(r.total_revenue), r.unique_sellers) for r in store.current().collect()}

    assert apply(0, order_headers=[order("a"), order("b", purchase="?")], order_items=[line("a", 1, "1", "1"), line("c", 1, "5", "0", seller="s2")]) == {
        None: (1, 0.0, 1), "2017-01": (1, 2.0, 1)}
    assert apply(1, order_headers=[order("c", purchase="2017-02-01 00:00:00")]) == {
        None: (1, 0.0, 0), "2017-01": (1, 2.0, 1), "2017-02": (1, 5.0, 1)}
    assert apply(2, order_headers=[order("a", purchase="2017-02-03 00:00:00")]) == {None: (1, 0.0, 0), "2017-02": (2, 7.0, 2)}
    assert apply(3, order_headers=[order("a")], order_items=[line("a", 1, "3", "1")]) == {
        None: (1, 0.0, 0), "2017-01": (1, 4.0, 1), "2017-02": (1, 5.0, 1)}


def test_batch_of_new_orders_reads_no_earlier_rows(spark, scratch):
    acc = RawAccumulator(spark, scratch, kept={"order_items": ("order_id", "order_item_id", "price")})

    def add(batch, *lines):
        acc.add(batch, {"order_items": frames(spark, order_items=lines)["order_items"]})
        return acc.touched(batch, ["order_items"], "order_id")

    add(0, *(line(f"o{i}", 1, "1", "1") for i in range(300)))
    add(1, line("o300", 1, "2", "0"))
    again = add(2, line("o300", 2, "3", "0"), line("o301", 1, "4", "0"))
    assert sorted(r.order_id for r in again.ids.collect()) == ["o300", "o301"]
    assert [r.order_id for r in again.known.collect()] == ["o300"]
    assert sorted((r.price, r.freight_value) for r in acc.table("order_items", again).collect()) == [("2", None), ("3", None), ("4", None)]
    new = add(3, *(line(f"n{i}", 1, "5", "0") for i in range(300)))
    for key, (path, _) in read_markers(spark, scratch, "raw-order_items").items():
        if key != "000000000003":  # unreadable on purpose: a read of an earlier batch fails
            for file in glob.glob(f"{path}/*/*.parquet"):
                with open(file, "wb") as out:
                    out.write(b"not a table")
    assert acc.table("order_items", new).count() == 300
