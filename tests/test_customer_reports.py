"""Hand-computed cases of the customer and feedback reports, on made-up rows."""

import datetime as dt
import sys
import unicodedata
from decimal import Decimal

from marketlens.operators import clean, customers, feedback
from tests.cases import frames, order, review

DAY = dt.datetime(2017, 1, 1)


def test_moving_back_starts_a_new_version(spark):
    places = ["10000", "10000", "20000", None, None, "10000", "10000"]
    rows = [(f"c{i}", "u1", zip_code, None, None) for i, zip_code in enumerate(places)]
    orders = [order(f"o{i}", f"c{i}", purchase=f"2017-01-0{i + 1} 00:00:00") for i in range(6)]
    orders += [order("a", "c6", purchase="2017-01-06 00:00:00"), order("lost", "nobody"), order("undated", "c0", purchase="n/a")]
    raw = frames(spark, customers=rows, order_headers=orders)
    dated = customers.dated_addresses(clean.clean_orders(raw["order_headers"]), clean.clean_customers(raw["customers"]))
    history = sorted(customers.address_history(dated).collect(), key=lambda r: r.version_no)
    days = [DAY + dt.timedelta(n) for n in range(6)]
    assert [tuple(r)[1:] for r in history] == [
        (1, "10000", days[0], days[2], False, 2), (2, "20000", days[2], days[3], False, 1),
        (3, None, days[3], days[5], False, 2), (4, "10000", days[5], None, True, 2)]
    side = {(r.order_id, r.reason) for r in customers.undated_orders(dated).collect()}
    assert side == {("lost", "no customer"), ("undated", "no purchase time")}
    assert sum(r.order_count for r in history) + len(side) == len(orders)


def test_accents_fold_as_in_the_unicode_tables(spark):
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha() and not 0xAC00 <= ord(c) <= 0xD7A3]
    texts = ["São João d'Água", "ã́", "øßłı", None] + ["".join(letters[i:i + 500]) for i in range(0, len(letters), 500)]
    folded = spark.createDataFrame([(t,) for t in texts], "t string").select(customers.without_accents("t")).collect()
    for text, (got,) in zip(texts, folded):
        plain = text and "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
        assert (got and unicodedata.normalize("NFD", got)) == plain


def test_city_takes_its_commonest_spelling(spark):
    facts = spark.createDataFrame([("SP", "são x", Decimal(1)), ("SP", "sao x", Decimal(2)), ("RJ", "sao x", Decimal(4)), ("SP", None, Decimal(0))],
                                  "customer_state string, customer_city string, total_revenue decimal(28,2)")
    people = spark.createDataFrame([("SP", "são x"), ("SP", "sao x"), ("RJ", "sao x"), ("SP", None)], "customer_state string, customer_city string")
    points = spark.createDataFrame([("SP", "são x"), ("RJ", "são x"), ("RJ", "são x"), ("MG", "far")], "geolocation_state string, geolocation_city string")
    got = sorted(map(tuple, customers.city_demand(facts, people, points).collect()), key=str)
    assert got == [("RJ", "são x", 1, Decimal("4.00"), 1), ("SP", "são x", 2, Decimal("3.00"), 2), ("SP", None, 1, Decimal("0.00"), 0)]


def test_causes_of_late_orders(spark):
    late = dict(receipt="2017-01-25 00:00:00")
    raw = frames(spark, order_headers=[order("late", **late), order("on time"), order("other", **late)],
                 order_items=[(o, n, "p", s, limit, "1", "1") for o, n, s, limit in [
                     ("late", 1, "slow", "2017-01-11 09:00:00"), ("late", 2, "slow", "2017-01-10 10:00:00"),
                     ("late", 3, "exact", "2017-01-11 10:00:00"), ("late", 4, "vague", "?"),
                     ("other", 1, "slow", "2017-01-12 00:00:00"), ("on time", 1, "slow", "2017-01-01 00:00:00")]])
    got = {r.seller_id: tuple(r)[1:] for r in feedback.late_delivery_causes(
        clean.clean_orders(raw["order_headers"]), clean.clean_order_items(raw["order_items"])).collect()}
    assert got == {"slow": (2, 1, 1, 0, 1.0), "exact": (1, 0, 1, 0, None), "vague": (1, 0, 0, 1, None)}


def test_response_skips_months_without_score_and_ranks_ties(spark):
    months = spark.createDataFrame([(f"2017-0{m}", 0.1) for m in range(1, 7)], "purchase_month string, late_delivery_rate double")
    rows = [("a", "2017-01", 0.5, 1.0), ("a", "2017-02", 0.5, None), ("a", "2017-04", 0.0, 4.0),
            ("b", "2017-01", 0.2, 2.0), ("b", "2017-02", 0.0, 5.0), ("b", "2017-03", 0.9, 5.0),
            ("c", "2017-01", 0.2, 3.0), ("c", "2017-02", 0.3, 2.0), ("c", "2017-03", None, 3.0),
            ("d", "2017-01", 0.1, 1.0), ("d", "2017-02", 0.0, 5.0), ("a", None, 0.9, 1.0)]
    card = spark.createDataFrame(rows, "seller_id string, purchase_month string, late_delivery_rate double, avg_review_score double")
    got = sorted(map(tuple, feedback.response_to_late_deliveries(card, months).collect()))
    assert got == [("a", 1, 3.0, 1), ("b", 1, 3.0, 1), ("c", 2, 0.0, 3)]


def test_words_count_once_per_review(spark):
    raw = frames(spark, order_reviews=[
        review("r1", "o1", "1", "Não, NÃO chegou!! 2x"), review("r1", "o1", "1", "Não, NÃO chegou!! 2x"),
        review("r1", "o2", "4", "nao\tchegou 😀"), review("r2", "o2", None, "chegou"), review("r3", "o3", "5", " 123 ")])
    got = {r.word: (r.review_count, r.avg_review_score) for r in feedback.review_word_scores(
        clean.clean_reviews(raw["order_reviews"])).collect()}
    assert got == {"não": (1, 1.0), "nao": (1, 4.0), "chegou": (2, 2.5), "x": (1, 1.0)}
