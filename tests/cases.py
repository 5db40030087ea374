"""Small hand-built raw tables for behaviour tests (all values are made up)."""

from __future__ import annotations

from marketlens.sources.tables import RAW_SCHEMAS

ORDER_COLS = RAW_SCHEMAS["order_headers"].fieldNames()


def frames(spark, **rows):
    """Raw tables from row lists; tables not given are empty."""
    return {name: spark.createDataFrame(rows.get(name, []), schema)
            for name, schema in RAW_SCHEMAS.items()}


def order(oid, cust="c1", status="delivered", purchase="2017-01-10 10:00:00",
          receipt="2017-01-15 10:00:00", estimate="2017-01-20 00:00:00"):
    return (oid, cust, status, purchase, "2017-01-10 11:00:00", "2017-01-11 10:00:00",
            receipt, estimate)


def line(oid, n, price, freight, product="p1", seller="s1"):
    return (oid, n, product, seller, "2017-01-12 00:00:00", price, freight)


def payment(oid, n, kind, value, installments="1"):
    return (oid, n, kind, installments, value)


def review(rid, oid, score, message=None):
    return (rid, oid, score, None, message, "2017-01-16 00:00:00", "2017-01-17 00:00:00")


CUSTOMER = ("c1", "u1", "01234", "\t SÃO Paulo ", " sp ")
PRODUCT = ("p1", "cama_mesa", 10.0, 100.0, 1.0, 500.0, 10.0, 10.0, 10.0)
SELLER = ("s1", "05000", " Rio ", "rj ")
TRANSLATION = ("cama_mesa", "bed_table")
