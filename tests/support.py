"""Helpers for comparing Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from marketlens.sources.tables import RAW_TABLES, table_path


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = table_path(source_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if v is None:
        return ("null", 0)
    return (type(v).__name__, v)


def _sort_key(row):
    return tuple((k, str(x)) for k, x in row)


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, ordered: bool = False) -> None:
    """Multiset (or ordered) equality of row tuples, numbers within ``rel``."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: {len(x)} columns, expected {len(y)}"
        ok = all(_close(p, q, rel) for p, q in zip(x, y))
        assert ok, f"row {i} differs:\n  got      {x}\n  expected {y}"
