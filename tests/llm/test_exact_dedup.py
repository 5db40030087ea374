"""Exact duplicates against a grouping in plain Python, on invented rows."""

import hashlib
import string

from marketlens.llm.exact_dedup import exact_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    texts = [(i, (t or "").translate(LOWER)) for i, t in rows]
    groups = {}
    for i, t in texts:
        groups.setdefault(t, []).append(i)
    return sorted((i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                  for i, t in texts)


def test_equals_plain_grouping(spark):
    rows = [(1, "Same TEXT here"), (2, "same text here"), (3, None), (4, ""), (5, "ÄB"), (6, "äb"), (7, "Äb"),
            (8, "abcdefgh" * 9), (9, "abcdefgh" * 9), (10, "abcdefgh" * 8), (11, "abcdefgh" * 9 + "x"),
            (12, "hgfedcba" + "abcdefgh" * 8), (13, "ABCDEFGH" * 9), (14, "abcdefgh" * 8), (15, "😀" * 20),
            (16, "😀" * 20), (17, "x"), (18, "efghabcd" * 2), (19, "abcdefgh")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, identity string")
    got = exact_duplicates(docs, block_chars=4).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c"), (2, "c"), (None, "d"),
                                  (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 1, 2, True), (1, 1, 2, True), (1, 1, 1, True), (None, 2, 3, False), (None, 2, 3, False),
                          (2, 2, 3, True), (None, None, 1, True), (None, None, 1, True)], key=str)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
