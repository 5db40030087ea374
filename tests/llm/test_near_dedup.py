"""Near duplicates against all pairs compared in plain Python, on invented texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import near_dedup
from marketlens.llm.near_dedup import join_similar, near_duplicates


def words(text):
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, length, percent):
    sets = {}
    for i, text in rows:
        w = words(text)
        sets[i] = {tuple(w[k:k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    part = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                if linked and part[a] != part[b]:
                    part[a] = part[b] = min(part[a], part[b])
                    changed = True
    return {i: (len(sets[i]), part[i]) for i in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Äpfel", "ß", "a,b."]
    texts = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 20, 60, 150]))] for _ in range(25)]
    for base in list(texts):
        for changes in (0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
    out = [(i, rng.choice([" ", "\n", "\t "]).join(t)) for i, t in enumerate(texts)]
    out += [(1000, None), (1001, ""), (1002, " \n"), (1003, "one two"), (1004, "ONE  two"), (1005, "two one"), (1006, "x")]
    return out + [(2000 + i, out[0][1] + f" tail{i}") for i in range(6)]


@pytest.mark.parametrize("length,percent", [(3, 85), (5, 80)])
def test_equals_all_pairs(spark, rows, length, percent):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, signature string, key int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, length=length, percent=percent).collect()}
    assert got == expected(rows, length, percent)


def test_hot_group_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("marketlens.llm.near_dedup.BLOCK_ROWS", 5)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, length=3, percent=85).collect()}
    assert got == expected(rows, 3, 85)


def test_large_group_costs_no_pairs_of_blocks(spark, monkeypatch):
    monkeypatch.setattr("marketlens.llm.near_dedup.BLOCK_ROWS", 5)
    members = spark.range(400).selectExpr("id", "0 as slot", "7L as key", "400L as group_rows", "0L as first_id")
    assert near_dedup.meet_in_blocks(members).count() == 400 + 79
    parts = spark.range(400).selectExpr("id as node", "if(id < 398, 0L, id) as component")
    met = near_dedup.meet_across_parts(members, parts)
    assert met.count() <= 398 + 2 * 81
    cells = met.groupBy("left_block", "right_block").agg(F.collect_set("id").alias("ids")).collect()
    assert all(any({a, b} <= set(c.ids) for c in cells) for a in (398, 399) for b in range(400))


def test_hot_group_of_several_components(spark, monkeypatch):
    monkeypatch.setattr("marketlens.llm.near_dedup.BLOCK_ROWS", 4)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(base[:3 * i] + [f"x{i}"] * 3 + base[3 * i + 3:])) for i in range(30)]
    rows += [(100 + i, " ".join(base[:60] + [f"y{k}" for k in range(25)] + base[85:] + [f"z{i}"])) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, length=3, percent=85).collect()}
    assert got == expected(rows, 3, 85)


def test_nulls_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "A B C"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {1: (1, True), 2: (1, False), 3: (3, True), None: (None, True)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_id_with_a_text_and_an_empty_one(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(base)), (2, " ".join(base[:-1])), (2, None), (1, " "), (3, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {1: (56, 1), 2: (55, 1), 3: (1, 3)}


def test_join_similar_links_through_others():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in (0, 1, 2, 50)]
    assert len(set(join_similar(sets, 90))) == 2
