"""Budgets against a plain recursive version, and selections against their budgets, on invented rows."""

import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm.mixing import mix_to_weights, standard_mix

WEIGHTS = [{"web": 3.0, "books": 1.0}, {"en": 2.0}, {"a": 5.0}]


def share(budget, children):
    """Divide a budget by weight; whoever is full leaves the rest to the others."""
    got, open_ = {}, dict(children)
    while open_:
        unit = budget / sum(w for w, _ in open_.values())
        full = {k for k, (w, cap) in open_.items() if cap <= w * unit + 1e-9}
        if not full:
            return got | {k: w * unit for k, (w, _) in open_.items()}
        for k in full:
            got[k] = open_.pop(k)[1]
            budget -= got[k]
    return got


def expected(rows, epochs, part):
    budgets = {(): part * sum(r[-1] for r in rows)}
    for depth in range(3):
        new = {}
        for parent, budget in budgets.items():
            caps = {}
            for r in rows:
                if r[1:1 + depth] == parent:
                    caps[r[1 + depth]] = caps.get(r[1 + depth], 0) + r[-1] * epochs
            new |= {(*parent, k): b for k, b in share(budget, {k: (WEIGHTS[depth].get(k, 1.0), c) for k, c in caps.items()}).items()}
        budgets = new
    return budgets


@pytest.mark.parametrize("epochs,part,slice_rows", [(1, 0.5, 10_000), (4, 1.0, 10_000), (3, 0.8, 7)])
def test_budgets_and_prefixes(spark, monkeypatch, epochs, part, slice_rows):
    monkeypatch.setattr("marketlens.llm.mixing.ROWS_PER_SLICE", slice_rows)
    rng = random.Random(3)
    rows = [(i, rng.choice(["web", "web", "web", "books"]), rng.choice(["en", "de"]), rng.choice("aaab"), rng.randint(1, 50))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, size long")
    got = mix_to_weights(docs, [F.col("domain"), F.col("lang"), F.col("source")], WEIGHTS, F.col("size"),
                         budget_share=part, max_epochs=epochs).collect()
    assert sorted(r.doc_id for r in got) == list(range(400))
    used = {}
    for r in got:
        used[r.level_0, r.level_1, r.level_2] = used.get((r.level_0, r.level_1, r.level_2), 0) + r.copies * r.n_tokens
    for leaf, budget in expected(rows, epochs, part).items():
        assert budget - 51 <= used[leaf] <= budget + 1e-3


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "en", "s"), (None, "a b", None, None), (2, "a b c", "en", "s"), (2, "a b c", "en", "s"),
                                  (3, "", "en", "s")], "doc_id long, text string, lang string, source string").withColumn("slice", F.lit(0))
    got = standard_mix(docs, max_epochs=1).collect()
    assert len(got) == 5 and all(r.copies == 1 for r in got)
    assert standard_mix(docs.limit(0)).count() == 0
