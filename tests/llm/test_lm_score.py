"""Stupid-backoff scores against a plain version with dictionaries, on invented texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from marketlens.llm.lm_score import _numbers, _planes, score_documents


def expected(rows, order):
    split = [(i, (t or "").lower().split()) for i, t in rows]
    uses = Counter(tuple(t[at:at + n]) for _, t in split for n in range(1, order + 1) for at in range(len(t) - n + 1))
    total = sum(len(t) for _, t in split)

    def score(ngram):
        if len(ngram) == 1:
            return uses[ngram] / total
        return uses[ngram] / uses[ngram[:-1]] if uses[ngram] >= 2 else 0.4 * score(ngram[1:])

    return {i: (len(t), sum(math.log(score(tuple(t[max(at - order + 1, 0):at + 1]))) for at in range(len(t)))) for i, t in split}


@pytest.mark.parametrize("order,section_words", [(2, 1 << 20), (3, 300), (4, 1)])
def test_equals_plain_version(spark, order, section_words):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(200)], k=rng.randint(0, 60)))) for i in range(80)]
    rows += [(100, "W0 w1 w2 " * 150_000), (101, None), (102, "once")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_words, r.log_score) for r in score_documents(docs, order=order, section_words=section_words).collect()}
    assert got == {i: (n, pytest.approx(s)) for i, (n, s) in expected(rows, order).items()}


def test_small_numbers_take_little_space():
    numbers = np.random.default_rng(4).zipf(1.5, 50_000).clip(max=1 << 30).astype(np.int64)
    packed = _planes(numbers)
    assert len(packed) < 2 * len(numbers)
    assert (_numbers(packed, len(numbers), np.int64) == numbers).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, " \n", 0), (None, "a b", 0), (3, "a b " * 30_000, 0), (4, "a", 0), (4, "a", 0)],
                                 "doc_id long, text string, words int")
    got = sorted(((r.doc_id or 0, r.n_words) for r in score_documents(docs).collect()), key=str)
    assert got == [(0, None), (1, 0), (2, 0), (3, 60_000), (4, 2), (4, 2)]
    assert score_documents(docs.limit(0)).count() == 0
