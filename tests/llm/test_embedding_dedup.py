"""Embedding links against all cosines computed directly, on invented vectors."""

import numpy as np
import pytest

from marketlens.llm.cover_tree import CoverTree, close_pairs
from marketlens.llm.embedding_dedup import embedding_duplicates


def clustered(seed=2, width=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, width))
    near = [c + rng.normal(size=(n, width)) * spread for c, n, spread in zip(centres, rng.integers(1, 40, 30), rng.uniform(0.001, 0.4, 30))]
    return np.concatenate([*near, rng.normal(size=(200, width)), centres[:5], centres[:5]]).astype(np.float32)


def expected(vectors, threshold):
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= threshold
    np.fill_diagonal(links, False)
    root = np.arange(len(unit))
    while True:
        new = np.minimum(root, np.where(links, root[None, :], len(unit)).min(axis=1))
        if (new == root).all():
            return links.sum(axis=1), root
        root = new


@pytest.mark.parametrize("same", [True, False])
def test_traversal_equals_all_pairs(same):
    points = clustered().astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    a = CoverTree(points if same else points[::2], 0.6)
    b = a if same else CoverTree(points[1::2], 0.6)
    found = np.zeros((len(a.points), len(b.points)), dtype=int)
    for a0, a1, b0, b1 in close_pairs(a, b, 0.95):
        for p, q, r, s in zip(a0, a1, b0, b1):
            if same and p == r:
                found[p:q, r:s] += np.triu(np.ones((q - p, q - p), dtype=int), 1)
            else:
                found[p:q, r:s] += 1
    want = (a.points @ b.points.T >= 0.95).astype(int)
    if same:
        found += found.T
        np.fill_diagonal(want, 0)
    assert (found == want).all()


@pytest.mark.parametrize("block", [4096, 60])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("marketlens.llm.embedding_dedup.BLOCK_ROWS", block)
    vectors = clustered()
    docs = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, vector int")
    got = sorted(map(tuple, embedding_duplicates(docs).collect()))
    links, root = expected(vectors, 0.95)
    assert got == [(i, links[i], root[i], root[i] == i) for i in range(len(vectors))]


def test_odd_rows(spark):
    rows = [(5, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [2.0, 0.0]), (1, None), (2, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [None, 1.0]), (8, [float("inf"), 1.0]), (9, [1.0]), (None, [1.0, 0.0]), (10, [])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates(docs).collect()}
    alone = {i: (0, i, True) for i in (1, 2, 6, 7, 8, 9, 10, None)}
    assert got == alone | {3: (2, 3, True), 4: (2, 3, False), 5: (2, 3, False)}
    assert embedding_duplicates(docs.limit(0)).count() == 0
    assert embedding_duplicates(docs.filter("vec_id in (1, 2)")).count() == 2
