"""Manifest against a plain tree of digests, on invented rows."""

import hashlib
import zlib

from pyspark.sql import functions as F

from marketlens.llm.manifest import manifest

VALUES = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def reduce_tree(nodes):
    """Root, and for each node its siblings level by level as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i - i % 3:i], nodes[i + 1:i - i % 3 + 3]))
        at = [i // 3 for i in at]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows, altered):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row[0], leaf(altered(row))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: reduce_tree([x[2] for x in sorted(sources[name])]) for name in names}
    root, upper = reduce_tree([trees[name][0] for name in names])
    result = []
    for name, above in zip(names, upper):
        for (_, _, own, i, folded), path in zip(sorted(sources[name]), trees[name][1]):
            for before, after in path + above:
                folded = digest(*before, folded, *after)
            proof = digest(*(d for before, after in path + above for d in before + after))
            result.append((i, own, trees[name][0], root, proof, folded, folded == root))
    return result


def check(spark, rows):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, text string, total int").repartition(3)
    even = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = {"text": F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    got = list(map(tuple, manifest(docs, VALUES, found=found).collect()))

    def altered(row):
        if row[0] is None or row[2] is None or zlib.crc32(str(row[0]).encode()) % 2:
            return row
        return (*row[:2], row[2].replace("\n", ""))
    assert sorted(got, key=str) == sorted(expected(rows, altered), key=str)


def test_equals_plain_tree(spark):
    rows = [(i * 7 % 2311 * 40, "hot", f"line {i}\nü" if i % 3 else "same") for i in range(2311)]
    rows += [(i, f"s{i % 11}", f"a\n{i}") for i in range(100_000, 100_200)]
    rows += [(-5, "hot", "below zero\n"), (1 << 60, "hot", "far"), (1, None, "no source\n"), (2, "", None), (3, "single", "")]
    check(spark, rows)


def test_repeated_and_missing_ids(spark):
    check(spark, [(1, "a", "x"), (1, "a", "x"), (1, "a", "y\n"), (None, "a", "z"), (None, "a", "w"), (0, "a", "v"), (None, None, None)])


def test_one_document_and_none(spark):
    check(spark, [(8, "a", "long\n" * 50_000)])
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest(empty, VALUES).count() == 0
