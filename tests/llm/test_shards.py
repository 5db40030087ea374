"""Shards by size against an exhaustive search over single groups, on invented rows."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from marketlens.llm.shards import Range, balanced_cuts, shard_by_size, shard_starts, unsettled


def least_largest(sizes, shards):
    """Smallest possible largest run of ordered sizes, by dynamic programming."""
    ends = [0, *accumulate(sizes)]
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[i], ends[j] - ends[i]) for i in range(j + 1)) for j in range(len(ends))]
    return best[-1]


def run_sizes(sizes, cuts):
    bounds = [0, *cuts, len(sizes)]
    return [sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:])]


def test_cuts_are_minimal_and_balanced():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.choice([1, 5, 9, rng.randrange(1, 200)]) for _ in range(rng.randrange(1, 30))]
        shards = rng.randrange(1, 8)
        capacity, finer = unsettled([Range(i, 64, size, 1) for i, size in enumerate(sizes)], shards)
        assert not finer and capacity == least_largest(sizes, shards)
        cuts = balanced_cuts(sizes, shards, capacity)
        assert cuts == sorted(cuts) and len(cuts) == shards - 1
        assert max(run_sizes(sizes, cuts)) == capacity
    assert run_sizes([10] * 48, balanced_cuts([10] * 48, 24, 20)) == [20] * 24
    assert max(run_sizes([3] * 100, balanced_cuts([3] * 100, 24, 15))) - min(run_sizes([3] * 100, balanced_cuts([3] * 100, 24, 15))) <= 3


def test_finer_ranges_reach_the_exact_optimum(spark):
    rng = random.Random(2)
    groups = sorted((rng.randrange(-1 << 63, 1 << 63), rng.choice([8, 20, 300])) for _ in range(90))
    table = spark.createDataFrame(groups, "text_key long, size long")
    starts = shard_starts(table, 7, first_bits=2, step_bits=3)
    held = Counter()
    for key, size in groups:
        held[sum(key >= start for start in starts)] += size
    assert max(held.values()) == least_largest([size for _, size in groups], 7)


def check(rows, got, shards):
    assert Counter(r[0] for r in got) == Counter(i for i, _ in rows)
    size, crc = Counter(), defaultdict(list)
    for i, text in rows:
        crc[i].append((len((text or "").encode()) + 8, zlib.crc32((text or "").encode())))
    slots, places = defaultdict(list), defaultdict(set)
    for i, own, text_crc, law, shard, slot, grown in got:
        assert (own, text_crc) in crc[i] and law == "bytes" and grown is None and 0 <= shard < shards
        slots[shard].append(slot)
        places[text_crc].add(shard)
        size[shard] += own
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    return [size[s] for s in range(shards)]


def test_whole_table(spark):
    rng = random.Random(3)
    rows = [(i, "ü" * rng.randrange(60) + str(i)) for i in range(700)] + [(1000 + i, "many copies") for i in range(400)]
    rows += [(2000, "x" * 40_000), (2001, None), (2002, ""), (2002, ""), (None, "no id"), (None, "no id"), (3, "again")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, shard int")
    sizes = check(rows, list(map(tuple, shard_by_size(docs, 10, first_bits=4, step_bits=3).collect())), 10)
    assert sizes[0] == 40_008 and sizes[1] == 400 * 19
    assert max(sizes[2:]) - min(sizes[2:]) < 300


def test_fewer_groups_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "bb")], "doc_id long, text string")
    check([(1, "a"), (2, "a"), (3, "bb")], list(map(tuple, shard_by_size(docs).collect())), 24)
    assert shard_by_size(docs.limit(0)).count() == 0
