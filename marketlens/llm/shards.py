"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts are ordered by a hash. The smallest capacity is searched with which shards, filled
one after another, hold all groups; then the shards are cut there. The search needs group sizes in order,
of which there may be billions. So it starts from the sizes of some thousand hash ranges, finds between
which bounds the smallest capacity lies, and asks for finer ranges only where a cut may fall.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.numbering import number_rows
from marketlens.session import ensure_checkpoint_dir

SHARDS = 24
#: Bits of the hash that tell the first ranges apart, and that each finer step adds.
FIRST_BITS, STEP_BITS = 14, 5


class Range(NamedTuple):
    """Groups whose hashes start with the same `bits` bits as `start`."""

    start: int
    bits: int
    size: int
    groups: int


def _last_cut(ends: list[int], start: int, capacity: int) -> int:
    """The last range end that a shard reaches from `start`."""
    return ends[max(bisect_right(ends, start + capacity) - 1, 0)]


def _fill(ranges: list[Range], ends: list[int], capacity: int, shards: int, whole: bool) -> list[int]:
    """Fill shards up to `capacity` and return where each one ends.

    With `whole` no range is divided; otherwise a range of several groups may be cut anywhere, which real
    groups never beat.
    """
    cuts, at = [], 0
    for _ in range(shards):
        end = _last_cut(ends, at, capacity)
        if not whole and end < ends[-1]:
            after = ranges[bisect_right(ends, end) - 1]
            end = at + capacity if after.groups > 1 else max(end, at)
        at = max(at, min(end, ends[-1]))
        cuts.append(at)
    return cuts


def _least_capacity(ranges: list[Range], ends: list[int], shards: int, whole: bool) -> int:
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fill(ranges, ends, middle, shards, whole)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def unsettled(ranges: list[Range], shards: int) -> tuple[int, list[Range]]:
    """The least capacity without dividing a range, and the ranges that could lower it if divided."""
    ends = [0, *accumulate(r.size for r in ranges)]
    high = _least_capacity(ranges, ends, shards, True)
    low = _least_capacity(ranges, ends, shards, False)
    if low == high:
        return high, []
    finer = set()
    for first, last in zip(_fill(ranges, ends, low, shards, True), _fill(ranges, ends, high, shards, False)):
        finer.update(range(max(bisect_right(ends, first) - 1, 0), min(bisect_left(ends, last), len(ranges))))
    return high, [ranges[i] for i in sorted(finer) if ranges[i].groups > 1]


def balanced_cuts(sizes: list[int], shards: int, capacity: int) -> list[int]:
    """Cut ordered sizes into runs of at most `capacity`, each as near to an equal share of the rest as possible.

    Returns the number of sizes before each of the `shards - 1` cuts.
    """
    ends = [0, *accumulate(sizes)]
    earliest, at = [], ends[-1]
    for _ in range(shards - 1):
        at = ends[bisect_left(ends, at - capacity)]
        earliest.append(at)
    cuts, at = [], 0
    for left, bound in zip(range(shards, 1, -1), reversed(earliest)):
        wish = at + (ends[-1] - at) / left
        place = bisect_left(ends, wish)
        if place and wish - ends[place - 1] < ends[min(place, len(sizes))] - wish:
            place -= 1
        at = min(max(ends[min(place, len(sizes))], bound, at), _last_cut(ends, at, capacity))
        cuts.append(bisect_right(ends, at) - 1)
    return cuts


def _prefix(bits: int) -> Column:
    return F.shiftleft(F.shiftright("text_key", 64 - bits), 64 - bits)


def _measure(groups: DataFrame, bits: int) -> list[Range]:
    rows = groups.groupBy(_prefix(bits).alias("start")).agg(F.sum("size"), F.count(F.lit(1)))
    return [Range(start, bits, size, found) for start, size, found in rows.collect()]


def shard_starts(groups: DataFrame, shards: int, first_bits: int = FIRST_BITS, step_bits: int = STEP_BITS) -> list[int]:
    """Cut groups (`text_key`, `size`) in order of their key into shards with the least possible largest size.

    Returns the first key of every shard but the first; shards at the end may stay empty and have none.
    """
    ranges = sorted(_measure(groups, first_bits))
    while True:
        capacity, finer = unsettled(ranges, shards)
        if not finer:
            cuts = balanced_cuts([r.size for r in ranges], shards, capacity)
            return [ranges[cut].start for cut in cuts if cut < len(ranges)]
        bits = min(r.bits for r in finer)
        divided = {r for r in finer if r.bits == bits}
        inside = groups.filter(_prefix(bits).isin([r.start for r in divided]))
        ranges = sorted([r for r in ranges if r not in divided] + _measure(inside, min(bits + step_bits, 64)))


def _oversized(groups: DataFrame, shards: int) -> list[int]:
    """Keys of the groups that exceed an equal share of all groups not larger than themselves."""
    total = groups.agg(F.sum("size")).first()[0] or 0
    keys: list[int] = []
    for row in groups.orderBy(F.desc("size"), "text_key").limit(shards).collect():
        if row["size"] * (shards - len(keys)) <= total:
            break
        keys.append(row["text_key"])
        total -= row["size"]
    return keys


def shard_by_size(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                  first_bits: int = FIRST_BITS, step_bits: int = STEP_BITS) -> DataFrame:
    """Put every document into one of `shards` shards so that the largest one is as small as possible.

    A document's size is that of its text in UTF-8 plus 8 bytes. Equal texts share a shard. A group of them
    that is larger than an equal share gets a shard of its own, so that the others stay nearly equal.

    Returns one row per row of `docs`: the id, `size`, `text_crc32`, `law` (`bytes`: sizes decide), `shard`
    from 0, `slot` (place in the shard from 0, without gaps, in order of the id) and `grown_shard` (null:
    with another number of shards, all are cut anew). A null text counts as empty; rows that repeat an id
    have slots of their own. Texts are only measured and hashed, whatever their length. If two texts share
    a 64-bit hash, they merely share a shard. Other columns are not read. With fewer groups than shards
    some shards stay empty; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("text_key")).checkpoint()
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size")).checkpoint()
    alone = _oversized(groups, shards)
    starts = shard_starts(groups.filter(~F.col("text_key").isin(alone)), shards - len(alone), first_bits, step_bits)
    shard = sum(((F.col("text_key") >= start).cast("int") for start in starts), F.lit(len(alone)))
    for place, key in enumerate(alone):
        shard = F.when(F.col("text_key") == key, place).otherwise(shard)
    placed = rows.select("id", "size", "crc", shard.alias("shard"))

    rows_of = dict(placed.groupBy("shard").count().collect())
    before = F.array(*(F.lit(sum(n for s, n in rows_of.items() if s < place)).cast("long") for place in range(shards)))
    numbered = number_rows(placed, [F.col("shard"), F.col("id"), F.col("crc")], "number")
    return numbered.select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        (F.col("number") - 1 - F.get(before, F.col("shard"))).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every row of `documents`."""
    return shard_by_size(spark.read.parquet(f"{source_dir}/documents.parquet"))
