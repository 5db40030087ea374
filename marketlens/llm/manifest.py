"""Merkle manifest: one digest for the whole table and a short proof for each document.

Within a source, the leaves stand in order of the document ids. Their places come from bitmaps: the ids of
a source are set as bits, block by block, with the number of bits before each block. The place of an id is
that number plus the bits below its own, so no leaf is sorted. Blocks of 729 leaves, keyed by source and
place, are then reduced six levels at a time, and so are the block digests, until one digest is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.numbering import number_rows
from marketlens.session import ensure_checkpoint_dir

#: Nodes that are hashed together, levels that a block reduces, and leaves of a block.
FAN, LEVELS = 3, 6
BLOCK = FAN ** LEVELS
#: Bits of one bitmap, as Spark's bitmap functions build them.
BITMAP_BITS = 1 << 15


def field(value: Column) -> Column:
    """A value with its length before it, so that no two rows of values read alike; `-` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _bits_below(bitmap: Column, bit: Column) -> Column:
    """How many bits of a bitmap are set before `bit`."""
    byte = F.floor(bit / 8).cast("int")
    last = F.conv(F.hex(F.substring(bitmap, byte + 1, F.lit(1))), 16, 10).cast("int")
    return F.bitmap_count(F.substring(bitmap, F.lit(1), byte)) + F.bit_count(last.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int") - 1))


def with_places(leaves: DataFrame) -> DataFrame:
    """Add `place` (from 0, by `id` within `tree`) and `total` (leaves of the tree).

    Ids that are null come first. A bitmap counts an id once, so blocks in which ids repeat are numbered
    by a window instead, equal ids in order of their leaf.
    """
    leaves = (leaves.withColumn("block", F.coalesce(F.shiftright("id", 15), F.lit(-1 << 62)))
              .withColumn("bit", F.coalesce(F.col("id").bitwiseAND(BITMAP_BITS - 1), F.lit(0))))
    maps = leaves.groupBy("tree", "block").agg(F.bitmap_construct_agg("bit").alias("bitmap"), F.count(F.lit(1)).alias("members"))
    maps = maps.checkpoint()
    earlier = Window.partitionBy("tree").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = maps.select("tree", "block", F.coalesce(F.sum("members").over(earlier), F.lit(0)).alias("before"),
                         F.sum("members").over(Window.partitionBy("tree")).alias("total"))
    maps = maps.withColumn("unique", F.bitmap_count("bitmap") == F.col("members")).join(before, ["tree", "block"])
    placed = leaves.join(maps, ["tree", "block"])
    ranked = placed.filter("unique").withColumn("below", _bits_below(F.col("bitmap"), F.col("bit"))).drop("bitmap")
    order = Window.partitionBy("tree", "block").orderBy("id", "node", "altered")
    repeated = placed.filter("not unique").drop("bitmap").withColumn("below", F.row_number().over(order) - 1)
    return ranked.unionByName(repeated).withColumn("place", F.col("before") + F.col("below")).drop(
        "block", "bit", "members", "unique", "before", "below")


def _next_level(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * FAN + 1, F.lit(FAN)), ""), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Gather nodes (`tree`, `place`, `total`, `node`, `item`) into one row per block and reduce it to `top`.

    A level is reduced as long as the whole tree has several nodes there.
    """
    slot = (F.col("place") % BLOCK).cast("int").alias("slot")
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct(slot, "node", "item"))).alias("members"))
    return _with_levels(blocks).select("tree", "block", "total", "members", F.col(f"level_{LEVELS}")[0].alias("top")).checkpoint()


def _with_levels(blocks: DataFrame) -> DataFrame:
    blocks = blocks.withColumn("level_0", F.col("members.node"))
    for level in range(LEVELS):
        nodes = F.col(f"level_{level}")
        blocks = blocks.withColumn(f"level_{level + 1}", F.when(F.col("total") > FAN ** level, _next_level(nodes)).otherwise(nodes))
    return blocks


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of each tier, from the nodes up to one block per tree."""
    tiers = [_blocks(nodes)]
    while tiers[-1].filter(F.col("total") > BLOCK).limit(1).count():
        tiers.append(_blocks(tiers[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
                                              F.col("top").alias("node"), F.lit(None).alias("item"))))
    return tiers


def _siblings(slot: Column) -> Column:
    """For each level of a block, the digests before and after the node in its run."""
    steps = []
    for level in range(LEVELS):
        at = F.floor(slot / FAN ** level).cast("int")
        nodes, place = F.col(f"level_{level}"), at % FAN
        steps.append(F.when(F.col("total") > FAN ** level, F.struct(
            F.array_join(F.slice(nodes, at - place + 1, place), "").alias("before"),
            F.array_join(F.slice(nodes, at + 2, FAN - 1 - place), "").alias("after"))))
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """`node`, `item` and `path` (siblings up to the root) of every node of the lowest tier.

    `above` has `tree`, `block`, `path` and `roots` for the blocks of the highest tier.
    """
    for tier in reversed(tiers):
        member = F.transform("members", lambda m: F.struct(
            m["slot"].alias("slot"), m["node"].alias("node"), m["item"].alias("item"),
            F.concat(_siblings(m["slot"]), F.col("path")).alias("path")))
        rows = _with_levels(tier).join(above, ["tree", "block"]).select("tree", "block", "roots", F.explode(member).alias("m"))
        rows = rows.select("tree", "roots", "m.*", (F.col("block") * BLOCK + F.col("m.slot")).alias("place"))
        above = rows.select("tree", F.col("place").alias("block"), "path", "roots")
    return rows


def manifest(docs: DataFrame, values: list[str], id_col: str = "doc_id", source_col: str = "source",
             found: dict[str, Column] | None = None) -> DataFrame:
    """Digest every document, every source and the whole table, and check documents against the digests.

    A leaf is the SHA-256 (lower-case hex, as all digests here) of the columns `values`, each written as its
    length in UTF-8 bytes, `:` and the value, or as `-` if null. The leaves of a source, by ascending id, are
    hashed in runs of three, and so on until one digest is left, its `subroot`; a single leaf is its own.
    The subroots, by source, are reduced to `root` in the same way. A document's siblings on the way up prove
    it: `proof_sha256` is the digest of them all. `found` names columns whose present content differs from
    what the manifest was made of; `folded_root` is computed from that content and the siblings, and
    `verified` tells whether it equals `root`.

    Returns the id, `leaf`, `subroot`, `root`, `proof_sha256`, `folded_root` and `verified` for every row. A
    null source comes before all others and a null id before all ids. Rows that repeat an id stand in order
    of their leaves. Texts are hashed whole, whatever their length; other columns are not read. Ids should be
    dense, like row numbers: scattered ones work, but need a bitmap each. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    present = {name: F.col(name) for name in values} | (found or {})
    leaf, altered = (F.sha2(F.concat(*(field(c) for c in columns)), 256) for columns in ([F.col(v) for v in values], [present[v] for v in values]))
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree"),
                         F.col(id_col).cast("long").alias("id"), leaf.alias("node"), altered.alias("altered")).checkpoint()
    sources = _climb(with_places(leaves).select("tree", "place", "total", "node", F.struct("id", "altered").alias("item")))

    subroots = number_rows(sources[-1].select("tree", F.col("top").alias("node")), [F.col("tree")], "number")
    count = subroots.count()
    table = _climb(subroots.select(F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), F.lit(count).alias("total"), "node",
                                   F.col("tree").alias("item")))
    step = "array<struct<before: string, after: string>>"
    top = table[-1].select("tree", "block", F.array().cast(step).alias("path"), F.col("top").alias("roots"))
    above = _descend(table, top).select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("block"), "path",
                                        F.struct(F.col("node").alias("subroot"), F.col("roots").alias("root")).alias("roots"))
    rows = _descend(sources, above)
    proof = F.sha2(F.array_join(F.transform("path", lambda p: F.concat(p["before"], p["after"])), ""), 256)
    folded = F.aggregate("path", F.col("item.altered"), lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))
    return rows.select(F.col("item.id").alias(id_col), F.col("node").alias("leaf"), "roots.subroot", "roots.root",
                       proof.alias("proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of `documents`, checked against a copy that lost its line breaks where the id's checksum is even."""
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest(spark.read.parquet(f"{source_dir}/documents.parquet"), ["doc_id", "source", "lang", "n_chars", "text"],
                    found={"text": damaged})
