"""Near duplicates: a multi-index Hamming join over MinHash signatures, confirmed on the full sets.

Every document becomes the set of its word shingles and a signature of `chunks * width` MinHash values.
Two signatures that differ in at most `chunks * (errors + 1) - 1` values have, by the pigeonhole
principle, a chunk with at most `errors` differing values. Leaving out every choice of `errors` values
of every chunk gives the keys under which such a pair must meet. With the production setting (6 chunks
of 4 values, 1 error) all pairs up to 11 differing values of 24 are found; documents that share 85 % of
their shingles differ in 3.6 values on average and in 12 or more once in 20,000 pairs, and even those
mostly meet. Pairs that meet are then compared on their full shingle sets.

A key shared by many documents forms blocks, so that no task holds a whole hot group. Documents first meet
within their block, to which the group's smallest id is added; that links most of a large group of near
copies at a cost that grows with its size. What is still apart then meets in pairs of blocks. Documents known
to belong together need no further comparison, as a link between them would change no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrow_groups import group_starts, pairs_within, whole_groups
from marketlens.llm.components import connected_components
from marketlens.llm.words import WordHasher, mix, ngram_hashes, text_batches
from marketlens.session import ensure_checkpoint_dir

CHUNKS, WIDTH, ERRORS = 6, 4, 1
BLOCK_ROWS = 256


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Distinct shingle hashes in ascending order; a shorter text is one shingle, no words give none."""
    if len(words) < length:
        return ngram_hashes(words, len(words)) if len(words) else words
    return np.unique(ngram_hashes(words, length))


def _seeds(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _signatures(sets: list[np.ndarray], seeds: np.ndarray) -> np.ndarray:
    """One row of MinHash values (32 bits each) per non-empty set."""
    joined, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat(joined * seed >> np.uint64(16), starts) for seed in seeds], axis=1).astype(np.uint32)


def _sketch(batches: Iterator[pa.RecordBatch], length: int, values: int) -> Iterator[pa.RecordBatch]:
    hasher, seeds = WordHasher(), _seeds(values)
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        for part in text_batches(texts):
            words, at = hasher(texts[part])
            sets = [shingle_set(words[a:b], length) for a, b in zip(at, at[1:])]
            full = np.array([len(s) > 0 for s in sets])
            signature = np.zeros((len(sets), values), dtype=np.uint32)
            if full.any():
                signature[full] = _signatures([s for s in sets if len(s)], seeds)
            yield pa.RecordBatch.from_arrays([
                ids[part.start:part.stop], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([s.tobytes() for s in signature], pa.binary())],
                ["id", "n_shingles", "set_a", "set_b", "signature"])


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, length: int, values: int) -> DataFrame:
    """Per document: number of distinct shingles, two checksums of the set, and the signature."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).mapInArrow(
        lambda batches: _sketch(batches, length, values),
        f"id {kind}, n_shingles long, set_a long, set_b long, signature binary")


def _choices(width: int, errors: int) -> list[tuple[int, ...]]:
    return list(combinations(range(width), width - errors))


def _index_keys(batches: Iterator[pa.RecordBatch], chunks: int, width: int, errors: int) -> Iterator[pa.RecordBatch]:
    """One row per document and key; `slot` numbers the chunk and the values left in it."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        signature = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32).reshape(rows, -1)
        slots = [(c, kept) for c in range(chunks) for kept in _choices(width, errors)]
        for slot, (chunk, kept) in enumerate(slots):
            key = np.full(rows, slot + 1, dtype=np.uint64)
            for value in kept:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, chunk * width + value])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(rows, slot, dtype=np.int32)), pa.array(key.view(np.int64))],
                ["id", "slot", "key"])


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks).cast("int")


def meet_in_blocks(members: DataFrame) -> DataFrame:
    """Deal each group out in blocks of about `BLOCK_ROWS` rows; its smallest id takes part in all of them."""
    blocks = F.ceil(F.col("group_rows") / BLOCK_ROWS).cast("int")
    own = F.when(F.col("id") == F.col("first_id"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(_block(blocks)))
    return members.withColumn("own", F.explode(own)).select(
        "id", "slot", "key", "own", F.col("own").alias("left_block"), F.col("own").alias("right_block"))


def meet_across_parts(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Deal groups whose rows are in several components (`parts`) out as pairs of blocks.

    The rows outside a group's largest component meet each other and all rows of that component, whose rows
    do not meet among themselves. The column `own` tells a row's block.
    """
    group = ["slot", "key"]
    rows = members.select("id", *group).join(parts, F.col("id") == F.col("node"), "left").select(
        "id", *group, F.coalesce("component", "id").alias("part"))
    sizes = rows.groupBy(*group, "part").agg(F.count(F.lit(1)).alias("size")).groupBy(*group).agg(
        F.max(F.struct("size", "part")).alias("main"), F.sum("size").alias("group_rows")).filter("group_rows > main.size")
    rest, main = (F.ceil(n / BLOCK_ROWS).cast("int") for n in (F.col("group_rows") - F.col("main.size"), F.col("main.size")))
    apart = F.col("part") != F.col("main.part")
    return (rows.join(sizes, group)
            .withColumn("own", F.when(apart, _block(rest)).otherwise(rest + _block(main)))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(apart, rest + main).otherwise(rest) - 1)))
            .select("id", *group, "own", F.least("own", "other").alias("left_block"), F.greatest("own", "other").alias("right_block")))


def _close_members(batches: Iterator[pa.RecordBatch], chunks: int, width: int, errors: int) -> Iterator[pa.RecordBatch]:
    """Members with a partner in their group within the signature-distance threshold.

    A pair may meet under several keys; only the first one counts. In a pair of blocks, only rows of
    different blocks are compared.
    """
    limit, choices = chunks * (errors + 1) - 1, _choices(width, errors)
    keys = ["slot", "key", "left_block", "right_block"]
    for table in whole_groups(batches, keys, 4 * BLOCK_ROWS):  # so that few pairs are listed at once
        starts = group_starts(table, keys)
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint32).reshape(table.num_rows, -1)
        slots, own = table["slot"].to_numpy(), table["own"].to_numpy()
        alone = table["left_block"].to_numpy() == table["right_block"].to_numpy()
        first, second = pairs_within(starts, table.num_rows)
        close = np.zeros(table.num_rows, dtype=bool)
        for at in range(0, len(first), 200_000):
            a, b = first[at:at + 200_000], second[at:at + 200_000]
            new = alone[a] | (own[a] != own[b])
            a, b = a[new], b[new]
            same = (signature[a] == signature[b]).reshape(len(a), chunks, width)
            first_slot = np.full(len(a), -1)
            for slot, (chunk, kept) in enumerate((c, k) for c in range(chunks) for k in choices):
                shared = same[:, chunk, list(kept)].all(axis=1)
                first_slot[(first_slot < 0) & shared] = slot
            good = ((~same).sum(axis=(1, 2)) <= limit) & (first_slot == slots[a])
            close[a[good]] = close[b[good]] = True
        if close.any():
            yield from table.filter(pa.array(close)).select(["id", *keys]).to_batches()


def _confirmed(batches: Iterator[pa.RecordBatch], length: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the full sets within each group; link every member to the smallest one it is joined with."""
    hasher, keys = WordHasher(), ["slot", "key", "left_block", "right_block"]
    for table in whole_groups(batches, keys, 2_000):
        starts = np.append(group_starts(table, keys), table.num_rows)
        for begin, end in zip(starts, starts[1:]):
            if end - begin < 2:
                continue
            ids, texts = table["id"][begin:end].to_pylist(), table["body"][begin:end].to_pylist()
            sets = []
            for part in text_batches(texts):
                words, at = hasher(texts[part])
                sets += [shingle_set(words[a:b], length) for a, b in zip(at, at[1:])]
            # An id that comes with several texts may bring one without words.
            ids, sets = [i for i, s in zip(ids, sets) if len(s)], [s for s in sets if len(s)]
            root = join_similar(sets, percent)
            least: dict[int, object] = {}
            for r, i in zip(root, ids):
                least[r] = min(i, least.get(r, i))
            links = [(i, least[r]) for r, i in zip(root, ids) if i != least[r]]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in links], table["id"].type),
                                                  pa.array([x[1] for x in links], table["id"].type)], ["a", "b"])


def join_similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label per set; sets linked directly or through others share one. Sets hold no element twice."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
    label = np.arange(len(sets))
    for i in range(len(sets) - 1):
        mark = np.zeros(len(elements), dtype=np.int64)
        mark[codes[starts[i]:starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(mark[codes[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        union = sizes[i] + sizes[i + 1:] - common
        near = label[i + 1:][100 * common >= percent * union]
        if len(near):
            label[np.isin(label, near)] = label[i]
    return label


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                    percent: int = 80, chunks: int = CHUNKS, width: int = WIDTH, errors: int = ERRORS) -> DataFrame:
    """Group documents whose shingle sets share at least `percent` % of their union.

    Returns one row per distinct id: the id, `n_shingles` (distinct shingles of `length` words),
    `component_id` (the smallest id reachable through links) and `kept` (it is that smallest id).

    A null text counts as empty; a text without words has no shingles and is linked with nothing; one with
    fewer words than `length` is a single shingle. Rows with a null id are linked with nothing and have a
    null `component_id`; they are kept. Rows that repeat an id with the same text give one row; where one
    id has several texts, the text with the most shingles stands for it. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    group = ["slot", "key", "left_block", "right_block"]
    sketches = sketch_documents(docs, id_col, text_col, length, chunks * width).checkpoint()
    full = sketches.filter("n_shingles > 0 and id is not null")
    sets = ["n_shingles", "set_a", "set_b"]
    firsts = full.groupBy(*sets).agg(F.min(F.struct("id", "signature")).alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = firsts.select(*sets, "copies", "first.*").checkpoint()
    equal = full.join(firsts.filter("copies > 1").withColumnRenamed("id", "first"), sets).select(
        F.col("id").alias("a"), F.col("first").alias("b")).filter("a != b")

    keys = firsts.select("id", "signature").mapInArrow(
        lambda batches: _index_keys(batches, chunks, width, errors), f"id {kind}, slot int, key long")
    shared = keys.groupBy("slot", "key").agg(F.count(F.lit(1)).alias("group_rows"), F.min("id").alias("first_id")).filter("group_rows > 1")
    # Few documents share a key. They are saved, as large groups are dealt out twice.
    members = keys.join(shared, ["slot", "key"]).checkpoint()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(
        members.select("id").distinct(), "id", "left_semi").checkpoint()

    def links(met: DataFrame) -> DataFrame:
        """Confirmed links between documents that meet."""
        close = (met.join(firsts.select("id", "signature"), "id").repartition(*group).sortWithinPartitions(*group)
                 .select("id", *group, "own", "signature").mapInArrow(
            lambda batches: _close_members(batches, chunks, width, errors),
            f"id {kind}, slot int, key long, left_block int, right_block int").checkpoint())
        return (close.join(texts, "id").repartition(*group).sortWithinPartitions(*group).select("id", *group, "body")
                .mapInArrow(lambda batches: _confirmed(batches, length, percent), f"a {kind}, b {kind}"))

    found = links(meet_in_blocks(members))
    large = members.filter(F.col("group_rows") > BLOCK_ROWS)
    if not large.isEmpty():
        parts = connected_components(found).checkpoint()
        found = parts.union(links(meet_across_parts(large, parts)))
    parts = connected_components(equal.union(found))

    one = sketches.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    component = F.coalesce("component", "id")
    return one.join(parts, one.id == parts.node, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of `documents` that share at least 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), length=3, percent=85)
