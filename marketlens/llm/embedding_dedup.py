"""Near duplicates among embeddings: all pairs above a cosine, found with cover trees.

Equal vectors are merged first. The rest are dealt to cells around a bounded set of pivots; two cells meet
only if their pivots are near enough for their members to be. Each meeting is one task: a cover tree per
side and a traversal of both. Cells with more than `BLOCK_ROWS` vectors are dealt out in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from marketlens.llm.arrow_groups import group_starts, whole_groups
from marketlens.llm.components import connected_components
from marketlens.llm.cover_tree import CoverTree, close_pairs, distance
from marketlens.session import ensure_checkpoint_dir

BLOCK_ROWS = 4096
#: Pivots are a sample of the vectors: one per BLOCK_ROWS, at most this many.
MOST_PIVOTS = 1024
_TASK = ["left", "right", "left_block", "right_block"]


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = np.asarray(pc.list_flatten(column), dtype=float).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cosine = _unit(batch.column("vector")) @ pivots.T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cosine.argmax(axis=1).astype(np.int32)), pa.array(distance(cosine.max(axis=1)))],
                [*batch.schema.names, "cell", "apart"])


def _meet(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Per vector of a task: how many others it is linked with there, and the smallest id it is joined with."""
    radius = 2 * float(np.sqrt(2 - 2 * threshold))
    for table in whole_groups(batches, _TASK, BLOCK_ROWS):
        starts = np.append(group_starts(table, _TASK), table.num_rows)
        for begin, end in zip(starts, starts[1:]):
            rows = table.slice(begin, end - begin)
            side = rows["side"].to_numpy()
            one_block = rows["left"][0] == rows["right"][0] and rows["left_block"][0] == rows["right_block"][0]
            if rows.num_rows < 2 or not one_block and side.min() == side.max():
                continue
            points, ids, copies = _unit(rows["vector"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
            a = CoverTree(points[side == 0], radius)
            b = a if one_block else CoverTree(points[side == 1], radius)
            in_a = np.flatnonzero(side == 0)[a.order]
            in_b = in_a if one_block else np.flatnonzero(side == 1)[b.order]
            links, root = _count(close_pairs(a, b, threshold), in_a, in_b, copies, ids)
            some = links > 0
            if some.any():
                yield pa.RecordBatch.from_arrays([rows["id"].combine_chunks().filter(pa.array(some)), pa.array(links[some]),
                                                  pa.array(root[some], rows["id"].type)], ["id", "links", "root"])


def _count(groups, in_a: np.ndarray, in_b: np.ndarray, copies: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    same = in_a is in_b
    sums_a, sums_b = (np.concatenate(([0], np.cumsum(copies[i]))) for i in (in_a, in_b))
    more_a, more_b = np.zeros(len(in_a) + 1, dtype=np.int64), np.zeros(len(in_b) + 1, dtype=np.int64)
    links, joined = np.zeros(len(ids), dtype=np.int64), []
    for a0, a1, b0, b1 in groups:
        itself = (a0 == b0) & same
        np.add.at(more_a, a0, sums_b[b1] - sums_b[b0])
        np.add.at(more_a, a1, sums_b[b0] - sums_b[b1])
        other = ~itself
        np.add.at(more_b, b0[other], (sums_a[a1] - sums_a[a0])[other])
        np.add.at(more_b, b1[other], (sums_a[a0] - sums_a[a1])[other])
        for p0, p1 in zip(a0[itself], a1[itself]):
            links[in_a[p0:p1]] -= copies[in_a[p0:p1]]
        for members, first, last, partner in ((in_a, a0, a1, in_b[b0]), (in_b, b0, b1, in_a[a0])):
            size = last - first
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
            joined.append(np.stack([members[at], np.repeat(partner, size)]))
    links[in_a] += np.cumsum(more_a)[:-1]
    links[in_b] += np.cumsum(more_b)[:-1]
    root = ids.copy()
    if joined:
        x, y = np.unique(np.concatenate(joined, axis=1), axis=1)
        while True:
            before = root.copy()
            least = np.minimum(root[x], root[y])
            np.minimum.at(root, x, least)
            np.minimum.at(root, y, least)
            if (before == root).all():
                break
    return links, root


def embedding_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least `threshold`, computed in double precision.

    Returns one row per row of `vectors`: the id (an integer), `n_links` (other rows it is linked with
    directly), `component_id` (the smallest id reachable through links) and `kept` (it is that id).

    A vector that is null, all zero, or holds a null or a value that is not finite links with nothing, and
    so does one whose length differs from the commonest length. Rows with a null id link with nothing.
    Rows that repeat an id count one by one. Other columns are not read. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kind = vectors.schema[id_col].dataType.simpleString()
    value = F.col("vector")
    good = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).withColumn("good", F.coalesce(good, F.lit(False)))
    lengths = rows.filter("good").groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    used = rows.filter(F.col("good") & F.col("id").isNotNull() & (F.size("vector") == lengths["length"]))
    merged = used.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()

    wanted = min(MOST_PIVOTS, max(1, merged.count() // BLOCK_ROWS))
    sample = merged.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(wanted).toArrow()
    pivots = _unit(sample["vector"]) if sample.num_rows else np.ones((1, lengths["length"]))
    schema = StructType([*merged.schema.fields, StructField("cell", IntegerType()), StructField("apart", DoubleType())])
    placed = merged.mapInArrow(lambda batches: _cells(batches, pivots), schema).checkpoint()
    tasks = _deal(placed, _meetings(placed, pivots, threshold))
    found = (tasks.repartition(*_TASK).sortWithinPartitions(*_TASK)
             .mapInArrow(lambda batches: _meet(batches, threshold), f"id {kind}, links long, root {kind}").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("others"))

    groups = used.join(merged.withColumnRenamed("id", "first"), "vector").select("id", "first", "copies")
    parts = connected_components(found.select("id", "root").union(groups.select("id", "first")))
    members = groups.distinct().join(links.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("id").alias("node_id"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    members = members.groupBy("node_id").agg(F.max("n_links").alias("n_links")).join(parts, F.col("node_id") == F.col("node"), "left")
    linked = F.col("good") & (F.size("vector") == lengths["length"])
    return (rows.select("id", linked.alias("linked"))
            .join(members, F.col("id") == F.col("node_id"), "left")
            .select(F.col("id").alias(id_col), F.when(F.col("linked"), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
                    F.when(F.col("linked"), F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _meetings(placed: DataFrame, pivots: np.ndarray, threshold: float) -> DataFrame:
    """Which cells have to meet: one row per cell and partner, at most MOST_PIVOTS squared."""
    cells = placed.groupBy("cell").agg(F.max("apart").alias("reach"), F.count(F.lit(1)).alias("held")).orderBy("cell").toPandas()
    own, reach = cells["cell"].to_numpy(), cells["reach"].to_numpy()
    blocks = -(-cells["held"].to_numpy() // BLOCK_ROWS)
    apart = distance(pivots[own] @ pivots[own].T)
    one, two = np.nonzero(apart <= reach[:, None] + reach[None, :] + np.sqrt(2 - 2 * threshold) + 1e-6)
    rows = zip(own[one].tolist(), own[two].tolist(), blocks[one].tolist(), blocks[two].tolist())
    return placed.sparkSession.createDataFrame(list(rows), "cell int, partner int, blocks long, partner_blocks long")


def _deal(placed: DataFrame, meetings: DataFrame) -> DataFrame:
    """A row for each task a vector takes part in; `side` 0 is the left cell or block of the task."""
    own, other = F.struct("cell", "own_block"), F.struct(F.col("partner").alias("cell"), F.col("other_block").alias("own_block"))
    dealt = (placed.join(meetings, "cell").withColumn("own_block", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("partner_blocks") - 1)))
             .withColumn("low", F.least(own, other)).withColumn("high", F.greatest(own, other)))
    return dealt.select("id", "vector", "copies", F.when(own <= other, 0).otherwise(1).alias("side"),
                        F.col("low.cell").alias("left"), F.col("high.cell").alias("right"),
                        F.col("low.own_block").alias("left_block"), F.col("high.own_block").alias("right_block"))


def vector_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which rows of `embeddings` have a cosine of 0.95 or more, whatever their labels."""
    return embedding_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
