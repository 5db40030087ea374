"""Connected components of large graphs given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def _stars(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours, then its smaller ones, to the smallest node it knows."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("nearest")).select(
        "node", F.least("node", "nearest").alias("root"))
    large = both.filter("near > node").join(least, "node").select(
        F.col("near").alias("node"), F.col("root").alias("near")).distinct()
    lowest = large.groupBy("node").agg(F.min("near").alias("root"))
    small = large.join(lowest, "node").filter("near != root").select("near", "root").union(lowest)
    return small.toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node it can reach) for every node that has a link.

    `links` has two columns of node ids. The links are rewritten until each node points straight at its
    smallest reachable node; every round is one set of grouped minimums and is saved in the checkpoint
    folder, so lost executors cost one round at most. Null ids and links of a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b").filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = _stars(links).checkpoint()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low")).distinct()
