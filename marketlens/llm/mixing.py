"""Mixing documents to target weights over a tree of sources.

The token budget flows from the root through the levels of the tree (domain, language, source). A node
that holds too few tokens gets all it has, up to `max_epochs` passes; what it lacks goes to its siblings
in proportion to their weights, and only what a whole family lacks goes to the relatives of its parent.
Each leaf then takes full passes over its documents and a prefix of one more pass in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

#: Target weights of the standard mix; a value that is not named has weight 1.
DOMAINS = {"short": 0.2, "medium": 0.5, "long": 0.3}
LANGUAGES = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}
ROWS_PER_SLICE = 10_000


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")


def length_domain(tokens: Column) -> Column:
    return F.when(tokens < 300, "short").when(tokens < 2000, "medium").otherwise("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(F.try_element_at(table, F.col(level)).cast("double"), F.lit(1.0))


def _share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Divide each parent's `budget` among its children by `weight`, none above its `capacity`.

    The children that run out first are those with the least capacity per weight; a child is full when
    the budget still reaches it after all before it are full.
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = family.orderBy(F.col("capacity") / F.col("weight"), *[c for c in nodes.columns if c.startswith("level_")])
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("capacity").over(upto) - F.col("capacity")
    left = F.sum("weight").over(family) - F.sum("weight").over(upto) + F.col("weight")
    full = before + F.col("capacity") / F.col("weight") * left <= F.col("budget") * (1 + 1e-12)
    nodes = nodes.withColumn("full", full)
    spare = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    return nodes.withColumn("share", F.when(F.col("full"), F.col("capacity").cast("double")).otherwise(
        F.greatest(spare, F.lit(0)) * F.col("weight") / F.when(open_weight > 0, open_weight))).drop("full", "budget")


def leaf_budgets(leaves: DataFrame, weights: Sequence[Mapping[str, float]], budget_share: float, max_epochs: int) -> DataFrame:
    """`budget` in tokens of every leaf; `leaves` has level_0, level_1, ... and `tokens`."""
    levels = [f"level_{i}" for i in range(len(weights))]
    parents = leaves.agg((F.sum("tokens") * budget_share).alias("budget"))
    for depth in range(len(levels)):
        path = levels[:depth + 1]
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * max_epochs).alias("capacity")).filter("capacity > 0")
        nodes = nodes.withColumn("weight", F.greatest(_weight(path[-1], weights[depth]), F.lit(1e-9)))
        joined = nodes.join(parents, path[:-1]) if depth else nodes.crossJoin(F.broadcast(parents))
        parents = _share_out(joined, path[:-1]).select(*path, F.col("share").alias("budget"))
    return parents


def mix_to_weights(docs: DataFrame, levels: Sequence[Column], weights: Sequence[Mapping[str, float]], tokens: Column,
                   id_col: str = "doc_id", budget_share: float = 1.0, max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """How often the mix uses each document.

    `levels` name the tree from the root down, `weights` give the target weights on each level, `tokens`
    is the length of a document. The budget is `budget_share` times all tokens. Returns one row per row of
    `docs`: the id, level_0, level_1, ..., `n_tokens` and `copies` (0: not used).

    A null in a level is the value "unknown". A document without tokens costs nothing and is used once.
    Equal ids and texts stand next to each other in the seeded order and are counted one by one. Other
    columns are not read. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [f"level_{i}" for i in range(len(levels))]
    rows = docs.select(F.col(id_col).alias("id"), *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(n)
                                                    for c, n in zip(levels, names)],
                       F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens")).checkpoint()
    leaves = rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("members"))
    plan = (leaves.join(leaf_budgets(leaves, weights, budget_share, max_epochs), names)
            .withColumn("budget", F.floor(F.col("budget") + 1e-6))
            .withColumn("passes", F.floor(F.col("budget") / F.col("tokens")))
            .withColumn("rest", F.col("budget") - F.col("passes") * F.col("tokens"))
            .withColumn("slices", F.ceil(F.col("members") / ROWS_PER_SLICE))
            .select(*names, "passes", "rest", "slices").checkpoint())

    # The order within the last pass: slices by checksum, and rows by checksum within a slice. Only the
    # slice in which a leaf's budget ends has to be sorted.
    rank = F.xxhash64(F.lit(seed), F.col("passes"), F.col("id"))
    dealt = rows.join(plan, names, "left").withColumn("rank", rank).withColumn(
        "slice", F.pmod(F.xxhash64("rank"), F.col("slices")))
    running = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = dealt.filter("slice is not null").groupBy(*names, "slice").agg(F.sum("n_tokens").alias("held")).withColumn(
        "before", F.sum("held").over(running) - F.col("held"))
    dealt = dealt.join(slices, [*names, "slice"], "left")
    inside = F.col("rest") - F.col("before")
    cut = (inside > 0) & (inside < F.col("held"))
    ordered = Window.partitionBy(*names).orderBy("rank", "n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    whole = dealt.filter(~F.coalesce(cut, F.lit(False))).withColumn("more", F.coalesce((inside >= F.col("held")), F.lit(False)))
    partly = dealt.filter(cut).withColumn("more", F.sum("n_tokens").over(ordered) <= inside)
    copies = F.when(F.col("n_tokens") == 0, 1).otherwise(F.coalesce("passes", F.lit(0)) + F.col("more").cast("int"))
    return whole.unionByName(partly).select(F.col("id").alias(id_col), *names, "n_tokens", copies.cast("int").alias("copies"))


def standard_mix(docs: DataFrame, budget_share: float = 1.0, max_epochs: int = 4) -> DataFrame:
    """The standard mix of documents by length, language and source; tokens are counted as words."""
    docs = docs.select("doc_id", "lang", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_to_weights(docs, [length_domain(F.col("words")), F.col("lang"), F.col("source")],
                           [DOMAINS, LANGUAGES, {}], F.col("words"), budget_share=budget_share, max_epochs=max_epochs)
    return mixed.toDF("doc_id", "domain", "lang", "source", "n_tokens", "copies")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the standard mix uses each row of `documents`."""
    return standard_mix(spark.read.parquet(f"{source_dir}/documents.parquet"))
