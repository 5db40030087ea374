"""Exact duplicates found by naming text blocks with integers.

A text is cut into blocks of equal length. Equal blocks are sorted next to each other and get one
integer name. Neighbouring names are then paired and the pairs named in the same way, level by level,
until every text has a single name. Names stand for contents one to one, so two texts have the same
name only if they are equal; no checksum decides. A block or pair that occurs once in the whole table
proves that its document has no copy, so that document needs no further level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

BLOCK_CHARS = 4096
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. `lower` does just that, and faster, where every character is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def _name(parts: DataFrame, content: list[str]) -> DataFrame:
    """Replace the content columns by an integer `name`; rows whose content occurs only once go.

    The names number the sorted contents of each partition. They are saved before use, so that a lost
    executor cannot change them and a content with very many uses can be split in the join.
    """
    names = (parts.groupBy(*content).agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1")
             .sortWithinPartitions(*content).select(*content, F.monotonically_increasing_id().alias("name")).checkpoint())
    return parts.join(names, content).drop(*content)


def _complete(named: DataFrame) -> DataFrame:
    """One row per document all of whose parts have a name, with the names in order."""
    return (named.groupBy("id", "mark", "size")
            .agg(F.array_sort(F.collect_set(F.struct("place", "name"))).alias("names"))
            .filter(F.size("names") == F.col("size")))


def text_identities(docs: DataFrame, id_col: str, text_col: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`id`, `mark` (checksum of the text, to tell rows with one id apart) and `identity` of every text
    that occurs more than once."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.greatest(F.ceil(F.char_length(text) / block_chars), F.lit(1)).cast("int")
    blocks = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("mark"), text.alias("body"),
                          size.alias("size"))
              .select("id", "mark", "size", "body", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("place"))
              .select("id", "mark", "size", "place", ascii_lower(
                  F.substring("body", F.col("place") * block_chars + 1, F.lit(block_chars))).alias("block")))
    level = _complete(_name(blocks, ["block"])).checkpoint()
    while level.filter("size > 1").limit(1).count():
        half = F.ceil(F.col("size") / 2).cast("int")
        pairs = (level.select("id", "mark", half.alias("half"), "names",
                              F.explode(F.sequence(F.lit(0), half - 1)).alias("place"))
                 .select("id", "mark", F.col("half").alias("size"), "place",
                         F.get("names", F.col("place") * 2)["name"].alias("left_name"),
                         F.coalesce(F.get("names", F.col("place") * 2 + 1)["name"], F.lit(-1)).alias("right_name")))
        level = _complete(_name(pairs, ["left_name", "right_name"])).checkpoint()
    return level.select("id", "mark", F.col("names")[0]["name"].alias("identity"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group equal texts and choose the row with the largest id of each group.

    Texts are equal when identical after lower-casing A-Z. Returns one row per row of `docs`: the id,
    `keep_id` (id of the row that stays), `group_size` (rows with this text), `kept` and `text_sha256`
    (hex digest of the lower-cased text).

    A null text counts as empty, and all empty texts are equal. A null id is smaller than any other; a
    group of null ids alone has a null `keep_id` and is kept. Rows that repeat an id and its text are
    counted one by one and answered alike. Other columns of `docs`, whatever their names, are not read.
    An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    identities = text_identities(docs, id_col, text_col, block_chars)
    rows = docs.select(F.col(id_col).alias("row_id"), F.xxhash64(text).alias("row_mark"),
                       F.sha2(ascii_lower(text), 256).alias("text_sha256"))
    rows = (rows.join(identities, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_mark") == F.col("mark")), "left")
            .select("row_id", "text_sha256", "identity").checkpoint())
    groups = (rows.filter("identity is not null").groupBy("identity")
              .agg(F.max("row_id").alias("largest"), F.count(F.lit(1)).alias("members")))
    keep = F.when(F.col("members").isNull(), F.col("row_id")).otherwise(F.col("largest"))
    return rows.join(groups, "identity", "left").select(
        F.col("row_id").alias(id_col), keep.alias("keep_id"), F.coalesce("members", F.lit(1)).alias("group_size"),
        F.col("row_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which rows of `documents` are exact copies, and which row of each group of copies stays."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
