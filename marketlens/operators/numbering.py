"""Gap-free, order-defined row numbers without a single-partition sort.

A global ``row_number()`` window pulls every row into one task. Instead the
rows are range-partitioned and sorted on the key, given their position, and
materialised once with ``checkpoint()`` (range bounds are sampled and could
move if recomputed). Each partition's size is counted (one small row per
partition), and a row's number is its position plus the sizes of all earlier
partitions. The rows leave in the order of their numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order_by: list[Column], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Append ``name`` = 1..n following ``order_by`` (ties in any order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the partition above bit 33 and the position in it below.
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_at", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_part", F.shiftright("_at", 33)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # At most ``n`` rows: the running total is computed on a tiny frame.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_at") - F.shiftleft("_part", 33)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + position + 1).cast("bigint"))
            .drop("_at", "_part", "_offset"))
