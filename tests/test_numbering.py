"""Row numbers follow the order without gaps, and rows leave in that order."""

from pyspark.sql import functions as F

from marketlens.operators.numbering import number_rows


def test_numbers_and_rows_in_order_over_several_partitions(spark):
    rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("key"))
    got = [(r.key, r.n) for r in number_rows(rows, [F.col("key")], "n", partitions=7).collect()]
    assert [n for _, n in got] == list(range(1, 5001))
    assert [k for k, _ in got] == sorted(k for k, _ in got)
    assert number_rows(rows.limit(0), [F.col("key")]).count() == 0
