"""Text is trimmed of all Unicode white space, and of nothing else."""

from pyspark.sql import functions as F

from marketlens.functions.text import WHITESPACE, has_visible_text, strip_text


def test_trimming_needs_no_pattern(spark):
    edges = ["", *WHITESPACE, WHITESPACE]
    assert len(set(WHITESPACE)) == 25 and all(c.isspace() for c in WHITESPACE)
    rows = [(f"{a}são  paulo{b}", "são  paulo", True) for a in edges for b in edges]
    rows += [(WHITESPACE, "", False), ("", "", False), (None, None, False), ("​x\x1f", "​x\x1f", True)]
    texts = spark.createDataFrame(rows, "text string, trimmed string, visible boolean")
    got = texts.select("trimmed", "visible", strip_text(F.col("text")).alias("got"), has_visible_text(F.col("text")).alias("seen"))
    assert got.filter("not (got <=> trimmed) or seen <> visible").count() == 0
    assert "regexp" not in texts.select(strip_text(F.col("text")))._jdf.queryExecution().toString().lower()
