"""Quality scores: accuracy on held-out labels, and odd rows that the test invents."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.llm.quality import document_quality, isotonic, score_quality


def test_accuracy_on_held_out_labels(spark, data_root):
    source = f"{data_root}/sf0.01"
    scored = document_quality(spark, source)
    labels = spark.read.parquet(f"{source}/labels.parquet").filter("quality is not null")
    rows = scored.filter("held_out").join(labels, "doc_id").select("score", "predicted", "quality").toPandas()
    assert len(rows) > 80
    assert (rows.predicted == rows.quality).mean() >= 0.9
    assert rows.score.between(0, 1).all()
    assert scored.count() == spark.read.parquet(f"{source}/documents.parquet").count()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "some text"), (3, "x" * 50_000), (4, "\n\n")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    got = score_quality(docs.withColumn("statistics", F.lit(1)), labels).collect()
    assert len(got) == 6 and all(r.score == 0.5 and r.predicted == 1 for r in got)
    assert score_quality(docs.limit(0), labels).count() == 0


def test_isotonic():
    got = isotonic(pd.Series([0.1, 0.5, 0.3, 0.9]), pd.Series([1, 1, 3, 1]))
    assert np.allclose(got, [0.1, 0.35, 0.35, 0.9])
