"""The stages one by one and together."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_drop_copies(spark, data_root):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept.checkpoint()
    assert docs.groupBy(F.lower("text")).count().filter("count > 1").count() == 0
    result = corpus_pipeline.run(spark, source)
    assert result.count() == docs.count()
    assert result.join(docs.withColumnRenamed("text", "before"), "doc_id").filter("text != before").count() == 0
