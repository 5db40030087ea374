"""The late-delivery model ranks held-out later orders better than chance."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlens.jobs import batch


def test_auc_on_later_orders(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    scored = batch.late_delivery_risk_model(spark, source)
    rows = scored.count()
    expected = batch.fact_orders(spark, source).filter(
        F.col("is_delivered")
        & (F.col("order_purchase_timestamp") >= F.lit("2018-04-01 00:00:00").cast("timestamp_ntz"))
    ).select("order_id").distinct().count()
    assert rows == expected
    bounds = scored.agg(F.min("late_probability"), F.max("late_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored.withColumn("label", F.col("is_late_delivery").cast("double")))
    assert auc >= 0.65
