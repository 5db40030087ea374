"""Late-delivery risk: a classifier trained on past delivered orders.

Features use only what is known when the order is placed: purchase time,
the promised delivery span, customer and seller states, order totals, line
counts, product measures and the seller-to-customer distance. Training and
scoring are Spark ML stages (distributed), split by purchase time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_AT = dt.datetime(2018, 4, 1)

NUMERIC_FEATURES = ("estimated_delivery_days", "purchase_month_of_year", "purchase_weekday",
                    "purchase_hour", "item_price_total", "freight_total", "order_item_count",
                    "unique_product_count", "unique_seller_count", "total_weight_g",
                    "max_volume_cm3", "mean_distance_km", "max_distance_km",
                    "seller_state_count")
# Columns of the order fact behind the features and the label.
ORDER_INPUTS = ("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                "is_delivered", "is_late_delivery", "estimated_delivery_days", "customer_state",
                "item_price_total", "freight_total", "order_item_count", "unique_product_count",
                "unique_seller_count")
CATEGORICAL_FEATURES = ("customer_state", "seller_state")


def order_features(fact_orders: DataFrame, fact_items: DataFrame, clean_products: DataFrame,
                   line_distance: DataFrame) -> DataFrame:
    """One row per order with purchase-time features and the label."""
    measures = clean_products.select(
        F.col("product_id").alias("_pid"), "product_weight_g",
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))
        .alias("_volume"))
    lines = fact_items.select("order_id", "product_id", "seller_state").join(
        measures, F.col("product_id") == F.col("_pid"), "left")
    per_line = lines.groupBy(F.col("order_id").alias("_oid")).agg(
        F.sum("product_weight_g").alias("total_weight_g"),
        F.max("_volume").alias("max_volume_cm3"),
        F.min("seller_state").alias("seller_state"),
        F.countDistinct("seller_state").alias("seller_state_count"))
    dist = line_distance.groupBy(F.col("order_id").alias("_did")).agg(
        F.avg("distance_km").alias("mean_distance_km"),
        F.max("distance_km").alias("max_distance_km"))
    ts = F.col("order_purchase_timestamp")
    base = fact_orders.filter(F.col("is_delivered") & ts.isNotNull()).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "is_late_delivery", "estimated_delivery_days", "customer_state",
        F.month(ts).alias("purchase_month_of_year"), F.dayofweek(ts).alias("purchase_weekday"),
        F.hour(ts).alias("purchase_hour"),
        F.col("item_price_total").cast("double").alias("item_price_total"),
        F.col("freight_total").cast("double").alias("freight_total"),
        "order_item_count", "unique_product_count", "unique_seller_count")
    joined = (base.join(per_line, base["order_id"] == per_line["_oid"], "left")
              .join(dist, base["order_id"] == dist["_did"], "left"))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES}
    filled.update({c: F.coalesce(F.col(c), F.lit("")) for c in CATEGORICAL_FEATURES})
    return joined.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                         "is_late_delivery", *[v.alias(k) for k, v in filled.items()])


def build_pipeline(seed: int = 11):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORICAL_FEATURES]
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *[f"{c}_ix" for c in CATEGORICAL_FEATURES]],
        outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4,
                        maxBins=64, stepSize=0.1, seed=seed)
    return Pipeline(stages=[*indexers, assembler, gbt])


def train_and_score(features: DataFrame, model_path: str, split_at: dt.datetime = SPLIT_AT
                    ) -> DataFrame:
    """Fit on orders before ``split_at``, save the model, score the rest."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    labelled = features.withColumn("label", F.col("is_late_delivery").cast("double"))
    cutoff = F.lit(split_at).cast("timestamp_ntz")
    train = labelled.filter((F.col("order_purchase_timestamp") < cutoff)
                            & F.col("order_delivered_customer_date").isNotNull())
    build_pipeline().fit(train).write().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(labelled.filter(F.col("order_purchase_timestamp") >= cutoff))
    return scored.select(
        "order_id", vector_to_array("probability")[1].alias("late_probability"),
        "is_late_delivery")
