"""Training corpus pipeline: from raw documents to token ids.

Each stage takes `(spark, docs, source_dir)` and works on what the stage before it kept. All but the last
return the columns of the documents. Documents without an id cannot be named in a decision and stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality
from marketlens.session import ensure_checkpoint_dir, new_run_id, output_root

#: Share of the remaining tokens that the mix may spend. Below 1, languages and lengths with more than
#: their target weight give way to the others.
MIX_BUDGET = 0.9


#: Rows that Spark hands to Python at once. Long texts would fill the default of 64 MB on both sides of every task.
BATCH_BYTES = "4m"


def _hand_over_less(spark: SparkSession) -> None:
    """Keep the memory of Python stages small. The setting holds for the session, as stages are run later."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    ensure_checkpoint_dir(spark)
    _hand_over_less(spark)
    model = quality.train(quality.document_statistics(docs), spark.read.parquet(f"{source_dir}/labels.parquet"))
    score = max(docs.columns, key=len) + "_score"  # no column of this name can exist
    return quality.with_score(docs, model, score_col=score).filter(F.col(score) >= 0.5).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    _hand_over_less(spark)
    return _without(docs, near_dedup.near_duplicates(docs).filter("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the standard mix uses; none is repeated after deduplication."""
    return _without(docs, mixing.standard_mix(docs, MIX_BUDGET, max_epochs=1).filter("copies = 0"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    _hand_over_less(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    return byte_bpe.encode_and_decode(docs, vocabulary)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each writes a table that the next one reads."""
    root = f"{output_root(spark, 'corpus')}/{new_run_id()}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{root}/{place}")
        docs = spark.read.parquet(f"{root}/{place}")
    return docs
