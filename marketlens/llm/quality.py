"""Text quality scores learned from labelled documents.

Every document becomes a short row of statistics (length, kinds of characters, repeated words and lines).
Random Fourier features approximate a Gaussian kernel over these rows; ridge weights come from normal
equations that are summed per partition and then over partitions, and an isotonic curve, fitted on rows
that the weights have not seen, turns the ridge output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.words import WordHasher, ngram_hashes, text_batches
from marketlens.session import ensure_checkpoint_dir

FEATURES = 256
RIDGE = 1e-3
BINS = 1000
SEED = 17
#: Byte kinds: 0 lower, 1 upper, 2 digit, 3 white space, 4 sentence signs, 5 other ASCII signs, 6 beyond ASCII.
_KINDS = np.full(256, 5)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 0, 1, 2, 6
_KINDS[[32, 9, 10, 11, 12, 13]], _KINDS[[ord(c) for c in ".,;:'\"()-?"]] = 3, 4


def text_statistics(texts: list[str | None], hasher: WordHasher) -> np.ndarray:
    """One row of statistics per text; all zero for a text without characters."""
    words, at = hasher(texts)
    rows = np.zeros((len(texts), 15))
    for i, text in enumerate(texts):
        if not text:
            continue
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        own, lines = words[at[i]:at[i + 1]], text.split("\n")
        trigrams = ngram_hashes(own, 3)
        rows[i, :7] = np.bincount(_KINDS[data], minlength=7) / len(data)
        rows[i, 7:] = (np.log1p(len(data)), np.log1p(len(own)), len(data) / (len(own) + 1) / 10,
                       len(np.unique(own)) / max(1, len(own)), len(np.unique(trigrams)) / max(1, len(trigrams)),
                       len(set(lines)) / len(lines), np.log1p(len(data) / len(lines)), 1)
    return rows


@dataclass
class QualityModel:
    """What is needed to score a row of statistics; its size does not depend on the data."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve_at: np.ndarray
    curve: np.ndarray

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        width = statistics.shape[1]
        directions = rng.normal(0, 1 / np.sqrt(width), (width, FEATURES))
        waves = np.cos((statistics - self.mean) / self.scale @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.hstack([waves, np.ones((len(statistics), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.fourier(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.curve_at, self.curve)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the statistics of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_batches(texts):
                rows = text_statistics(texts[part], hasher)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start:part.stop], pa.array(list(rows))],
                                                 [id_col, "statistics"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, statistics array<double>")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on rows of `statistics`, `label` (0 or 1) and `calibrates` (kept for the isotonic curve).

    Rows with a null label are left out. Without rows of both labels every score is 0.5.
    """
    rows = rows.filter("label in (0, 1)")
    sums = rows.select(F.posexplode("statistics").alias("place", "value")).groupBy("place").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("scale")).orderBy("place").toPandas()
    seen = {r.label for r in rows.select("label").distinct().collect()}
    width = len(sums)
    if len(seen) < 2:
        return QualityModel(np.zeros(width or 15), np.ones(width or 15), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    scale = sums["scale"].to_numpy()
    model = QualityModel(sums["mean"].to_numpy(), np.where(scale > 1e-9, scale, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def partition_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for frame in frames:
            if len(frame):
                waves = model.fourier(_matrix(frame["statistics"]))
                total += waves.T @ np.hstack([waves, frame[["label"]].to_numpy(dtype=float)])
        yield pd.DataFrame({"place": range(FEATURES + 1), "sums": list(total)})

    def total_sums(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"place": frame["place"][:1], "sums": [_matrix(frame["sums"]).sum(axis=0)]})

    equations = (rows.filter("not calibrates").select("statistics", "label")
                 .mapInPandas(partition_sums, "place int, sums array<double>")
                 .groupBy("place").applyInPandas(total_sums, "place int, sums array<double>").orderBy("place").toPandas())
    equations = _matrix(equations["sums"])
    count = equations[FEATURES, FEATURES]
    model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * count * np.eye(FEATURES + 1), equations[:, -1])

    def outputs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                at = np.clip(np.round(model.raw(_matrix(frame["statistics"])) * BINS), -BINS, 2 * BINS).astype(int)
                yield pd.DataFrame({"at": at, "label": frame["label"]})

    bins = (rows.filter("calibrates").select("statistics", "label").mapInPandas(outputs, "at int, label int")
            .groupBy("at").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy("at").toPandas())
    if len(bins):
        model.curve_at, model.curve = bins["at"].to_numpy() / BINS, isotonic(bins["good"] / bins["n"], bins["n"])
    else:
        model.curve_at = model.curve = np.array([0.0, 1.0])
    return model


def isotonic(values: pd.Series, weights: pd.Series) -> np.ndarray:
    """The non-decreasing sequence nearest to the values: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, size = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + value * weight) / (last[1] + weight), last[1] + weight, last[2] + size]
    return np.concatenate([np.full(int(size), value) for value, _, size in pools])


def with_score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the score of each row's whole text; all columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            for part in text_batches(texts):
                own = batch.slice(part.start, part.stop - part.start)
                score = model.score(text_statistics(texts[part], hasher))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(score)], [*own.schema.names, score_col])
    return docs.mapInArrow(run, StructType(docs.schema.fields + [StructField(score_col, DoubleType())]))


def held_out(id_col: str | Column) -> Column:
    """A third of all ids, by checksum, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents that are not held out; a fifth of them calibrate."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).filter(~held_out("doc_id"))
    return fit_quality(statistics.join(known, "doc_id").withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).checkpoint())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from a score of 0.5).

    A null or empty text is scored like any other, by statistics that are all zero. Rows with a null
    doc_id are scored but never learned from; repeated rows are scored one by one. Labels are read only
    to learn. Other columns are not read. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    statistics = document_statistics(docs).checkpoint()
    model = train(statistics, labels)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.score(_matrix(frame["statistics"]))})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return statistics.mapInPandas(run, f"doc_id {kind}, score double").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every row of `documents`, learned from `labels`."""
    return score_quality(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
