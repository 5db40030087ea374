"""Language-model scores of documents by stupid backoff.

A word scores c(context, word) / c(context) with the longest context, up to `order - 1` words, for which
the whole n-gram occurs `LEAST_USES` times in the corpus. Every word that the context is shortened by
multiplies the score by `BACKOFF`; without context a word scores c(word) / N. All counts cover all documents.

Documents are gathered into sections. Each section sends every different n-gram once, with its own count,
to the count table that the n-gram's hash leads to. The tables add up the counts and answer each section,
which scores its documents from the answers. So a very common n-gram costs a table one row per section.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import counting_filter as cf
from marketlens.llm.words import WordHasher, ngram_hashes, text_batches
from marketlens.session import new_run_id, output_root

#: Words of an n-gram. Three words need about twice the exchange and working time of two.
ORDER = 2
BACKOFF = 0.4
LEAST_USES = 2
#: Words of a section, and n-grams that a count table receives on average at most.
SECTION_WORDS = 1 << 20
TABLE_ROWS = 1 << 21
_PART_CHARS = 1 << 20


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text at spaces, so that hashing needs little memory."""
    start = 0
    while len(text) - start > _PART_CHARS:
        end = text.find(" ", start + _PART_CHARS)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers, compressed with all their lowest bytes first, then all the next ones: high bytes are mostly 0."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def _numbers(planes: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    data = pa.decompress(planes, decompressed_size=count * width, codec="zstd")
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _sections(batches: Iterable[pa.RecordBatch], section_words: int) -> Iterator[pa.RecordBatch]:
    """Word hashes of whole documents: the different ones, and for each word its place among them."""
    hasher, number = WordHasher(), TaskContext.get().partitionId() << 32
    docs: list[int] = []
    sizes: list[int] = []
    words: list[np.ndarray] = []

    def section() -> pa.RecordBatch:
        different, place, times = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
        # Common words come first: small numbers compress well.
        order, rank = np.argsort(-times), np.empty(len(times), dtype=np.int32)
        rank[order] = np.arange(len(times))
        row = [number, np.array(docs).tobytes(), np.array(sizes).tobytes(), different[order].tobytes(), _planes(rank[place]), len(place)]
        return pa.RecordBatch.from_arrays([pa.array([value]) for value in row], ["section", "docs", "sizes", "hashes", "places", "words"])

    for batch in batches:
        texts = [(doc, piece) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)) for piece in _pieces(text.as_py() or "")]
        for part in text_batches([piece for _, piece in texts], _PART_CHARS):
            hashes, at = hasher([piece for _, piece in texts[part]])
            for (doc, _), begin, end in zip(texts[part], at, at[1:]):
                if not docs or docs[-1] != doc:
                    if sum(sizes) >= section_words:
                        yield section()
                        number, docs, sizes, words = number + 1, [], [], []
                    docs.append(doc)
                    sizes.append(0)
                sizes[-1] += int(end - begin)
                words.append(hashes[begin:end])
    if docs:
        yield section()


def _ngrams(row: dict, order: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Sizes of a section's documents, and for each length the hashes of its n-grams and where they end."""
    sizes = np.frombuffer(row["sizes"], np.int64)
    words = np.frombuffer(row["hashes"], np.uint64)[_numbers(row["places"], int(sizes.sum()), np.int32)]
    depth = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = [(words, np.arange(len(words)))]
    for length in range(2, order + 1):
        ends = np.flatnonzero(depth >= length - 1)
        found.append((ngram_hashes(words, length)[ends - length + 1], ends))
    return sizes, found


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _questions(batches: Iterable[pa.RecordBatch], order: int, table_bits: int) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        counts = cf.count([np.concatenate([hashes for hashes, _ in _ngrams(row, order)[1]])])
        parts = cf.split(counts, table_bits)
        if parts:
            yield pa.RecordBatch.from_arrays([
                pa.array([table for table, _ in parts], pa.int32()), pa.array([row["section"]] * len(parts)),
                pa.array([len(part.times) for _, part in parts], pa.int32()),
                pa.array([cf.encode(part, table_bits) for _, part in parts])], ["shard", "section", "size", "filter"])


def _answers(table: pa.Table, table_bits: int) -> pa.Table:
    """Add up one count table and tell each section the totals of its n-grams, in their order."""
    def read(i: int) -> cf.Counts:
        size, data, shard = (table[name][i].as_py() for name in ("size", "filter", "shard"))
        return cf.decode(data, size, shard, table_bits, 1)

    total, held = read(0), []
    for i in range(1, table.num_rows):
        held.append(read(i))
        if i == table.num_rows - 1 or sum(len(f.times) for f in held) > len(total.times):
            total, held = cf.merge([total, *held]), []
    found = (_planes(total.times[np.searchsorted(total.keys[0], read(i).keys[0])]) for i in range(table.num_rows))
    return pa.table([table["section"], table["shard"], table["size"], pa.array(found, pa.binary())], ["section", "shard", "size", "totals"])


def _scores(batches: Iterable[pa.RecordBatch], order: int, total: int) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        sizes, ngrams = _ngrams(row, order)
        keys = np.unique(np.concatenate([hashes for hashes, _ in ngrams]))
        uses = np.concatenate([_numbers(a["totals"], a["size"], np.int64) for a in row["answers"]] or [keys])
        score = np.zeros(len(ngrams[0][0]))
        before = None
        for length, (hashes, ends) in enumerate(ngrams, 1):
            times = np.zeros(len(score))
            times[ends] = uses[np.searchsorted(keys, hashes)]
            if length == 1:
                score = np.log(times / total)
            else:
                # The context is the shorter n-gram that ends at the word before.
                good = times >= LEAST_USES
                context = np.where(good, np.roll(before, 1), 1)
                shorter = score.copy()
                shorter[ends] += np.log(BACKOFF)
                score = np.where(good, np.log(np.maximum(times, 1) / context), shorter)
            before = times
        owner = np.repeat(np.arange(len(sizes)), sizes)
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["docs"], np.int64)), pa.array(np.bincount(owner, score, len(sizes))),
                                          pa.array(sizes)], ["doc", "score", "words"])


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER,
                    section_words: int = SECTION_WORDS) -> DataFrame:
    """Score whole texts against the counts of the whole table.

    Returns one row per row of `docs`: the id (an integer), `n_words`, `log_score` (sum of the natural
    logarithms of the word scores) and `mean_log_score`.

    A text that is null or has no words has 0 words, a sum of 0 and a null mean. Rows that repeat an id have
    the words and scores of all of them together. Rows with a null id are neither counted nor scored and
    have null scores. Long texts are hashed piece by piece and scored whole. Other columns are not read. An
    empty table gives an empty result.
    """
    root = f"{output_root(docs.sparkSession, 'lm_scores')}/{new_run_id()}"
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("body")).filter("doc is not null")
    texts.mapInArrow(lambda batches: _sections(batches, section_words),
                     "section long, docs binary, sizes binary, hashes binary, places binary, words long").write.option(
        "compression", "zstd").parquet(f"{root}/sections")
    sections = docs.sparkSession.read.parquet(f"{root}/sections")
    total = sections.agg(F.sum("words")).first()[0] or 1
    table_bits = max((total * order // TABLE_ROWS).bit_length(), 1)
    answers = (sections.mapInArrow(lambda batches: _questions(batches, order, table_bits), "shard int, section long, size int, filter binary")
               .groupBy("shard").applyInArrow(lambda table: _answers(table, table_bits), "section long, shard int, size int, totals binary")
               .groupBy("section").agg(F.array_sort(F.collect_list(F.struct("shard", "size", "totals"))).alias("answers")))
    sums = sections.join(answers, "section").mapInArrow(
        lambda batches: _scores(batches, order, total), "doc long, score double, words long").groupBy("doc").agg(
        F.sum("score").alias("score"), F.sum("words").alias("words"))
    ids = docs.select(F.col(id_col).alias("id"))
    known = F.col("id").isNotNull()
    return ids.join(sums, F.col("id") == F.col("doc"), "left").select(
        F.col("id").alias(id_col), F.when(known, F.coalesce("words", F.lit(0))).alias("n_words"),
        F.when(known, F.coalesce("score", F.lit(0.0))).alias("log_score"), F.try_divide("score", "words").alias("mean_log_score"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of every row of `documents` under the counts of all of them."""
    return score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
