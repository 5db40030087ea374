"""Byte-level BPE encoding and decoding with an existing vocabulary.

A text is split into pieces by the vocabulary's pattern. The pieces that a partition meets for the first
time are encoded together through a pair occurrence index: every adjacent pair that has a merge rule maps
to the list of all its positions, the rules are applied in ascending rank, and each merge adds the pairs it
creates to their lists. The result per piece is remembered, so the work follows the number of different
pieces and not the length of the corpus.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.llm.words import text_batches

VOCABULARY = "byte_bpe_50k.json"
#: Contractions, then letters, digits or other signs with one space before them, then white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded and tokens that are decoded at once, whole texts aside.
ENCODED_BYTES = 2 << 20
DECODED_TOKENS = 1 << 19
REMEMBERED = 150_000
_END = -1
_GONE = -2


def _byte_signs() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself, or from 256 on where it has none."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_table(data: dict) -> list[bytes]:
    """The bytes that each token id stands for."""
    signs, ids = _byte_signs(), data["model"]["vocab"]
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    table = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        table[i] = bytes(signs[c] for c in token)
    for token, i in special.items():
        table[i] = token.encode()
    return table


class Vocabulary:
    """Ids, merge rules and special tokens of a vocabulary file in JSON."""

    def __init__(self, content: str) -> None:
        data = json.loads(content)
        signs = _byte_signs()
        ids = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.token_bytes = token_table(data)
        self.byte_ids = np.array([ids[c] for c, _ in sorted(signs.items(), key=lambda x: x[1])], dtype=np.int32)
        rules = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.rules = [(ids[a], ids[b], ids[a + b]) for a, b in rules]
        pairs = np.array([(a << 32) + b for a, b, _ in self.rules] or [-1], dtype=np.int64)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule for each pair of tokens; -1 where there is none."""
        pairs = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pairs) & (left >= 0) & (right >= 0), self._ranks[at], -1)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each piece (the bytes of 32-bit integers), all merged in one pass over the pair index."""
    text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    starts = np.cumsum([0] + [len(piece) + 1 for piece in pieces]) + 1
    tokens = np.full(starts[-1], _END, dtype=np.int32)
    inside = np.ones(len(tokens), dtype=bool)
    inside[starts - 1] = False
    tokens[inside] = vocabulary.byte_ids[text]
    after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def note(places: np.ndarray) -> None:
        """Add the pairs that begin at these places to the index."""
        ranks = vocabulary.rank(tokens[places], tokens[after[places]])
        places, ranks = places[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        firsts = ranks[np.concatenate(([0], cuts))].tolist() if len(ranks) else []
        for rank, begin, end in zip(firsts, [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
            if rank not in index:
                index[rank] = []
                heapq.heappush(active, rank)
            index[rank].append(places[begin:end])

    note(np.flatnonzero(inside))
    while active:
        rank = heapq.heappop(active)
        left, right, merged = vocabulary.rules[rank]
        places = np.sort(np.concatenate(index.pop(rank)))
        places = places[np.append(True, places[1:] != places[:-1])]
        places = places[(tokens[places] == left) & (tokens[after[places]] == right)]
        if left == right:
            places = _apart(places, after)
        if not len(places):
            continue
        gone = after[places]
        tokens[places], tokens[gone] = merged, _GONE
        after[places] = after[gone]
        before[after[places]] = places
        note(np.concatenate((before[places], places)))
    kept = tokens >= 0
    ends = (4 * np.concatenate(([0], np.cumsum(kept)))[starts]).tolist()
    joined = tokens[kept].tobytes()
    return [joined[begin:end] for begin, end in zip(ends, ends[1:])]


def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs of one token with itself, those that merge: from the left, none that overlaps the one before."""
    chosen, taken = [], -1
    for place, following in zip(places.tolist(), after[places].tolist()):
        if place != taken:
            chosen.append(place)
            taken = following
    return np.array(chosen, dtype=np.int64)


class Encoder:
    """Encodes texts; remembers the ids of about `REMEMBERED` pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.split = regex.compile(PIECES).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self.known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        special = self.vocabulary.special
        if not any(token in text for token in special):
            return self.split(text)
        return [piece for run in self.special.split(text) for piece in ([run] if run in special else self.split(run))]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as the bytes of 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update((token, np.int32(i).tobytes()) for token, i in self.vocabulary.special.items())
        parts = [self._pieces(text or "") for text in texts]
        new = list(set().union(*parts) - self.known.keys())
        self.known.update(zip(new, merge_pieces([piece.encode() for piece in new], self.vocabulary)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in parts]


@lru_cache(maxsize=2)
def _encoder(content: str) -> Encoder:
    return Encoder(Vocabulary(content))


@lru_cache(maxsize=2)
def _token_bytes(content: str) -> list[bytes]:
    return token_table(json.loads(content))


def _encode(batches: Iterator[pa.RecordBatch], ids_col: str, content: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(content.value)
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for part in text_batches(texts, ENCODED_BYTES):
            ids = encoder(texts[part])
            ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0)[part.start:part.stop], tokens], [batch.schema.names[0], ids_col])


def _decode(batches: Iterator[pa.RecordBatch], ids_col: str, text_col: str, content: Broadcast) -> Iterator[pa.RecordBatch]:
    token_bytes = _token_bytes(content.value)
    for batch in batches:
        tokens = batch.column(ids_col)
        at, values = tokens.offsets.to_numpy(), tokens.values.to_numpy()
        cuts = np.flatnonzero(np.diff(at // DECODED_TOKENS, prepend=-1))  # rows at which a new part begins
        for begin, end in zip(cuts, np.append(cuts[1:], len(at))):
            end = min(end, batch.num_rows)
            texts = [b"".join(map(token_bytes.__getitem__, values[a:b].tolist())).decode("utf-8", "replace")
                     for a, b in zip(at[begin:end], at[begin + 1:end + 1])]
            part = batch.slice(begin, end - begin)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])


def _share(spark: SparkSession, vocabulary_path: str) -> Broadcast:
    with open(vocabulary_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """The id and the token ids (array of int) of every row's whole text.

    A special token's string within a text becomes that token. A null text counts as empty and has no
    tokens. Null ids, repeated rows and other columns do no harm: rows are encoded one by one, and only
    the id and the text are read. An empty table gives an empty result.
    """
    content = _share(docs.sparkSession, vocabulary_path)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        lambda batches: _encode(batches, ids_col, content), f"`{id_col}` {kind}, `{ids_col}` array<int>")


def decode_texts(tokens: DataFrame, vocabulary_path: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """Add the text that the token ids stand for; other columns stay, but for one of that name. Null ids give an empty text.

    Bytes that are not valid UTF-8 (a sequence cut between tokens) become replacement characters.
    """
    tokens, content = tokens.drop(text_col), _share(tokens.sparkSession, vocabulary_path)
    schema = StructType(tokens.schema.fields + [StructField(text_col, StringType())])
    return tokens.withColumn(ids_col, F.coalesce(ids_col, F.array().cast("array<int>"))).mapInArrow(
        lambda batches: _decode(batches, ids_col, text_col, content), schema)


def encode_and_decode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                      ids_col: str = "token_ids") -> DataFrame:
    """The id, the token ids and the text that these decode to, as `encode_texts` and `decode_texts` give them.

    Both steps share one Python process per task, which takes half the memory of two.
    """
    content = _share(docs.sparkSession, vocabulary_path)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        lambda batches: _decode(_encode(batches, ids_col, content), ids_col, text_col, content),
        f"`{id_col}` {kind}, `{ids_col}` array<int>, `{text_col}` string")


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded text of every document."""
    tokens = encode_texts(docs, vocabulary_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "token_ids")
    return decode_texts(tokens, vocabulary_path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, source_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode `documents`; the vocabulary is that of the folder TOKENIZER_DIR unless one is named."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encoding_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
