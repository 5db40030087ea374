"""Fixed phrases: words that follow each other far more often than chance.

Words are numbered, and phrases of up to five words are counted in counting quotient filters: each task
counts a section of the texts, cuts its filter into shards by the leading bits of the keys, and the sorted
filters of one shard are merged. A phrase can't be more frequent than its parts. So only frequent words are
numbered, and phrases of three and more words are counted only where all their word pairs are frequent.
Every count that is reported is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm import counting_filter as cf
from marketlens.session import new_run_id, output_root

LONGEST = 5
#: Words that a task gathers before it hands a section on; n-grams and words that a shard holds on average at most.
SECTION_WORDS = 1 << 21
SHARD_KEYS, SHARD_WORDS = 1 << 21, 1 << 19
_PART_BYTES = 1 << 20
_BREAK = b"\xff"  # occurs in no UTF-8 text
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
_FILTERS = "shard int, section long, size int, filter binary"
_WORDS = "shard int, section long, places array<int>, words array<binary>, times array<long>"


class _Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Section:
    """Words of one language as numbers into the section's own word list; 0 ends a piece of text.

    A section that goes on within a text starts with the `before` words, which another one has counted.
    """

    def __init__(self, before: list[bytes]) -> None:
        self.numbers = _Numbers({_BREAK: 0})
        self.runs: list[np.ndarray] = []
        self.seen = len(before)
        self.add(before)

    def add(self, words: list[bytes]) -> None:
        self.runs.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))

    def row(self, section: int, lang: str) -> dict:
        sequence = np.concatenate(self.runs)
        times = np.bincount(sequence[self.seen:], minlength=len(self.numbers))
        times[0] = 0
        named = lang.encode() + b"\t"  # no word holds a tab
        return {"section": section, "lang": lang, "seen": self.seen, "sequence": sequence.tobytes(),
                "total": int(times.sum()), "words": [named + word for word in self.numbers], "times": times}


_SECTION = {"section": pa.int64(), "lang": pa.string(), "seen": pa.int32(), "sequence": pa.binary(), "total": pa.int64(),
            "words": pa.list_(pa.binary()), "times": pa.list_(pa.int64())}


def _batch(rows: list[dict], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[name] for r in rows], kind) for name, kind in columns.items()],
                                      list(columns))


def _parts(text: bytes) -> Iterator[bytes]:
    """Cut a folded text between words into parts of about a megabyte."""
    start = 0
    while len(text) - start > _PART_BYTES:
        end = text.find(b" ", start + _PART_BYTES)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:] + _BREAK


def _sections(batches: Iterable[pa.RecordBatch], section_words: int) -> Iterator[pa.RecordBatch]:
    number, held, size = TaskContext.get().partitionId() << 32, {}, 0
    for batch in batches:
        for lang, text in zip(*batch.columns):
            lang, before = lang.as_py(), []
            for part in _parts((text.as_py() or b"").translate(_FOLD)):
                words = part.replace(_BREAK, b" " + _BREAK + b" ").split()
                if lang not in held:
                    held[lang] = _Section(before)
                held[lang].add(words)
                before = [*before, *words[1 - LONGEST:]][1 - LONGEST:]
                size += len(words)
                if size >= section_words:
                    yield _batch([s.row(number + i, key) for i, (key, s) in enumerate(held.items())], _SECTION)
                    number, held, size = number + len(held), {}, 0
    if held:
        yield _batch([s.row(number + i, key) for i, (key, s) in enumerate(held.items())], _SECTION)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _word_shards(batches: Iterable[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Deal the word list of each section out by hash."""
    for row in _rows(batches):
        words = row["words"].values
        shard = np.fromiter((crc32(word) % shards for word in row["words"].as_py()), np.int32, len(words))
        order = np.argsort(shard, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(shard[order]) > 0))
        ends = pa.array(np.append(starts, len(order)).astype(np.int32))
        columns = [order.astype(np.int32), words.take(pa.array(order)), row["times"].values.take(pa.array(order))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard[order][starts]), pa.array(np.full(len(starts), row["section"].as_py())),
             *(pa.ListArray.from_arrays(ends, pa.array(column)) for column in columns)],
            ["shard", "section", "places", "words", "times"])


def _frequent_words(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up the word lists of each shard, which come one after another; keep words counted `least` times."""
    kinds = {"shard": pa.int32(), "section": pa.int64(), "places": pa.list_(pa.int32()), "words": pa.list_(pa.binary()),
             "times": pa.list_(pa.int64())}
    for shard, rows in groupby(_rows(batches), lambda row: row["shard"].as_py()):
        total: Counter[bytes] = Counter()
        for row in rows:
            for word, times in zip(row["words"].as_py(), row["times"].as_py()):
                total[word] += times
        kept = {word: times for word, times in total.items() if times >= least}
        if kept:
            yield _batch([{"shard": shard, "section": -1, "places": range(len(kept)), "words": list(kept), "times": list(kept.values())}], kinds)


def _known_words(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Tell each section the numbers of its frequent words. A shard's frequent words come before its sections."""
    shard, numbers = -1, {}
    for row in _rows(batches):
        if row["section"].as_py() < 0:
            shard = row["shard"].as_py()
            numbers = {word: shard * width + place for place, word in enumerate(row["words"].as_py(), 1)}
        elif row["shard"].as_py() == shard:
            found = np.array([numbers.get(word, 0) for word in row["words"].as_py()], dtype=np.int32)
            places = row["places"].values.to_numpy()
            yield _batch([{"section": row["section"].as_py(), "places": places[found > 0].tobytes(), "ids": found[found > 0].tobytes()}],
                         {"section": pa.int64(), "places": pa.binary(), "ids": pa.binary()})


def _numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a section's own word numbers by those of the vocabulary; rare words become 0."""
    for row in _rows(batches):
        sequence = np.frombuffer(row["sequence"].as_py(), np.int32)
        table = np.zeros(int(sequence.max(initial=0)) + 1, dtype=np.int32)
        places, ids = (np.frombuffer(b"".join(row[name].as_py()), np.int32) for name in ("places", "ids"))
        table[places] = ids
        yield _batch([{"section": row["section"].as_py(), "seen": row["seen"].as_py(),
                       "sequence": table[sequence].tobytes()}],
                     {"section": pa.int64(), "seen": pa.int32(), "sequence": pa.binary()})


def _filter_rows(section: int, counts: cf.Counts, shard_bits: int) -> Iterator[pa.RecordBatch]:
    rows = [{"shard": shard, "section": section, "size": len(part.times), "filter": cf.encode(part, shard_bits)}
            for shard, part in cf.split(counts, shard_bits)]
    if rows:
        yield _batch(rows, {"shard": pa.int32(), "section": pa.int64(), "size": pa.int32(), "filter": pa.binary()})


def _new_ngrams(words: np.ndarray, good: np.ndarray, length: int, seen: int) -> list[np.ndarray]:
    """The n-grams that start where `good` holds, except those that end among the `seen` words."""
    starts = np.flatnonzero(good[max(seen - length + 1, 0):]) + max(seen - length + 1, 0)
    return [words[starts + i] for i in range(length)]


def _pair_filters(batches: Iterable[pa.RecordBatch], bits: int, shard_bits: int) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        words = np.frombuffer(row["sequence"].as_py(), np.int32).astype(np.uint64)
        pairs = _new_ngrams(words, (words[:-1] > 0) & (words[1:] > 0), 2, row["seen"].as_py())
        yield from _filter_rows(row["section"].as_py(), cf.count(cf.permute(cf.pack(pairs, bits, 2))), shard_bits)


def _long_filters(batches: Iterable[pa.RecordBatch], bits: int, shard_bits: int) -> Iterator[pa.RecordBatch]:
    """Count phrases of three and more words whose word pairs are all frequent."""
    for row in _rows(batches):
        words = np.frombuffer(row["sequence"].as_py(), np.int32).astype(np.uint64)
        frequent = np.sort(np.frombuffer(b"".join(row["pairs"].as_py()), np.uint64))
        both = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        pairs, = cf.permute(cf.pack([words[both], words[both + 1]], bits, 2))
        linked = np.zeros(len(words), dtype=bool)
        linked[both] = frequent[np.minimum(np.searchsorted(frequent, pairs), len(frequent) - 1)] == pairs
        good, found = linked, []
        for length in range(3, LONGEST + 1):
            good = good[:-1] & linked[length - 2:]
            ngrams = _new_ngrams(words, good, length, row["seen"].as_py())
            found.append(cf.count(cf.permute(cf.pack(ngrams, bits, LONGEST))))
        yield from _filter_rows(row["section"].as_py(), cf.merge(found), shard_bits)


def _read(row: dict, shard_bits: int, parts: int) -> cf.Counts:
    return cf.decode(row["filter"].as_py(), row["size"].as_py(), row["shard"].as_py(), shard_bits, parts)


def _merged(batches: Iterable[pa.RecordBatch], least: int, shard_bits: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Merge the filters of each shard, which come one after another; keep keys counted `least` times."""
    for _, rows in groupby(_rows(batches), lambda row: row["shard"].as_py()):
        held: list[cf.Counts] = []
        for row in rows:
            held.append(_read(row, shard_bits, parts))
            if len(held) > 1 and sum(len(f.times) for f in held[1:]) > max(len(held[0].times), SHARD_KEYS):
                held = [cf.merge(held)]
        total = cf.merge(held)
        yield from _filter_rows(-1, cf.select(total, total.times >= least), shard_bits)


def _shared_pairs(batches: Iterable[pa.RecordBatch], shard_bits: int) -> Iterator[pa.RecordBatch]:
    """Tell each section which of its pairs are frequent. A shard's frequent pairs come before its sections."""
    shard, frequent = -1, np.zeros(0, dtype=np.uint64)
    for row in _rows(batches):
        keys = _read(row, shard_bits, 1).keys[0]
        if row["section"].as_py() < 0:
            shard, frequent = row["shard"].as_py(), keys
        elif row["shard"].as_py() == shard:
            common = np.intersect1d(keys, frequent, assume_unique=True)
            if len(common):
                yield _batch([{"section": row["section"].as_py(), "pairs": common.tobytes()}],
                             {"section": pa.int64(), "pairs": pa.binary()})


def _spelled(batches: Iterable[pa.RecordBatch], bits: int, shard_bits: int, slots: int) -> Iterator[pa.RecordBatch]:
    """Restore the word numbers of counted phrases."""
    for row in _rows(batches):
        counts = _read(row, shard_bits, -(-slots * bits // 64))
        words = cf.unpack(cf.restore(counts.keys), bits, slots).astype(np.int32)
        used = words > 0
        ends = np.append(0, np.cumsum(used.sum(axis=1))).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(words[used])),
                                          pa.array(counts.times)], ["ids", "uses"])


def _saved(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _by_shard(rows: DataFrame) -> DataFrame:
    return rows.repartition("shard").sortWithinPartitions("shard", "section")


def _frequent(filters: DataFrame, least: int, shard_bits: int, parts: int) -> DataFrame:
    """Filters of the keys that occur `least` times in all sections together."""
    return _by_shard(filters).mapInArrow(
        lambda batches: _merged(batches, least, shard_bits, parts), _FILTERS)


def _shard_bits(ngrams: int) -> int:
    return max((ngrams // SHARD_KEYS).bit_length(), 1)


def count_phrases(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text",
                  section_words: int = SECTION_WORDS) -> tuple[DataFrame, DataFrame]:
    """`lang`, `words` and `uses` of every phrase of 1 to 5 words that occurs `least` times in a language,
    and `lang` and `n` (all word occurrences) of every language."""
    root = f"{output_root(docs.sparkSession, 'phrases')}/{new_run_id()}"
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("body"))
    sections = _saved(texts.mapInArrow(
        lambda batches: _sections(batches, section_words),
        "section long, lang string, seen int, sequence binary, total long, words array<binary>, times array<long>"),
        f"{root}/sections")
    totals = sections.groupBy("lang").agg(F.sum("total").alias("n"))
    ngrams = totals.agg(F.sum("n")).first()[0] or 0

    entries = sections.agg(F.sum(F.size("words"))).first()[0] or 0
    word_lists = _saved(sections.select("section", "words", "times").mapInArrow(
        lambda batches: _word_shards(batches, entries // SHARD_WORDS + 1), _WORDS), f"{root}/words")
    frequent = _saved(_by_shard(word_lists).mapInArrow(lambda batches: _frequent_words(batches, least), _WORDS), f"{root}/frequent_words")
    largest = frequent.agg(F.max("shard"), F.max(F.size("words"))).first()
    width = (largest[1] or 0) + 1
    bits = max(((largest[0] or 0) * width + width).bit_length(), 1)
    word = F.col("entry.words").cast("string")
    vocabulary = frequent.select("shard", F.posexplode(F.arrays_zip("words", "times")).alias("place", "entry")).select(
        (F.col("shard") * width + F.col("place") + 1).alias("word_id"), F.substring_index(word, "\t", -1).alias("word"),
        F.regexp_replace(word, r"\t[^\t]*\z", "").alias("lang"), F.col("entry.times").alias("uses"))
    known = (_by_shard(frequent.union(word_lists)).mapInArrow(
        lambda batches: _known_words(batches, width), "section long, places binary, ids binary")
        .groupBy("section").agg(F.collect_list("places").alias("places"), F.collect_list("ids").alias("ids")))
    numbered = _saved(sections.select("section", "seen", "sequence").join(known, "section").mapInArrow(
        _numbered, "section long, seen int, sequence binary"), f"{root}/numbered")

    shard_bits = _shard_bits(ngrams)
    filters = _saved(numbered.mapInArrow(lambda batches: _pair_filters(batches, bits, shard_bits), _FILTERS), f"{root}/pairs")
    pairs = _saved(_frequent(filters, least, shard_bits, 1), f"{root}/frequent_pairs")
    shared = (_by_shard(pairs.union(filters)).mapInArrow(lambda batches: _shared_pairs(batches, shard_bits), "section long, pairs binary")
              .groupBy("section").agg(F.collect_list("pairs").alias("pairs")))
    long_bits, long_parts = _shard_bits(ngrams * (LONGEST - 2)), -(-LONGEST * bits // 64)
    longer = _frequent(numbered.join(shared, "section").mapInArrow(
        lambda batches: _long_filters(batches, bits, long_bits), _FILTERS), least, long_bits, long_parts)

    spelled = pairs.mapInArrow(lambda batches: _spelled(batches, bits, shard_bits, 2), "ids array<int>, uses long").union(
        longer.mapInArrow(lambda batches: _spelled(batches, bits, long_bits, LONGEST), "ids array<int>, uses long"))
    phrases = (spelled.select("ids", "uses", F.posexplode("ids").alias("place", "word_id"))
               .join(vocabulary.select("lang", "word", "word_id"), "word_id")
               .groupBy("ids", "uses").agg(F.first("lang").alias("lang"),
                                           F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("words")))
    found = phrases.select("lang", "words", "uses").union(vocabulary.select("lang", F.array("word"), "uses"))
    return _saved(found, f"{root}/phrases"), totals


def _lowest_cut(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Score each phrase of two and more words at every cut and keep the lowest score, at the first such cut."""
    uses = phrases.select("lang", F.array_join("words", " ").alias("part"), "uses")
    size = F.size("words")
    cuts = phrases.filter(size > 1).select("lang", "words", F.col("uses").alias("a"),
                                           F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut",
                       F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("head"),
                       F.array_join(F.slice("words", F.col("cut") + 1, size - F.col("cut")), " ").alias("tail"))
    scored = (cuts.join(uses.select("lang", F.col("part").alias("head"), F.col("uses").alias("l")), ["lang", "head"])
              .join(uses.select("lang", F.col("part").alias("tail"), F.col("uses").alias("r")), ["lang", "tail"])
              .join(totals, "lang")
              .withColumn("score", F.expr("(1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0)))"
                                          " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")))
    return (scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("n").alias("n"),
                                                 F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
            .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"))


def _part_of_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that lie within a longer one with at least `percent` % of their uses.

    Phrases that are one word longer suffice: any longer one holds such a phrase, which is as frequent.
    """
    size = F.size("words")
    uses = phrases.select("lang", F.array_join("words", " ").alias("phrase"), "uses")
    within = phrases.filter(size > 2).select("lang", F.explode(F.array(
        F.array_join(F.slice("words", F.lit(1), size - 1), " "),
        F.array_join(F.slice("words", F.lit(2), size - 1), " "))).alias("phrase"), F.col("uses").alias("longer"))
    return (within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")).join(uses, ["lang", "phrase"])
            .filter(F.col("longer") * 100 >= F.col("uses") * percent).select("lang", "phrase"))


def fixed_phrases(docs: DataFrame, least: int = 100, percent: int = 100, top: int = 2000, lang_col: str = "lang",
                  text_col: str = "text", section_words: int = SECTION_WORDS) -> DataFrame:
    """The `top` phrases of each language by how much more often their words meet than by chance.

    A-Z count as a-z. Texts are cut into pieces at `.,;:!?` and line ends, and pieces into words at spaces
    and tabs. A phrase has 2 to 5 words of one piece and occurs `a` >= `least` times, overlaps included. Cut
    in two, it scores floor(1000 * a * n / (l * r)); n counts the language's words, l and r the uses of both
    parts. The lowest-scoring cut counts, the first of equal ones. A phrase that lies within a longer one
    with at least `percent` % of its uses is left out.

    Returns `lang`, `rank` (from 1), `phrase`, `a`, `l`, `r`, `n` and `score`. Equal scores are ranked by `a`,
    then by the phrase's bytes. A null language counts as `und`, a null text as empty; repeated rows count
    each time. Texts of any length are read whole, a part at a time. Other columns are not read. An empty
    table, or one without frequent phrases, gives an empty result.
    """
    phrases, totals = count_phrases(docs, least, lang_col, text_col, section_words)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_lowest_cut(phrases, totals).join(_part_of_longer(phrases, percent), ["lang", "phrase"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language of `documents`."""
    return fixed_phrases(spark.read.parquet(f"{source_dir}/documents.parquet"))
