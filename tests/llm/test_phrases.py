"""Phrase mining against plain counting, on invented rows."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np

from marketlens.llm import counting_filter as cf
from marketlens.llm.phrases import fixed_phrases


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def expected(rows, least, percent, top):
    uses, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                for at in range(len(words) - size + 1):
                    uses[lang, tuple(words[at:at + size])] += 1
    candidates = {key: a for key, a in uses.items() if a >= least and len(key[1]) > 1}
    found = []
    for (lang, words), a in candidates.items():
        longer = [b for (other, more), b in candidates.items() if other == lang and len(more) > len(words)
                  and any(more[i:i + len(words)] == words for i in range(len(more) - len(words) + 1))]
        if any(100 * b >= percent * a for b in longer):
            continue
        score, _, left, right = min(
            (1000 * a * n[lang] // (uses[lang, words[:k]] * uses[lang, words[k:]]), k, uses[lang, words[:k]], uses[lang, words[k:]])
            for k in range(1, len(words)))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    result, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        place[lang] += 1
        if place[lang] <= top:
            result.append((lang, place[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return result


def invented_rows():
    rng = random.Random(5)
    words = ["red", "Blue", "green", "über", "𝔘x", "a-b", "ÄB", "in", "of", "the"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(
        rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"]) for _ in range(rng.randrange(40))))
        for _ in range(120)]
    rows += [("en", "as soon as possible as soon as possible")] * 9
    return rows + [("en", None), ("fr", ""), ("fr", " . ,"), ("en", "x" * 5000), ("de", "ha " * 3000), ("en", "word")]


def test_equals_plain_counting(spark):
    rows = invented_rows()
    docs = spark.createDataFrame([(lang, text, 1, "clash") for lang, text in rows],
                                 "lang string, text string, section int, word string").repartition(3)
    for least, percent, top, section_words in [(5, 100, 2000, 500), (9, 60, 7, 1 << 20)]:
        got = sorted(map(tuple, fixed_phrases(docs, least, percent, top, section_words=section_words).collect()))
        assert got == sorted(expected(rows, least, percent, top))


def test_sections_may_end_within_a_text(spark):
    text = ("one two three four five six " * 90_000 + ". seven eight nine ") * 2
    got = fixed_phrases(spark.createDataFrame([("en", text)], "lang string, text string"), section_words=1000).collect()
    assert [tuple(r) for r in got] == expected([("en", text)], 100, 100, 2000)


def test_empty_table(spark):
    assert fixed_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_filters_restore_every_key():
    rng = np.random.default_rng(3)
    for bits, slots in [(5, 2), (21, 5), (31, 5), (31, 2)]:
        words = rng.integers(1, 1 << bits, (4000, slots), dtype=np.uint64)
        words[2000:] = words[:2000]
        words[::3, -1] = 0
        counts = cf.count(cf.permute(cf.pack(list(words.T), bits, slots)))
        parts = [cf.decode(cf.encode(part, 3), len(part.times), shard, 3, len(counts.keys))
                 for shard, part in cf.split(counts, 3)]
        assert all(a.keys[0][-1] < b.keys[0][0] for a, b in pairwise(parts))
        whole = cf.merge(parts)
        found = cf.unpack(cf.restore(whole.keys), bits, slots)
        assert {tuple(map(int, w)): int(t) for w, t in zip(found, whole.times)} == Counter(tuple(map(int, w)) for w in words)
