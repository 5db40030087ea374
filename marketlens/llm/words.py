"""Vectorised hashing of words and word n-grams over whole batches of texts.

A word is a run of characters other than the space and the characters 9 to 13; A-Z count as a-z.
Each word gets a 64-bit polynomial hash of its UTF-8 bytes, so that a batch of texts becomes one
integer array with an offset per text. Nothing here depends on Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Hashing holds about ten 8-byte arrays of a batch at once.
BATCH_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


_VALUES = _byte_values()
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _powers(base: np.uint64, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class WordHasher:
    """Hashes the words of text batches; keeps its power tables between batches."""

    def __init__(self) -> None:
        self._up = _powers(_BASE, 1)
        self._down = _powers(_BASE_INVERSE, 1)

    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts in order, and offsets: text i owns words[offsets[i]:offsets[i + 1]]."""
        encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
        if len(data) > len(self._up):
            self._up, self._down = _powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data))
        space = _SPACE[data]
        change = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            change = np.concatenate(([0], change))
        starts, ends = change[0::2], change[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * self._up[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self._down[starts])
        bounds = np.cumsum([0] + [len(text) + 1 for text in encoded])
        return hashes, np.searchsorted(starts, bounds)


def ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the n-gram that starts at each word; the last `length - 1` positions have none."""
    if len(words) < length:
        return words[:0]
    grams = words[: len(words) - length + 1]
    for i in range(1, length):
        grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - length + 1 + i])
    return grams


def text_batches(texts: Sequence[str | None], limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Slices of `texts` of about `limit` characters each, at least one text per slice."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
