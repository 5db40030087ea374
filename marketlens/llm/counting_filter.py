"""Counting quotient filters: compact counters of integer keys that lose nothing.

A key is a row of word numbers packed into 64-bit parts. An invertible permutation spreads the keys evenly.
The leading bits of a permuted key are its quotient and the other bits its remainder, which is stored in
full, so every key can be restored. Filters are sorted by permuted key and are merged like sorted lists.
Nothing here depends on Spark.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from marketlens.llm.words import mix

#: Inverses of the two odd factors in `mix`.
_UNDO = [np.uint64(pow(factor, -1, 1 << 64)) for factor in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD)]


class Counts(NamedTuple):
    """Distinct permuted keys in ascending order, one array per 64-bit part, and how often each occurs."""

    keys: list[np.ndarray]
    times: np.ndarray


def pack(words: list[np.ndarray], bits: int, slots: int) -> list[np.ndarray]:
    """Join word numbers of `bits` bits each into one key with room for `slots` words."""
    parts = [np.zeros(len(words[0]), dtype=np.uint64) for _ in range(-(-slots * bits // 64))]
    for place, word in enumerate(words):
        part, shift = divmod(place * bits, 64)
        parts[part] |= word << np.uint64(shift)
        if shift + bits > 64:
            parts[part + 1] |= word >> np.uint64(64 - shift)
    return parts


def unpack(parts: list[np.ndarray], bits: int, slots: int) -> np.ndarray:
    """Word numbers of each key, one key per row; unused slots hold 0."""
    words = np.zeros((len(parts[0]), slots), dtype=np.uint64)
    for place in range(slots):
        part, shift = divmod(place * bits, 64)
        words[:, place] = parts[part] >> np.uint64(shift)
        if shift + bits > 64:
            words[:, place] |= parts[part + 1] << np.uint64(64 - shift)
    return words & np.uint64((1 << bits) - 1)


def permute(parts: list[np.ndarray]) -> list[np.ndarray]:
    """Spread keys so that every bit of a key reaches the leading bits of its first part."""
    parts = list(parts)
    for _ in range(2):
        for i in range(len(parts)):
            parts[i] = mix(parts[i] + parts[i - 1] if len(parts) > 1 else parts[i])
    return parts


def restore(parts: list[np.ndarray]) -> list[np.ndarray]:
    """Undo `permute`."""
    parts = list(parts)
    for _ in range(2):
        for i in reversed(range(len(parts))):
            value = parts[i] ^ (parts[i] >> np.uint64(33))
            for factor in _UNDO:
                value = value * factor
                value = value ^ (value >> np.uint64(33))
            parts[i] = value - parts[i - 1] if len(parts) > 1 else value
    return parts


def count(keys: list[np.ndarray], times: np.ndarray | None = None) -> Counts:
    """Sort permuted keys and add up the times of equal ones (1 each, if not given)."""
    if not len(keys[0]):
        return Counts(keys, np.zeros(0, dtype=np.int64))
    order = np.argsort(keys[0], kind="stable")
    new = _changes([part[order] for part in keys])
    if np.any(new & ~_changes([keys[0][order]])):  # keys that differ only in later parts may be interleaved
        order = np.lexsort(keys[::-1])
        new = _changes([part[order] for part in keys])
    starts = np.flatnonzero(new)
    sums = np.diff(np.append(starts, len(order))) if times is None else np.add.reduceat(times[order], starts)
    return Counts([part[order][starts] for part in keys], sums.astype(np.int64))


def _changes(parts: list[np.ndarray]) -> np.ndarray:
    new = np.zeros(len(parts[0]), dtype=bool)
    new[0] = True
    for part in parts:
        new[1:] |= part[1:] != part[:-1]
    return new


def merge(filters: list[Counts]) -> Counts:
    """One filter with the summed counts of several."""
    return count([np.concatenate(parts) for parts in zip(*(f.keys for f in filters))],
                 np.concatenate([f.times for f in filters]))


def select(counts: Counts, rows: np.ndarray | slice) -> Counts:
    return Counts([part[rows] for part in counts.keys], counts.times[rows])


def split(counts: Counts, shard_bits: int) -> list[tuple[int, Counts]]:
    """Cut a filter into shards by the leading bits of its keys; empty shards are left out."""
    shard = counts.keys[0] >> np.uint64(64 - shard_bits)
    starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else shard[:0].astype(int)
    return [(int(shard[a]), select(counts, slice(a, b))) for a, b in zip(starts, np.append(starts[1:], len(shard)))]


def _layout(size: int, shard_bits: int) -> tuple[int, int]:
    """Bits of the quotient, about one value per key, and bytes of the remainder in a key's first part."""
    quotient_bits = max(int(size).bit_length(), 1)
    return quotient_bits, -(-(64 - shard_bits - quotient_bits) // 8)


def encode(counts: Counts, shard_bits: int) -> bytes:
    """Store a shard: quotients as runs of ones closed by zeros, remainders in full, then the counts."""
    size = len(counts.times)
    quotient_bits, width = _layout(size, shard_bits)
    low = counts.keys[0] << np.uint64(shard_bits)
    runs = np.zeros(size + (1 << quotient_bits), dtype=bool)
    runs[(low >> np.uint64(64 - quotient_bits)).astype(np.int64) + np.arange(size)] = True
    remainder = (low << np.uint64(quotient_bits)) >> np.uint64(shard_bits + quotient_bits)
    times = counts.times.astype(np.min_scalar_type(int(counts.times.max(initial=0))))
    return b"".join([np.packbits(runs).tobytes(), remainder.view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
                     *(part.tobytes() for part in counts.keys[1:]), times.tobytes()])


def decode(data: bytes, size: int, shard: int, shard_bits: int, parts: int) -> Counts:
    """Read what `encode` stored for `size` keys of `parts` parts."""
    quotient_bits, width = _layout(size, shard_bits)
    at = -(-(size + (1 << quotient_bits)) // 8)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, at)))
    wide = np.zeros((size, 8), dtype=np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8, size * width, at).reshape(size, width)
    at += size * width
    quotient = (ones - np.arange(size)).astype(np.uint64)
    first = wide.view(np.uint64).ravel() | (quotient << np.uint64(64 - shard_bits - quotient_bits))
    keys = [first | np.uint64(shard << (64 - shard_bits))]
    for _ in range(parts - 1):
        keys.append(np.frombuffer(data, np.uint64, size, at))
        at += size * 8
    times = np.frombuffer(data, np.dtype(f"u{(len(data) - at) // size}"), size, at) if size else np.zeros(0)
    return Counts(keys, times.astype(np.int64))
