"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], target_rows: int = 20_000) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by `keys` into tables that never cut a group in two."""
    held: list[pa.Table] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        rows += batch.num_rows
        if rows < target_rows:
            continue
        table = pa.concat_tables(held)
        last = group_starts(table, keys)[-1]
        if last:
            yield table.slice(0, last)
        held, rows = [table.slice(last)], table.num_rows - last
    if held:
        yield pa.concat_tables(held)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new group begins."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def pairs_within(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j), i < j, of rows that lie in the same group."""
    ends = np.append(starts[1:], size)
    later = np.repeat(ends, ends - starts) - np.arange(size) - 1
    first = np.repeat(np.arange(size), later)
    offset = np.arange(len(first)) - np.repeat(np.cumsum(later) - later, later)
    return first, first + offset + 1
