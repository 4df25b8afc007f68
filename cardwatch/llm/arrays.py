"""Numpy views of Arrow text columns, and packed shuffles of numpy arrays.

Texts are handled as one byte array with document offsets, in slices of bounded
size, so the arrays derived from them stay small. What a task finds is sent on
as one row per target shard whose binary columns hold packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_POWERS: list[np.ndarray] = []


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that any part of the result can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least `n` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 1 << 16)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _POWERS[:] = both
    return _POWERS[0], _POWERS[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each `values[start:end]`; equal sequences get equal hashes."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """`(first row, last row + 1, bytes, offsets)` for runs of rows of about `max_bytes`; null is empty.

    A single text longer than that is a slice of its own; no text is cut.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, upto, data[offsets[row] : offsets[upto]], offsets[row : upto + 1] - offsets[row]
        row = upto


def word_bounds(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; a word is a run of bytes other than `gaps`, by default space and tab to carriage return."""
    gap = np.ones(len(data) + 2, bool)
    np.take(gaps, data, out=gap[1:-1])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | first[:-1]))
    ends = np.flatnonzero(~gap[1:-1] & (gap[2:] | first[1:])) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, ends, np.repeat(np.arange(len(offsets) - 1), counts)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(data, starts, ends)


def packed(parts: list[tuple[np.ndarray, dict[str, np.ndarray]]]) -> pa.RecordBatch:
    """One row per shard, with each column's values for that shard packed as bytes in their order.

    A part is the shard of each of its values, ascending order not needed, and columns of
    such values. Parts may differ in length; a shard that a part lacks gets no bytes from it.
    """
    shards = np.unique(np.concatenate([shard for shard, _ in parts]))
    arrays, names = [pa.array(shards.astype(np.int32))], ["shard"]
    for shard, columns in parts:
        order = np.argsort(shard, kind="stable")
        cuts = np.append(np.searchsorted(shard[order], shards), len(shard))
        for name, values in columns.items():
            values = np.ascontiguousarray(values[order])
            ends = pa.py_buffer((cuts * values.dtype.itemsize).astype(np.int32))
            arrays.append(pa.BinaryArray.from_buffers(pa.binary(), len(shards), [None, ends, pa.py_buffer(values)]))
            names.append(name)
    return pa.RecordBatch.from_arrays(arrays, names=names)


def unpacked(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """The packed values of a column, all rows in a row."""
    return np.frombuffer(b"".join(x.as_buffer() for chunk in table[name].chunks for x in chunk), dtype)
