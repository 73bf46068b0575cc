"""Arrow text columns as NumPy arrays: bytes, words, lines and their hashes.

Operators that work on every word of every text use these helpers inside
``mapInArrow``.  A batch is cut into slices of about ``SLICE_BYTES``, so the
arrays stay small whatever the batch size; one longer text is a slice of its
own.  Hashes have 64 bits and depend on the bytes alone, so they agree between
tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 ... base**size modulo 2**64; the table for long texts isn't kept."""
    known = _powers.get(base)
    if known is not None and len(known) > size:
        return known
    table = np.full(max(size, 2 * SLICE_BYTES) + 1, base, dtype=np.uint64)
    table[0] = 1
    np.cumprod(table, out=table)
    if size <= 2 * SLICE_BYTES:
        _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of values[offsets[i]:offsets[i + 1]]; an empty range has the sum 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    total = np.zeros(len(values) + 1, dtype=dtype)
    np.cumsum(values, dtype=dtype, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks: keys found more than once, and those with an earlier equal key."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    any_copy, later_copy = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later_copy[order[1:]] = same
    any_copy[order[1:]] = same
    any_copy[order[:-1]] |= same
    return any_copy, later_copy


@dataclass
class Texts:
    """The texts of a slice as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @cached_property
    def space(self) -> np.ndarray:
        return _SPACE[self.data]

    @cached_property
    def _hash_sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(
            _BYTE_VALUES[self.data] * _power_table(_BASE, len(self.data))[: len(self.data)],
            out=sums[1:],
        )
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of data[starts[i]:ends[i]], equal for equal bytes at any place."""
        raw = self._hash_sums[ends] - self._hash_sums[starts]
        return mix(raw * _power_table(_BASE_INVERSE, len(self.data))[starts])

    @cached_property
    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes other than ASCII white space."""
        if not len(self.data):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        start, end = edge[:-1].copy(), edge[1:].copy()
        start[1:] |= self.space[:-1]
        end[:-1] |= self.space[1:]
        return np.flatnonzero(start & ~self.space), np.flatnonzero(end & ~self.space) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """The words of text i are word_offsets[i]:word_offsets[i + 1]."""
        return np.searchsorted(self.word_bounds[0], self.offsets)

    @cached_property
    def word_text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.word_offsets))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.word_bounds)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of n words inside one text, and their first words."""
        words, text = self.word_hashes, self.word_text
        if len(words) < n:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        size = len(words) - n + 1
        total = np.zeros(size, dtype=np.uint64)
        for k in range(n):
            total *= np.uint64(_BASE)
            total += words[k : k + size]
        first = np.flatnonzero(text[:size] == text[n - 1 :])
        return mix(total[first]), first


def texts_of(column: pa.Array, lower: bool = False) -> Texts:
    """A string column as bytes; null is an empty text.  ``lower`` turns A-Z into a-z."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, dtype=np.uint8)
    data = data[offsets[0] : offsets[-1]]
    return Texts(_LOWER[data] if lower else data, offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive pieces of a batch with about SLICE_BYTES of text, or one row, each."""
    if not batch.num_rows:
        return
    sizes = np.diff(texts_of(batch.column(column)).offsets)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        limit = (ends[start - 1] if start else 0) + SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
