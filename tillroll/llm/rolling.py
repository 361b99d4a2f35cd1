"""Hashes of byte ranges over Arrow string columns, computed with numpy.

The bytes of many texts lie in one flat array. A prefix sum of
``value[byte] * BASE**position`` (modulo 2**64) gives the hash of any range
from two array reads, so words, shingles and fixed-length windows of whole
texts are hashed without a Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_SLICE_BYTES = 1 << 18

U64 = np.uint64


def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)


_VALUES = _byte_values(7)
_VALUES_LOWER = _VALUES.copy()
_VALUES_LOWER[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]

_powers = np.ones(1, U64)
_inverses = np.ones(1, U64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i up to n; grown on demand and kept."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, 2 * len(_powers))
        for_base, for_inverse = np.full(size, BASE, U64), np.full(size, _INVERSE, U64)
        for_base[0] = for_inverse[0] = 1
        _powers, _inverses = np.cumprod(for_base), np.cumprod(for_inverse)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column (null: empty) and each text's bounds."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:
                                                          binary.offset + len(binary) + 1]
    if not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = binary.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text.

    A text is never cut; one longer than ``size`` comes alone.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = flatten(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


class RangeHash:
    """Hashes of arbitrary ranges of one flat byte array."""

    def __init__(self, flat: np.ndarray, lower: bool = False):
        powers, self._inverse = _power_tables(len(flat) + 1)
        values = (_VALUES_LOWER if lower else _VALUES)[flat]
        values *= powers[:len(flat)]
        self.sums = np.zeros(len(flat) + 1, U64)
        np.cumsum(values, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash for each range ``[start, end)``."""
        return mix((self.sums[ends] - self.sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the window of ``length`` bytes at every position."""
        count = len(self.sums) - length
        if count <= 0:
            return np.zeros(0, U64)
        return mix((self.sums[length:] - self.sums[:count]) * self._inverse[:count])
