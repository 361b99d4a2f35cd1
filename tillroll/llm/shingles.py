"""Word shingles of whole texts as sets of 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lowered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillroll.llm.rolling import U64, RangeHash, flatten, mix

WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_STEP = U64(0xD6E8FEB86659FD93)


def word_bounds(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words end where their text ends."""
    gap = np.ones(len(flat) + 1, bool)
    gap[:-1] = _SPACE[flat]
    inside = ~gap[:-1]
    first = inside.copy()
    first[1:] &= gap[:-2]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(flat))]
    first[edges] = inside[edges]
    last = inside & gap[1:]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def joined(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` neighbouring words."""
    count = len(words) - size + 1
    out = np.full(count, U64(size))
    for i in range(size):
        out = mix(out * _STEP + words[i:i + count])
    return out


def shingle_sets(texts: pa.Array, size: int = WORDS) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles.

    A text with fewer words than ``size`` has its whole word sequence as one
    shingle; one without words (or null) has none.
    """
    flat, bounds = flatten(texts)
    starts, ends = word_bounds(flat, bounds)
    words = RangeHash(flat, lower=True).of(starts, ends)
    cuts = np.searchsorted(starts, bounds)
    runs = joined(words, size) if len(words) >= size else words[:0]
    for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if high - low >= size:
            yield np.unique(runs[low:high - size + 1])
        elif high > low:
            yield joined(words[low:high], high - low)
        else:
            yield words[:0]


def smallest_shingles(texts: pa.Array, size: int = WORDS) -> np.ndarray:
    """The smallest shingle hash of each text (0 with fewer words than ``size``).

    Two texts agree here about as often as their shingle sets overlap.
    """
    flat, bounds = flatten(texts)
    starts, ends = word_bounds(flat, bounds)
    out = np.zeros(len(bounds) - 1, U64)
    if len(starts) < size:
        return out
    runs = mix(joined(RangeHash(flat, lower=True).of(starts, ends), size))
    cuts = np.searchsorted(starts, bounds)
    full = np.flatnonzero(np.diff(cuts) >= size)
    if len(full):
        edges = np.stack([cuts[full], cuts[full + 1] - size + 1], axis=1).ravel()
        out[full] = np.minimum.reduceat(np.append(runs, U64(0)), edges)[::2]
    return out


SKETCH_BITS = 4


def sketches(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The smallest shingle hash in each of 16 ranges, for every text: text numbers and hashes.

    Two texts have about the share of these in common that their shingle sets have. A text
    with fewer words than ``size`` has one hash, one without words none.
    """
    flat, bounds = flatten(texts)
    starts, ends = word_bounds(flat, bounds)
    words = RangeHash(flat, lower=True).of(starts, ends)
    cuts = np.searchsorted(starts, bounds)
    counts = np.diff(cuts)
    low = np.full(len(counts) << SKETCH_BITS, np.iinfo(np.uint64).max, U64)
    if len(words) >= size:
        runs = mix(joined(words, size))
        owner = np.repeat(np.arange(len(counts)), counts)[:len(runs)]
        whole = np.arange(len(runs)) + size <= cuts[1:][owner]
        owner, runs = owner[whole], runs[whole]
        np.minimum.at(low, (owner << SKETCH_BITS) + (runs >> U64(64 - SKETCH_BITS)).astype(np.int64), runs)
    for text in np.flatnonzero((counts > 0) & (counts < size)).tolist():
        low[text << SKETCH_BITS] = joined(words[cuts[text]:cuts[text + 1]], int(counts[text]))[0]
    filled = np.flatnonzero(low != np.iinfo(np.uint64).max)
    return filled >> SKETCH_BITS, low[filled]
