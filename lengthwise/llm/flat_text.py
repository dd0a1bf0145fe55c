"""Whole text columns as flat numpy arrays, so that per-word work needs no Python objects.

An Arrow string column already holds its texts end to end in one buffer. The
functions here find and hash the words of many texts at once on that buffer. Words
are runs of bytes other than ASCII white space, with A-Z lower-cased; equal words
have equal 64-bit hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows holding about ``size`` bytes (a longer text stands alone).

    Yields the first row, the texts' bytes end to end, and the offset of each text's
    start followed by the end of the last. Null texts are empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; no word crosses from one text to the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = cut[:-1].copy(), cut[1:].copy()
    first[1:] |= ~inside[:-1]
    last[:-1] |= ~inside[1:]
    return np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    start = np.ones(1, np.uint64)
    return tuple(np.concatenate([start, np.cumprod(np.full(size - 1, b, np.uint64))]) for b in (_BASE, inverse))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value; distinct inputs stay distinct."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each lower-cased word, from prefix sums of a polynomial over the bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = max(SLICE_BYTES, 1 << int(len(data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (and the last end)."""
    starts, ends = word_spans(data, offsets)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)
