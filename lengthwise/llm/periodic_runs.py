"""Stretches of text that repeat with a fixed period, such as a stuck generator's output.

A run of period q and at least four periods makes the suffixes at its start and q words later
begin alike for all its remaining length. So suffixes are put into classes by how many words
they share, the longest first: pairs of neighbours in suffix order are united by falling common
prefix, as in Kruskal's algorithm, and each class keeps its positions in order. When two
positions become neighbours within a class, and they lie no further apart than a third of the
common prefix, they mark a run.

Such a prefix has five words or more, so texts in which no five words repeat are done after one
sort of hashes. Each text is handled whole, and in bounded slices of a column.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthwise.llm import flat_text

PERIODS = 4       # the fewest periods of a run
LEAST_WORDS = 6   # and its fewest words
_SHARED = 5       # words that two suffixes in a run share at least: min over q of max(6, 4 q) - q
RESULT = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal numbers for equal words."""
    bounds = np.cumsum(np.concatenate([[0], ends - starts])).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    letters = data[np.cumsum(inside[:-1]).astype(bool)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _repeating(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The texts that may have the same _SHARED words at two places."""
    size = len(codes) - _SHARED + 1
    if size < 2:
        return np.zeros(0, np.int64)
    key = flat_text.mix(text[:size].astype(np.uint64) + np.uint64(1))
    for step in range(_SHARED):
        key = flat_text.mix(key * np.uint64(31) + codes[step:step + size].astype(np.uint64))
    key = key[text[:size] == text[_SHARED - 1:]]
    owner = text[:size][text[:size] == text[_SHARED - 1:]]
    order = np.argsort(key, kind="stable")
    return np.unique(owner[order[1:][key[order[1:]] == key[order[:-1]]]])


def _suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the rank of each suffix by so many words; equal beginnings share one."""
    order = np.argsort(words, kind="stable")
    ranks = [np.searchsorted(words[order], words).astype(np.int64)]
    width, tied = 1, np.arange(len(words))
    while True:
        rank = ranks[-1]
        count = np.bincount(rank[tied], minlength=len(words))
        tied = tied[count[rank[tied]] > 1]
        if not len(tied):
            return ranks
        after = np.where(tied + width < len(words), rank[np.minimum(tied + width, len(words) - 1)] + 1, 0)
        order = np.lexsort((after, rank[tied]))
        tied, after = tied[order], after[order]
        group = rank[tied]
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        place = np.arange(len(tied))
        offset = np.maximum.accumulate(np.where(new, place, 0)) - np.repeat(first, np.diff(np.append(first, len(tied))))
        rank = rank.copy()
        rank[tied] = group + offset
        ranks.append(rank)
        width *= 2


def _common_prefix(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of words that the suffixes at ``a`` and ``b`` share."""
    shared, size = np.zeros(len(a), np.int64), len(ranks[0])
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = (x < size) & (y < size)
        shared += (inside & (ranks[level][np.where(inside, x, 0)] == ranks[level][np.where(inside, y, 0)])).astype(np.int64) << level
    return shared


def _marks(a: list[int], b: list[int], shared: list[int]) -> list[tuple[int, int, int]]:
    """Unite the positions a and b in the given order, by falling number of shared words.

    Returns (position, distance, shared words) for positions that become neighbours within a
    class at a distance of at most a third of the words they share.
    """
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    marks = []

    def root(x: int) -> int:
        if x not in parent:
            parent[x], members[x] = x, [x]
        top = x
        while parent[top] != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for x, y, length in zip(a, b, shared):
        large, small = root(x), root(y)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        parent[small] = large
        kept, moved, reach = members[large], members.pop(small), length // (PERIODS - 1)
        before = -1
        for i, here in enumerate(moved):
            at = bisect_left(kept, here)
            # Positions that come from the same class have met before.
            if at and kept[at - 1] != before and here - kept[at - 1] <= reach:
                marks.append((kept[at - 1], here - kept[at - 1], length))
            if at < len(kept) and (i + 1 == len(moved) or kept[at] < moved[i + 1]) and kept[at] - here <= reach:
                marks.append((here, kept[at] - here, length))
            kept.insert(at, here)
            before = here
    return marks


def find_runs(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs in texts given as word numbers, each with its text's number.

    Returns rows of (start, length, period), in order of start, then period. Starts count from
    the first of all words.
    """
    found = _repeating(codes, text)
    at = np.flatnonzero(np.isin(text, found))
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # A word's number differs from text to text, so nothing matches across their borders.
    _, words = np.unique(text[at] * (codes.max() + 1) + codes[at], return_inverse=True)
    ranks = _suffix_ranks(words)
    order = np.argsort(ranks[-1], kind="stable")
    a, b = order[:-1], order[1:]
    shared = _common_prefix(ranks, a, b)
    keep = np.flatnonzero(shared >= _SHARED)
    keep = keep[np.argsort(-shared[keep], kind="stable")]
    marks = np.array(_marks(a[keep].tolist(), b[keep].tolist(), shared[keep].tolist()), np.int64).reshape(-1, 3)
    start, period, length = marks[:, 0], marks[:, 1], marks[:, 1] + marks[:, 2]
    # Of the marks within one run, the first is that of the run as a whole.
    whole = (start == 0) | (words[start - 1] != words[start + period - 1])
    runs = np.stack([at[start], length, period], 1)[whole & (length >= LEAST_WORDS)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _results(texts: pa.Array) -> pa.Array:
    parts = []
    for _, data, offsets in flat_text.slices(texts):
        starts, ends = flat_text.word_spans(data, offsets)
        text = np.searchsorted(offsets, starts, "right") - 1
        # Empty texts share their offset with the next one; a word belongs to the last of them.
        first = np.searchsorted(starts, offsets)
        runs = find_runs(_word_codes(data, starts, ends), text) if len(starts) else np.zeros((0, 3), np.int64)
        dropped = np.zeros(len(starts) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
        # Each kept word takes along the white space after it, except the last of its text.
        more = np.zeros(len(kept), np.int64)
        more[:-1] = text[kept[1:]] == text[kept[:-1]]
        inside = np.zeros(len(data) + 1, np.int8)
        np.add.at(inside, starts[kept], 1)
        np.add.at(inside, ends[kept] + more, -1)
        inside = np.cumsum(inside[:-1]).astype(bool)
        letters = np.where((data == 32) | ((data >= 9) & (data <= 13)), np.uint8(32), data)[inside]
        bounds = np.concatenate([[0], np.cumsum(inside)])[offsets].astype(np.int64)
        collapsed = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        owner = text[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
        columns = [runs[:, 0] - first[owner], runs[:, 1], runs[:, 2]]
        rows = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(offsets))).astype(np.int32), rows)
        parts.append(pa.StructArray.from_arrays([lists, collapsed.cast(pa.string())], ["runs", "collapsed"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())]))


def without_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``; columns of these names are replaced.

    A run is a stretch of words with a smallest period q, of at least PERIODS periods and
    LEAST_WORDS words, that no word beside it continues. ``runs`` lists each one's start (a
    word's number, from 0), length and period, by start, then period. ``collapsed`` is the text
    with the first period of each run left and its other words dropped, joined by single spaces.
    Words are parted by ASCII white space and compared as they are. Null and empty texts have no
    runs and collapse to an empty text.
    """
    @F.arrow_udf(RESULT)
    def periodic(texts: pa.Array) -> pa.Array:
        return _results(texts)

    found = docs.withColumn("runs", periodic(text))
    return found.withColumns({"collapsed": F.col("runs.collapsed"), "runs": F.col("runs.runs")})
