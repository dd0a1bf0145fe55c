"""Benchmark passages inside documents, found by counting shared q-grams and checked by alignment.

Each benchmark item is cut into overlapping pieces. If a text holds a piece of m letters with
at most k edits, the two share at least m + 1 - q(k + 1) q-grams, and all of them lie within
k diagonals (text position minus piece position). So three filters follow each other, each
exact in that it never loses such a place: stretches of text with too few q-grams of any
benchmark item are passed over; the rest are counted by piece and by overlapping bands of
diagonals; and bands that reach the bound are aligned within the band.

Letters and digits are compared, lower-cased; everything between them counts as one blank.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthwise.llm import flat_text
from lengthwise.llm.tables import free_name, read

GRAM = 12
PIECE = 100               # letters of a piece; shorter items are one piece
EDITS = 0.05              # edits allowed per letter
SHORTEST = 30             # items with fewer letters can't be told from chance and are ignored
BLOCK_LETTERS = 4 << 20   # benchmark text whose index is held by every task at once
_FILTER_BITS = 22

_SIGN = np.full(256, 32, np.uint8)
for _low, _high, _to in ((48, 58, 48), (65, 91, 97), (97, 123, 97), (128, 256, 128)):
    _SIGN[_low:_high] = np.arange(_to, _to + _high - _low)


def normalised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Comparable letters of flat texts, the place of each in ``data``, and the texts' new bounds.

    A blank follows each text.
    """
    signs = _SIGN[data]
    kept = (signs != 32) | np.append(True, signs[:-1] != 32)
    places = np.flatnonzero(kept)
    bounds = np.searchsorted(places, offsets)
    letters = np.insert(signs[places], bounds[1:], 32)
    return letters, np.insert(places, bounds[1:], offsets[1:]), bounds + np.arange(len(bounds))


def grams(letters: np.ndarray) -> np.ndarray:
    """A 64-bit value for the GRAM letters from each position on."""
    if len(letters) < GRAM:
        return np.zeros(0, np.uint64)
    two = letters[:-1].astype(np.uint64) | letters[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    n = len(letters) - GRAM + 1
    return flat_text.mix(eight[:n] * np.uint64(0x9E3779B97F4A7C15) + four[8:8 + n])


@dataclass
class Index:
    """Pieces of benchmark items and where each q-gram occurs in them."""

    letters: np.ndarray
    starts: np.ndarray      # of pieces in ``letters``
    sizes: np.ndarray
    items: list             # item_id of each piece
    grams: np.ndarray       # sorted, one entry for each piece and place
    pieces: np.ndarray
    places: np.ndarray      # within the piece
    present: np.ndarray     # filter by the leading bits of a q-gram

    @classmethod
    def build(cls, rows: list) -> "Index":
        letters, starts, sizes, items, base = [], [], [], [], 0
        for item, text in rows:
            data = np.frombuffer(pc.utf8_lower(text or "").as_py().encode(), np.uint8)
            own = normalised(data, np.array([0, len(data)]))[0]
            own = np.frombuffer(own.tobytes().strip(), np.uint8)
            if len(own) < SHORTEST:
                continue
            # Half-overlapping pieces, the last one flush with the end.
            for at in sorted({*range(0, max(len(own) - PIECE, 0), PIECE // 2), max(len(own) - PIECE, 0)}):
                starts.append(base + at)
                sizes.append(min(PIECE, len(own)))
                items.append(item)
            letters.append(own)
            base += len(own)
        flat = np.concatenate([np.zeros(0, np.uint8), *letters])
        starts, sizes = np.array(starts, np.int64), np.array(sizes, np.int64)
        counts = np.maximum(sizes - GRAM + 1, 0)
        pieces = np.repeat(np.arange(len(starts)), counts)
        places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        values = grams(flat)[starts[pieces] + places] if len(pieces) else np.zeros(0, np.uint64)
        order = np.argsort(values, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[values >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(flat, starts, sizes, items, values[order], pieces[order], places[order], present)

    @property
    def budgets(self) -> np.ndarray:
        return (self.sizes * EDITS).astype(np.int64)

    @property
    def needed(self) -> np.ndarray:
        return np.maximum(self.sizes + 1 - GRAM * (self.budgets + 1), 1)

    def candidates(self, letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces and lowest diagonals of the bands that share enough q-grams with a text."""
        values = grams(letters)
        none = np.zeros(0, np.int64)
        if not len(self.grams) or not len(values):
            return none, none
        maybe = np.flatnonzero(self.present[values >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.grams, values[maybe])
        real = self.grams[np.minimum(low, len(self.grams) - 1)] == values[maybe]
        hits, low = maybe[real], low[real]
        # Enough q-grams of any item must lie within the length of a piece and its edits.
        least, reach = int(self.needed.min()), int((self.sizes + self.budgets).max())
        if len(hits) < least:
            return none, none
        close = hits[least - 1:] - hits[:len(hits) - least + 1] <= reach
        dense = np.cumsum(np.append(close, np.zeros(least, int)) - np.append(np.zeros(least, int), close))[:len(hits)] > 0
        hits, low = hits[dense], low[dense]
        counts = np.searchsorted(self.grams, values[hits], "right") - low
        entry = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        piece = self.pieces[entry]
        diagonal = np.repeat(hits, counts) - self.places[entry]
        # Bands are twice as wide as the range that edits span, and start every half width.
        width = np.maximum(self.budgets[piece], 1) + 1
        band = diagonal // width
        keys = np.concatenate([piece, piece]), np.concatenate([band, band - 1])
        order = np.lexsort(keys[::-1])
        piece, band = keys[0][order], keys[1][order]
        new = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (band[1:] != band[:-1]))) if len(piece) else none
        enough = np.diff(np.append(new, len(piece))) >= self.needed[piece[new]]
        piece, band = piece[new[enough]], band[new[enough]]
        return piece, band * (np.maximum(self.budgets[piece], 1) + 1)

    def align(self, letters: np.ndarray, piece: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each piece into some stretch of text within its band, and the
        diagonal on which the best alignment ends. All candidates advance side by side."""
        budget = int(self.budgets.max(initial=0))
        width = 4 * budget + 4
        first = diagonal - budget
        padded = np.concatenate([np.zeros(width + PIECE, np.uint8), letters, np.zeros(2 * width + PIECE, np.uint8)])
        cost = np.zeros((len(piece), width), np.int16)
        slope = np.arange(width, dtype=np.int16)
        for row in range(PIECE):
            live = row < self.sizes[piece]
            want = self.letters[np.minimum(self.starts[piece] + row, len(self.letters) - 1)]
            have = padded[(first + row + width + PIECE)[:, None] + slope]
            match = cost + (have != want[:, None])
            match[:, :-1] = np.minimum(match[:, :-1], cost[:, 1:] + 1)        # letter missing in the text
            # Letters that only the text has move right along the row.
            match = np.minimum.accumulate(match - slope, axis=1) + slope
            cost = np.where(live[:, None], match, cost)
        return cost.min(1), first + cost.argmin(1)

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the benchmark items it holds: item_id, start, end, and edits.

        ``start`` and ``end`` enclose all matching pieces, in code points; ``edits`` is the
        number in the best of them.
        """
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        # Lower-casing keeps the number of code points.
        for first, data, offsets in flat_text.slices(pc.utf8_lower(texts)):
            letters, places, bounds = normalised(data, offsets)
            piece, diagonal = self.candidates(letters, bounds)
            if not len(piece):
                continue
            edits, ends_on = self.align(letters, piece, diagonal)
            begin, end = np.maximum(ends_on, 0), np.minimum(ends_on + self.sizes[piece], len(letters)) - 1
            text = np.searchsorted(bounds, end, "right") - 1
            good = (edits <= self.budgets[piece]) & (end >= 0) & (text < len(offsets) - 1)
            found: dict[tuple, list[int]] = {}
            for p, a, b, d, e in zip(piece[good], begin[good], end[good], text[good], edits[good]):
                a = places[max(a, bounds[d])]
                known = found.setdefault((int(d), self.items[p]), [int(a), int(places[b]) + 1, int(e)])
                known[:] = min(known[0], int(a)), max(known[1], int(places[b]) + 1), min(known[2], int(e))
            for (d, item), (a, b, e) in sorted(found.items(), key=lambda x: (x[0][0], x[1])):
                letters_before = lambda stop: int(((data[offsets[d]:stop] & 0xC0) != 0x80).sum())
                out[first + d].append({"item_id": item, "start": letters_before(a), "end": letters_before(min(b, offsets[d + 1])), "edits": e})
        return out


def indexes(benchmark: DataFrame) -> list[Index]:
    """Indexes over all items; a benchmark beyond BLOCK_LETTERS is dealt onto several."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_LETTERS) + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return [Index.build(rows.where(block == b).distinct().orderBy("item_id", "text").collect()) for b in range(blocks)]


def benchmark_leaks(found: list[Index], text: str = "text") -> Column:
    """The benchmark items that a whole text holds, as an array of item_id, start, end and edits.

    Null, empty and short texts hold none.
    """
    def search(index: Index) -> Column:
        @F.arrow_udf("array<struct<item_id:long,start:int,end:int,edits:int>>")
        def leaks(texts: pa.Array) -> pa.Array:
            item = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
            return pa.array(index.find(texts), pa.list_(item))
        return leaks(text)

    return F.concat(*map(search, found))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = indexes(read(spark, folder, "benchmark"))
    return docs.select("doc_id", benchmark_leaks(found).alias("leaks")).select("doc_id", F.inline("leaks"))


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns."""
    name = free_name(docs, "leaks")
    found = benchmark_leaks(indexes(read(spark, folder, "benchmark")))
    return docs.withColumn(name, found).where(F.size(name) == 0).drop(name)
