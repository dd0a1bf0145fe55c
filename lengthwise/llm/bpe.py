"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

Merging pairs by rank costs more than linear time in the length of a word. Instead, an
Aho-Corasick automaton gives the longest vocabulary token at a position. It is accepted if
it is compatible with the token before it, meaning that merging by rank would leave the
border between the two where it is. If not, the next shorter token is tried, and where none
fits, the step before is taken back. A sequence in which all neighbours are compatible is
exactly what the merges give, and no position is left twice for the same reason.
"""

from __future__ import annotations

import json
import math
import os
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthwise.llm.tables import read

# How byte-level vocabularies split text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 400_000  # a worker remembers at least so many recent words, and at most twice as many


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next free one."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class Vocabulary:
    """A byte-level vocabulary with ranked merges, read from a tokenizers JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        letters = _byte_letters()
        self.to_letters = dict(enumerate(letters))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.by_letters = ids
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            self.rank[ids[a], ids[b]] = rank
            self.halves.setdefault(ids[a + b], (ids[a], ids[b], rank))
        self.longest = ahocorasick.Automaton()
        for token, i in ids.items():
            self.longest.add_word(token, i)
        self.longest.make_automaton()
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.compatible: dict[tuple[int, int], bool] = {}

        to_byte = {letter: b for b, letter in enumerate(letters)}
        text = {i: bytes(to_byte[c] for c in t) for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        parts = [text.get(i, b"") for i in range(max(text) + 1)]
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.offsets = np.cumsum([0, *map(len, parts)])

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one end of ``token`` as it grows from a byte, each with the rank that absorbs it."""
        if (found := self.edges.get((token, side))) is None:
            if token in self.halves:
                part, rank = self.halves[token][side], self.halves[token][2]
                found = [*self._edge(part, side)[:-1], (part, rank), (token, math.inf)]
            else:
                found = [(token, math.inf)]
            self.edges[token, side] = found
        return found

    def fits(self, a: int, b: int) -> bool:
        """Whether merging the text of a and b by rank gives back a and b."""
        if (known := self.compatible.get((a, b))) is None:
            known = self.compatible[a, b] = self._border_stays(self._edge(a, 1), self._edge(b, 0))
        return known

    def _border_stays(self, left: list[tuple[int, float]], right: list[tuple[int, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            across = self.rank.get((a, b), math.inf)
            # Of equal ranks, the leftmost pair merges first.
            if across < a_until and across <= b_until and across < math.inf:
                return False
            if a_until == b_until == math.inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        letters = word.encode().decode("latin-1").translate(self.to_letters)
        known, longest, end = self.by_letters, self.longest.iter_long, len(letters)
        if (whole := known.get(letters)) is not None:
            return [whole]
        out: list[int] = []
        ends: list[int] = [0]
        dead: set[int] = set()  # ends from which no compatible continuation reaches the word's end
        at, last = 0, None
        stop, token = next(longest(letters))
        stop += 1
        while True:
            # None stands for a pair not judged yet.
            if (last is None or (self.compatible.get((last, token)) or self.fits(last, token))) and stop not in dead:
                out.append(token)
                if stop == end:
                    return out
                ends.append(stop)
                at, last = stop, token
                stop, token = next(longest(letters, at))
                stop += 1
                continue
            token = None
            while token is None:
                stop -= 1
                if stop > at:
                    token = known.get(letters[at:stop])
                else:  # nothing fits here: take the last token back and try a shorter one
                    dead.add(at)
                    out.pop()
                    stop = ends.pop()
                    at, last = ends[-1], out[-1] if out else None

    def decode(self, ids: np.ndarray) -> bytes:
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


class _Words(dict):
    """Encoded words, each as the bytes of its 32-bit ids; words not met for long are forgotten."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        out = self.older.get(word)
        if out is None:
            out = array("i", self.vocabulary.encode_word(word)).tobytes()
        if len(word) < 100:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = out
        return out


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tuple[Vocabulary, _Words, regex.Pattern | None]:
    loaded = Vocabulary(path)
    special = "|".join(map(regex.escape, sorted(loaded.special, key=len, reverse=True)))
    return loaded, _Words(loaded), regex.compile(f"({special})") if special else None


def encode_text(text: str, path: str) -> bytes:
    """The 32-bit token ids of a text, end to end. Special tokens' strings give their own ids."""
    loaded, words, special = vocabulary(path)
    if special is None or not any(s in text for s in loaded.special):
        return b"".join([words[w] for w in WORDS.findall(text)])
    parts = special.split(text)
    return b"".join(np.int32(loaded.special[p]).tobytes() if k % 2 else b"".join([words[w] for w in WORDS.findall(p)])
                    for k, p in enumerate(parts))


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``token_ids``, the tokens of the whole ``text``; null and empty texts have none.

    ``path`` names a tokenizers JSON file with a byte-level BPE model, readable on every
    executor (by default the 50k vocabulary in $TOKENIZER_DIR). A column that is already
    called token_ids is replaced; all others are kept.
    """
    path = path or default_path()

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        rows = [encode_text(t.as_py() or "", path) for t in texts]
        bounds = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return docs.drop("token_ids").withColumn("token_ids", token_ids("text"))


def decode(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for; null ids give an empty text.

    Bytes that are not valid UTF-8, as when a list was cut inside a letter, become U+FFFD.
    A column that is already called decoded is replaced.
    """
    path = path or default_path()

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        table = vocabulary(path)[0]
        return pa.array([table.decode(np.asarray(row.values)).decode("utf-8", "replace") if row.is_valid and len(row.values) else ""
                         for row in ids], pa.string())

    return tokens.drop("decoded").withColumn("decoded", text("token_ids"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents``, with digests of their token ids and of the decoded text."""
    done = decode(encode(read(spark, folder, "documents").select("doc_id", "text")))
    return done.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
