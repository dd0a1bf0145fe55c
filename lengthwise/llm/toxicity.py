"""Toxicity scores from a learnt lexicon, matched with spelling mistakes and weighed by context.

The lexicon holds words and word stems that labelled toxic texts have and clean ones lack. It
is stored as a trie and intersected with Levenshtein automata: walking a text's word moves
through all lexicon entries within one edit at once. Those sets of positions are numbered
ahead, so matching costs one table look-up per letter, for all words of many texts together.

A term between quotation marks counts apart from one that is not, because a text that
quotes an insult is less likely to be one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthwise.llm import flat_text
from lengthwise.llm.tables import free_name, read

SAMPLE = 20_000         # labelled documents to learn from, at most
MIN_DOCUMENTS = 5       # toxic documents that each lexicon entry must explain
MIN_PURITY = 0.9        # share of toxic documents among those with the entry
STEMS = range(3, 7)     # lengths of stems
FUZZY_LENGTH = 6        # words from this length on also match with one edit
CONTEXT = 80            # letters on each side in which quotation marks are looked for
QUOTES = "\"“”„«»‹›"
THRESHOLD = 0.7
SLICE_BYTES = 1 << 18   # text matched at once; each byte takes some 50 more while it is

DEAD, WORD, STEM, FUZZY = range(4)  # automaton states that end a walk


@dataclass
class Automaton:
    """All lexicon entries within one edit, as a table from state and letter class to state."""

    classes: np.ndarray  # letter class of each code point; 0: ends a word, 1: a letter no entry has
    steps: np.ndarray

    @classmethod
    def build(cls, words: list[str], stems: list[str]) -> "Automaton":
        children: list[dict[str, int]] = [{}]
        ends: dict[int, tuple[bool, int]] = {}  # node to whether it ends a stem, and the length
        for entry, stem in [*((w, False) for w in words), *((s, True) for s in stems)]:
            node = 0
            for letter in entry:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            ends[node] = (stem, len(entry))
        letters = sorted({c for child in children for c in child})
        number = {c: k for k, c in enumerate(letters, 2)}

        def closed(items: dict[int, int]) -> frozenset:
            # An omitted letter moves on in the trie without reading.
            for node, edits in list(items.items()):
                if edits == 0:
                    for child in children[node].values():
                        items[child] = min(items.get(child, 1), 1)
            return frozenset(items.items())

        def step(state: frozenset, letter: str | None) -> frozenset | int:
            after: dict[int, int] = {}
            for node, edits in state:
                if letter in children[node]:
                    child = children[node][letter]
                    after[child] = min(after.get(child, 1), edits)
                    if edits == 0 and ends.get(child, (False,))[0]:
                        return STEM
                if edits == 0:
                    for other in (node, *children[node].values()):  # an extra letter, or a wrong one
                        after.setdefault(other, 1)
            return closed(after) if after else DEAD

        def end(state: frozenset) -> int:
            found = [(edits, ends[node][1]) for node, edits in state if node in ends and not ends[node][0]]
            if any(edits == 0 for edits, _ in found):
                return WORD
            return FUZZY if any(length >= FUZZY_LENGTH for _, length in found) else DEAD

        start = closed({0: 0})
        states, rows = {start: 4}, []
        queue = [start]
        for state in queue:
            row = [end(state)]
            for letter in (None, *letters):
                to = step(state, letter)
                if not isinstance(to, int):
                    if to not in states:
                        states[to] = len(states) + 4
                        queue.append(to)
                    to = states[to]
                row.append(to)
            rows.append(row)
        final = [[k] * (len(letters) + 2) for k in range(4)]
        classes = np.zeros(0x110000, np.uint8)
        classes[[c for c in range(0x3000) if chr(c).isalnum()]] = 1
        classes[0x3000:0xE000] = 1
        for letter, k in number.items():
            classes[[ord(x) for x in (letter, letter.upper()) if len(x) == 1]] = k
        return cls(classes, np.array(final + rows, np.int32))

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text, log counts of hits by kind (word, stem, near miss), bare and then quoted."""
        out = np.zeros((len(texts), 6))
        quote_marks = np.array([ord(c) for c in QUOTES], np.uint32)
        for row, data, offsets in flat_text.slices(texts, SLICE_BYTES):
            heads = np.flatnonzero((data & 0xC0) != 0x80)
            points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            # A blank after each text keeps its last word apart from the next text.
            points = np.insert(points, np.searchsorted(heads, offsets[1:]), 32)
            limits = np.searchsorted(heads, offsets) + np.arange(len(offsets))
            kinds = self.classes[points]
            starts = np.flatnonzero((kinds > 0) & np.append(True, kinds[:-1] == 0))
            found, at, states = [], starts, np.full(len(starts), 4, np.int32)
            reads = starts
            while len(reads):
                states = self.steps[states, kinds[reads]]
                hit = (states > DEAD) & (states < 4)
                found.append((at[hit], states[hit]))
                live = states >= 4
                at, states, reads = at[live], states[live], reads[live] + 1
            hits, kind = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
            if not len(hits):
                continue
            text = np.searchsorted(limits, hits, "right") - 1
            quotes = np.concatenate([[0], np.cumsum(np.isin(points, quote_marks))])
            before = quotes[hits] - quotes[np.maximum(hits - CONTEXT, limits[text])]
            after = quotes[np.minimum(hits + CONTEXT, limits[text + 1])] - quotes[hits]
            np.add.at(out, (row + text, kind - 1 + 3 * ((before > 0) & (after > 0))), 1)
        return np.log1p(out)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    automaton: Automaton
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _logistic(features @ self.weights[1:] + self.weights[0])


def _stems(size: int) -> Column:
    """The first letters of each longer word, marked with an asterisk."""
    return F.transform(F.filter("words", lambda w: F.length(w) > size), lambda w: F.concat(F.substring(w, 1, size), F.lit("*")))


def _entries(docs: DataFrame) -> tuple[list[str], list[str]]:
    """Lexicon words and stems from ``docs`` (id, text, toxic).

    Texts with the same three longest words count once, so that copies of one toxic text don't make
    all its words look toxic. Among entries that begin alike, each must explain documents that
    no better one does.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = [_stems(n) for n in STEMS]
    longest = F.slice(F.sort_array(F.transform("words", lambda w: F.struct(F.length(w), w)), asc=False), 1, 3)
    single = docs.withColumn("words", F.filter(words, lambda w: F.length(w) > 2)).withColumn("longest", longest).dropDuplicates(["longest", "toxic"])
    terms = single.select(
        "id", "toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term"))
    toxic = F.col("toxic") == 1
    found = (terms.groupBy("term").agg(F.count(F.when(toxic, 1)).alias("bad"), F.count("*").alias("n"), F.collect_list(F.when(toxic, F.col("id"))).alias("ids"))
             .where((F.col("bad") >= MIN_DOCUMENTS) & (F.col("bad") >= MIN_PURITY * F.col("n"))).collect())
    families: dict[str, dict[str, tuple[set, int]]] = {}
    for r in sorted(found, key=lambda r: r.term):
        families.setdefault(r.term[:min(STEMS)], {})[r.term] = (set(r.ids), r.n - r.bad)
    chosen = []
    for left in families.values():
        while left:
            best = max(len(ids) for ids, _ in left.values())
            # Of terms that explain about as much, a whole word says more than a stem, and a longer one more than a shorter.
            term = max((t for t, (ids, _) in left.items() if len(ids) >= 0.95 * best), key=lambda t: (t[-1] != "*", len(t), t))
            chosen.append(term)
            rest = {t: (ids - left[term][0], clean) for t, (ids, clean) in left.items()}
            left = {t: (ids, clean) for t, (ids, clean) in rest.items() if len(ids) >= max(MIN_DOCUMENTS, MIN_PURITY * (len(ids) + clean))}
    return [t for t in chosen if t[-1] != "*"], [t[:-1] for t in chosen if t[-1] == "*"]


def _regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near the weights that are assumed without data."""
    prior = np.array([-6.0, 14, 14, 14, 4, 4, 4])
    strength = np.array([5.0, *[0.05] * 6])
    x, w = np.column_stack([np.ones(len(x)), x]), prior.copy()
    loss = lambda w: np.logaddexp(0, x @ w).sum() - y @ (x @ w) + strength @ (w - prior) ** 2 / 2
    for _ in range(40):
        p = _logistic(x @ w)
        slope = x.T @ (p - y) + strength * (w - prior)
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(strength), slope)
        # Newton steps can overshoot where probabilities are near 0 or 1.
        while np.abs(move).max() > 1e-6 and loss(w - move) > loss(w):
            move /= 2
        w -= move
    return w


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit lexicon and weights to the texts of ``docs`` with a toxic label 0 or 1 in ``labels``.

    Of more than SAMPLE labelled documents, those with the lowest hash of their doc_id are
    used. Rows without label, doc_id or text teach nothing; a doc_id with several labels is
    toxic if one says so. Without labels the model has no lexicon and scores all texts low.
    """
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    # The sample is bounded, so it can go to every task.
    sample = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(known.withColumnRenamed("doc_id", "id")), "id").where("text is not null")
    automaton = Automaton.build(*_entries(sample))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(automaton.features(texts)), pa.list_(pa.float64()))

    rows = sample.select("toxic", features("text").alias("x")).collect()
    x = np.array([r.x for r in rows]).reshape(-1, 6)
    return Model(automaton, _regression(x, np.array([r.toxic for r in rows], float)))


def toxicity(model: Model, text: str = "text") -> Column:
    """The probability (0 to 1) that a whole text is toxic; null and empty texts have the lowest."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(model.automaton.features(texts)))

    return score(text)


def _learnt_on(spark: SparkSession, folder: str, docs: DataFrame) -> Model:
    labels = read(spark, folder, "labels")
    return learn(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the labels of about two in three."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"),
                         toxicity(_learnt_on(spark, folder, docs)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` whose text scores below THRESHOLD, with their columns."""
    name = free_name(docs, "toxicity")
    return docs.withColumn(name, toxicity(_learnt_on(spark, folder, docs))).where(F.col(name) < THRESHOLD).drop(name)
