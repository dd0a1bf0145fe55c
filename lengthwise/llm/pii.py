"""Personal data in texts: fixed patterns, and a conditional random field that adds what they miss.

Four patterns find email addresses, IP addresses, card numbers and phone numbers. Texts they
have marked are a labelled table for a linear-chain conditional random field, which sees only
the shapes of words and their neighbours, not their letters, and so also recognises data in
forms that the patterns don't allow.

Nearly every word of ordinary text is outside any span whatever its neighbours are. That
follows from the weights, so the best tag sequence is searched only in the short runs of
words between such words, many runs side by side.
"""

from __future__ import annotations

import pickle
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthwise.llm import flat_text
from lengthwise.llm.tables import free_name, lowest_hashes, read

KINDS = ("email", "ip", "card", "phone")
TRAIN_DOCUMENTS = 3_000  # texts with digits or @ that the field is fitted on, at most
CHUNK = 40               # words in a training sequence
SHAPES = 1 << 12         # hash slots for word shapes
LOOKS = 16               # coarse looks of a word: digits it holds, with or without @

# Possessive runs and the look-behinds keep each search linear in the text's length.
_LOCAL = r"[A-Za-z0-9._%+-]"
_ADDRESS = _LOCAL + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
EMAIL, EMAIL_HERE = re.compile(rf"(?<!{_LOCAL})" + _ADDRESS), re.compile(_ADDRESS)
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, at = [], 0
    # A new address may begin in the middle of a run, but only where the last one ended.
    while match := (EMAIL_HERE.match(text, at) if found else None) or EMAIL.search(text, at):
        found.append(match.span())
        at = match.end()
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all pattern matches, in order; ends are exclusive."""
    found = [(a, b, 0) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(m.start(), m.end(), 1) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), m.end(), 2))
        found += [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


_KIND_OF_BYTE = np.arange(256, dtype=np.uint8)
_KIND_OF_BYTE[65:91], _KIND_OF_BYTE[97:123], _KIND_OF_BYTE[48:58], _KIND_OF_BYTE[128:] = 65, 97, 48, 97


def word_looks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's shape slot and its coarse look.

    A shape writes capitals, small letters and digits as one sign each, and runs of more than
    three equal signs as three.
    """
    kinds = _KIND_OF_BYTE[data]
    same = np.append(False, kinds[1:] == kinds[:-1])
    kept = ~(same & np.roll(same, 1) & np.roll(same, 2))
    # Runs are cut per word, so that a word's shape doesn't depend on the one before.
    inner = np.minimum(starts[:, None] + np.arange(3), len(data) - 1)
    kept[inner] = True
    places = np.concatenate([[0], np.cumsum(kept)])
    shapes = flat_text.word_hashes(kinds[kept], places[starts], places[ends])
    digits = np.concatenate([[0], np.cumsum(kinds == 48)])
    at = np.concatenate([[0], np.cumsum(kinds == 64)])
    count = np.searchsorted([1, 2, 4, 7, 10, 14, 20], digits[ends] - digits[starts], "right")
    return (shapes % SHAPES).astype(np.int64), count + 8 * (at[ends] > at[starts])


@dataclass
class Field:
    """A linear-chain conditional random field with tag 0 outside and one tag for each kind."""

    shape: np.ndarray
    before: np.ndarray
    after: np.ndarray
    step: np.ndarray

    @classmethod
    def empty(cls) -> "Field":
        tags = len(KINDS) + 1
        return cls(np.zeros((SHAPES, tags)), np.zeros((LOOKS + 1, tags)), np.zeros((LOOKS + 1, tags)), np.zeros((tags, tags)))

    def emissions(self, shapes: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return self.shape[shapes] + self.before[before] + self.after[after]

    def surely_outside(self, scores: np.ndarray) -> np.ndarray:
        """Words for which no tags around them make another tag than 0 the better choice."""
        gain = (self.step - self.step[:, :1]).max(0) + (self.step - self.step[:1]).max(1)
        return (scores[:, :1] - scores >= gain)[:, 1:].all(1)

    def best_tags(self, scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Viterbi decoding of many runs of words side by side; a run is enclosed by tag 0."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        tags = np.zeros(len(scores), np.int8)
        if not len(sizes):
            return tags
        best = scores[starts] + self.step[0]
        final, came = best.copy(), []
        for t in range(1, int(sizes[0])):
            n = int(np.searchsorted(-sizes, -t))  # runs with more than t words
            ways = best[:n, :, None] + self.step
            came.append(ways.argmax(1).astype(np.int8))
            best = ways.max(1) + scores[starts[:n] + t]
            final[:n] = best
        tag = (final + self.step[:, 0]).argmax(1)
        for t in range(int(sizes[0]) - 1, -1, -1):
            n = int(np.searchsorted(-sizes, -t))
            tags[starts[:n] + t] = tag[:n]
            if t:
                tag[:n] = came[t - 1][np.arange(n), tag[:n]]
        return tags


def _neighbours(looks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The look of the word before and after each word; LOOKS at a text's border."""
    before, after = np.append(LOOKS, looks[:-1]), np.append(looks[1:], LOOKS)
    inner = bounds[:-1][np.diff(bounds) > 0]
    before[inner] = LOOKS
    after[bounds[1:][np.diff(bounds) > 0] - 1] = LOOKS
    return before, after


def fit(texts: pa.Array, rounds: int = 60) -> Field:
    """Fit a field to texts labelled by :func:`pattern_spans`, by gradient steps on the likelihood."""
    field, rows = Field.empty(), []
    for first, data, offsets in flat_text.slices(texts):
        starts, ends = flat_text.word_spans(data, offsets)
        if not len(starts):
            continue
        bounds = np.searchsorted(starts, offsets)
        shapes, looks = word_looks(data, starts, ends)
        before, after = _neighbours(looks, bounds)
        tags = np.zeros(len(starts), np.int64)
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        for d in range(len(offsets) - 1):
            origin = np.searchsorted(heads, offsets[d])
            for a, b, kind in pattern_spans(texts[first + d].as_py() or ""):
                from_byte, to_byte = heads[origin + a], heads[origin + b - 1]
                low = max(np.searchsorted(ends, from_byte, "right"), bounds[d])
                tags[low:np.searchsorted(starts, to_byte, "right")] = kind + 1
        # Only sequences with a digit or @ somewhere teach more than that plain words are outside.
        for d in range(len(offsets) - 1):
            for a in range(bounds[d], bounds[d + 1], CHUNK):
                part = slice(a, min(a + CHUNK, bounds[d + 1]))
                if looks[part].any():
                    pad = lambda x, fill: np.pad(x[part], (0, CHUNK - (part.stop - a)), constant_values=fill)
                    rows.append([pad(shapes, 0), pad(before, 0), pad(after, 0), pad(tags, -1)])
    if not rows:
        field.shape[:, 0] = 1
        return field
    shapes, before, after, tags = np.array(rows).transpose(1, 2, 0)
    live = tags >= 0
    weights = [field.shape, field.before, field.after, field.step]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    truth = np.eye(len(KINDS) + 1)[np.maximum(tags, 0)] * live[..., None]
    for turn in range(1, rounds + 1):
        scores = field.emissions(shapes, before, after)
        share, steps = _marginals(scores, field.step, live)
        error = share - truth
        grad = [np.zeros_like(w) for w in weights]
        for g, ids in zip(grad, (shapes, before, after)):
            np.add.at(g, ids[live], error[live])
        followed = live[1:]
        np.subtract.at(steps, (np.maximum(tags[:-1], 0)[followed], np.maximum(tags[1:], 0)[followed]), 1)
        grad[3] = steps
        for k, w in enumerate(weights):
            g = grad[k] + 0.05 * w
            means[k] += 0.1 * (g - means[k])
            squares[k] += 0.01 * (g * g - squares[k])
            w -= 0.3 * means[k] / (1 - 0.9 ** turn) / (np.sqrt(squares[k] / (1 - 0.99 ** turn)) + 1e-8)
    unseen = np.setdiff1d(np.arange(SHAPES), shapes[live])
    field.shape[unseen, 0] += 2  # a shape never met is more likely outside
    return field


def _marginals(scores: np.ndarray, step: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities by the forward-backward algorithm (steps x sequences x tags), and the
    expected count of each pair of neighbouring tags."""
    local, move = np.exp(scores - scores.max(2, keepdims=True)), np.exp(step)
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0] / local[0].sum(1, keepdims=True)
    for t in range(1, len(local)):
        ahead[t] = (ahead[t - 1] @ move) * local[t]
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    for t in range(len(local) - 2, -1, -1):
        back[t] = np.where(live[t + 1][:, None], (local[t + 1] * back[t + 1]) @ move.T, 1)
        back[t] /= back[t].sum(1, keepdims=True)
    share = ahead * back
    share *= live[..., None] / share.sum(2, keepdims=True)
    pairs = np.zeros_like(step)
    for t in range(len(local) - 1):
        both = ahead[t][:, :, None] * move * (local[t + 1] * back[t + 1])[:, None, :]
        pairs += (both * (live[t + 1] / both.sum((1, 2)))[:, None, None]).sum(0)
    return share, pairs


_TRIM = " \t\n\r\x0b\x0c.,;:!?\"'|<>[]{}"


def find_spans(field: Field, texts: pa.Array) -> list[tuple[list, list]]:
    """For each text, its pattern spans, and the field's spans that touch none of them."""
    out: list[tuple[list, list]] = []
    for first, data, offsets in flat_text.slices(texts):
        starts, ends = flat_text.word_spans(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        tags = np.zeros(0, np.int8)
        if len(starts):
            shapes, looks = word_looks(data, starts, ends)
            scores = field.emissions(shapes, *_neighbours(looks, bounds))
            open_words = ~field.surely_outside(scores)
            new = open_words & np.append(True, ~open_words[:-1])
            new[bounds[:-1][np.diff(bounds) > 0]] |= open_words[bounds[:-1][np.diff(bounds) > 0]]
            begins = np.flatnonzero(new)
            # A run lasts until the next word that is surely outside, or the next run.
            stops = np.append(np.flatnonzero(~open_words), len(starts))
            sizes = np.minimum(stops[np.searchsorted(stops, begins)], np.append(begins[1:], len(starts))) - begins
            tags = field.best_tags(scores, begins, sizes)
        marked = np.add.reduceat(np.append(tags > 0, False), bounds[:-1]) * (np.diff(bounds) > 0)
        for d in range(len(offsets) - 1):
            text = texts[first + d].as_py() or ""
            base, more = pattern_spans(text), []
            if marked[d]:
                at = bounds[d] + np.flatnonzero(tags[bounds[d]:bounds[d + 1]])
                for run in np.split(at, np.flatnonzero((np.diff(at) > 1) | (np.diff(tags[at]) != 0)) + 1):
                    a = len(data[offsets[d]:starts[run[0]]].tobytes().decode())
                    b = a + len(data[starts[run[0]]:ends[run[-1]]].tobytes().decode())
                    found = text[a:b]
                    a, b = a + len(found) - len(found.lstrip(_TRIM)), b - len(found) + len(found.rstrip(_TRIM))
                    if a < b and not any(x < b and a < y for x, y, _ in base):
                        more.append((a, b, int(tags[run[0]]) - 1))
            out.append((base, more))
    return out


_SPAN = "array<struct<start:int,end:int,kind:string>>"


def learn(docs: DataFrame) -> Field:
    """Fit the field in one task, on the texts with digits or @ that have the lowest hashes."""
    def run(batches):
        texts = pa.chunked_array([b.column(0) for b in batches], pa.string()).combine_chunks()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts))])], ["field"])

    telling = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    sample = lowest_hashes(telling, TRAIN_DOCUMENTS, "doc_id").select("text")
    fitted = sample.mapInArrow(run, "field binary").first()
    return pickle.loads(fitted[0]) if fitted else fit(pa.array([], pa.string()))


def personal_data(field: Field, text: str = "text") -> Column:
    """A struct of two span lists for each whole text: ``base`` by pattern, ``added`` by the field.

    Spans are in code points with exclusive ends. Null and empty texts have none.
    """
    @F.arrow_udf(f"struct<base:{_SPAN},added:{_SPAN}>")
    def spans(texts: pa.Array) -> pa.Array:
        item = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        named = lambda found: [{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in found]
        found = find_spans(field, texts)
        return pa.StructArray.from_arrays([pa.array([named(x[k]) for x in found], item) for k in (0, 1)], ["base", "added"])

    return spans(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in all ``documents``."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(learn(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    place = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    order = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], place(s), s["end"], s["kind"])))
    text = lambda spans: F.array_join(F.transform(order(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(text(F.col("found.base")), 256).alias("base_sha256"),
                        text(F.concat("found.base", "found.added")).alias("spans"))


def masked(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with each span, or each group of overlapping ones, replaced by its kind in brackets."""
    parts, at = [], 0
    for a, b, kind in sorted(spans):
        if a >= at:
            parts += [text[at:a], f"[{KINDS[kind].upper()}]"]
        at = max(at, b)
    return "".join([*parts, text[at:]]) if parts else text


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; an ``n_chars`` column follows the new text."""
    field = learn(docs)

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py(), base + more) for t, (base, more) in zip(texts, find_spans(field, texts))], pa.string())

    name = free_name(docs, "masked")
    changed = docs.withColumn(name, mask("text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col(name) == F.col("text"), F.col("n_chars")).otherwise(F.length(name)).cast(docs.schema["n_chars"].dataType))
    return changed.withColumn("text", F.col(name)).drop(name)
