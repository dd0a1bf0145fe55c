"""Document log-likelihood under a small gated recurrent language model.

Words are counted over the whole training corpus. Those with a given share of all tokens form the
network's vocabulary, dealt into classes of near-equal frequency mass, so that predicting a word costs
one softmax over the classes and one within the class instead of one over all words. All
other words share the network's unknown word; which of them it was is scored by their
smoothed share of the remaining tokens, so the score is a probability over whole texts.

The network reads many documents side by side. Its state carries over from one window of
words to the next until a document ends, so the likelihood covers complete documents, while
gradients stop at the window's start.

All training texts are learnt from, once. They are dealt into rounds; in each, every task goes on from
the same network with its own texts, and the weights are then averaged by numbers of tokens.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthwise.llm import flat_text
from lengthwise.llm.tables import read, stored

END, UNKNOWN = 0, 1        # ids of the end of a text and of all words outside the vocabulary
END_HASH = np.uint64(1)    # the end's hash among the word counts
UNITS, CLASSES = 24, 48    # a large vocabulary has more classes
SHARE = 2e-5               # words with this share of all tokens are known to the network one by one: 50,000 at most
LISTED = 200_000           # most frequent words whose counts every task holds; the others are joined
ROUNDS = 3                 # times that the tasks' weights are averaged
TASK_TOKENS = 2_000_000    # tokens that a task learns from in a round
WINDOW, LANES, TRAIN_LANES = 32, 512, 128
LANE_TOKENS = 2_000        # a training lane is at least this long, so that few texts still give many steps
RATE, LAST_RATE = 0.01, 0.001  # size of the first and last Adam steps
PORTION_BYTES = 12 << 20   # text that a task turns into tokens at once
BLOCK, FAN_IN = 1 << 16, 64    # weights are added up in blocks of so many numbers, from so many tasks at a time


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _choice(logits: np.ndarray, chosen: np.ndarray, slopes: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of the chosen column of each row, and on demand the loss's slopes by ``logits``."""
    # Within these limits neither a sum nor a share leaves the range of 32-bit numbers.
    np.clip(logits, -40, 40, out=logits)
    rows = np.arange(len(chosen))
    own = logits[rows, chosen]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    if not slopes:
        return own - np.log(total), None
    logits /= total[:, None]
    logits[rows, chosen] -= 1
    return own - np.log(total), logits


@dataclass
class Lanes:
    """Documents dealt onto parallel lanes of near-equal length, one after another on each."""

    order: np.ndarray    # indices of all tokens, lane by lane
    first: np.ndarray    # for each of them, whether it begins a document
    starts: np.ndarray   # where each lane begins in ``order``; the longest lane comes first
    lengths: np.ndarray

    @classmethod
    def deal(cls, bounds: np.ndarray, wanted: int) -> "Lanes":
        """``bounds`` are the documents' limits in a flat array of tokens; none is empty."""
        sizes = np.diff(bounds)
        loads = [(0, k, []) for k in range(max(1, min(wanted, len(sizes))))]
        for d in np.argsort(-sizes, kind="stable").tolist():
            load, k, held = loads[0]
            held.append(d)
            heapq.heapreplace(loads, (load + int(sizes[d]), k, held))
        loads.sort(key=lambda x: (-x[0], x[1]))
        docs = np.array([d for _, _, held in loads for d in held], np.int64)
        ends = np.cumsum(sizes[docs])
        begins = ends - sizes[docs]
        total = int(ends[-1]) if len(ends) else 0
        first = np.zeros(total, bool)
        first[begins] = True
        lengths = np.array([x[0] for x in loads])
        return cls(np.arange(total) + np.repeat(bounds[docs] - begins, sizes[docs]), first, np.cumsum(lengths) - lengths, lengths)

    def windows(self):
        """Token indices, first marks and live marks (steps x lanes) of each window. Lanes that
        have ended are left out."""
        for t in range(0, int(self.lengths[0]), WINDOW):
            open_lanes = int(np.searchsorted(-self.lengths, -t))
            steps = np.arange(t, min(t + WINDOW, int(self.lengths[0])))[:, None]
            live = steps < self.lengths[:open_lanes]
            at = np.where(live, self.starts[:open_lanes] + steps, 0)
            yield self.order[at], self.first[at], live


@dataclass
class Network:
    """Gated recurrent units over word embeddings, with a class-factored output."""

    weights: dict[str, np.ndarray]
    word_class: np.ndarray   # class of each word
    word_place: np.ndarray   # its place within the class
    class_size: np.ndarray   # words of each class

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 7) -> "Network":
        """Small random weights, and output biases that give each word its share of ``counts``."""
        rng, classes = np.random.default_rng(seed), max(CLASSES, math.isqrt(len(counts)))
        share = np.maximum(counts, 0.5) / np.maximum(counts, 0.5).sum()
        # Words sorted by frequency fill classes of equal mass, but none larger than `width`.
        width = max(2, 2 * math.ceil(len(counts) / classes))
        order, word_class, word_place = np.argsort(-share, kind="stable"), np.zeros(len(counts), int), np.zeros(len(counts), int)
        current, place, mass = 0, 0, 0.0
        for left, w in zip(range(len(counts), 0, -1), order):
            full = place == width or mass >= 1 / classes
            if full and current < classes - 1 and place and left <= (classes - 1 - current) * width:
                current, place, mass = current + 1, 0, 0.0
            word_class[w], word_place[w] = current, place
            place, mass = place + 1, mass + share[w]
        width = int(word_place.max()) + 1
        class_share = np.bincount(word_class, share, classes)
        inner = np.full((classes, width), -30.0)
        inner[word_class, word_place] = np.log(share / class_share[word_class])
        small = lambda *shape: rng.normal(0, 0.1, shape)
        weights = {"embed": small(len(counts), UNITS), "input": small(UNITS, 3 * UNITS), "state": small(UNITS, 3 * UNITS),
                   "gate": np.zeros(3 * UNITS), "class": small(UNITS, classes), "class_bias": np.log(np.maximum(class_share, 1e-12)),
                   "inner": small(classes, UNITS, width), "inner_bias": inner}
        return cls({k: v.astype(np.float32) for k, v in weights.items()}, word_class, word_place, np.bincount(word_class, minlength=classes))

    def forward(self, words: np.ndarray, first: np.ndarray, state: np.ndarray, trace: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States before each word of a window (steps x lanes), and the state after it.

        At a document's first word the state starts from zero. ``trace`` collects what the
        gradients need.
        """
        w, out = self.weights, np.empty((*words.shape, UNITS), np.float32)
        kinds, place = np.unique(words, return_inverse=True)
        inputs = (w["embed"][kinds] @ w["input"] + w["gate"])[place.reshape(words.shape)]
        going = (~first).astype(np.float32)[:, :, None]
        gates, parts = np.empty((*words.shape, 3 * UNITS), np.float32), np.empty_like(out)
        for t in range(len(words)):
            np.multiply(state, going[t], out=out[t])
            h, gate = out[t] @ w["state"], gates[t]
            gate[:, :2 * UNITS] = _sigmoid(inputs[t, :, :2 * UNITS] + h[:, :2 * UNITS])
            parts[t] = h[:, 2 * UNITS:]
            gate[:, 2 * UNITS:] = np.tanh(inputs[t, :, 2 * UNITS:] + gate[:, UNITS:2 * UNITS] * parts[t])
            state = gate[:, 2 * UNITS:] + gate[:, :UNITS] * (out[t] - gate[:, 2 * UNITS:])
        if trace is not None:
            trace |= {"kinds": kinds, "place": place.ravel(), "going": going, "gates": gates, "parts": parts}
        return out, state

    def log_probability(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability in the state before it."""
        return self._output(states, words, None)

    def _output(self, states: np.ndarray, words: np.ndarray, gradient: dict | None) -> np.ndarray:
        w, classes, places = self.weights, self.word_class[words], self.word_place[words]
        out, rest = _choice(states @ w["class"] + w["class_bias"], classes, gradient is not None)
        order = np.argsort(classes, kind="stable")
        found, limits = np.unique(classes[order], return_index=True)
        limits = np.append(limits, len(order))
        if gradient is not None:
            gradient["class"], gradient["class_bias"] = (..., states.T @ rest), (..., rest.sum(0))
            gradient["states"] = rest @ w["class"].T
            inner, bias = np.zeros((len(found), *w["inner"].shape[1:]), np.float32), np.zeros((len(found), w["inner"].shape[2]), np.float32)
            gradient["inner"], gradient["inner_bias"] = (found, inner), (found, bias)
        for k, c in enumerate(found.tolist()):
            rows, size = order[limits[k]:limits[k + 1]], self.class_size[c]
            if size == 1:  # the class alone tells the word
                continue
            here, weights = states[rows], w["inner"][c, :, :size]
            logs, rest = _choice(here @ weights + w["inner_bias"][c, :size], places[rows], gradient is not None)
            out[rows] += logs
            if gradient is not None:
                inner[k, :, :size], bias[k, :size] = here.T @ rest, rest.sum(0)
                gradient["states"][rows] += rest @ weights.T
        return out

    def gradients(self, words: np.ndarray, first: np.ndarray, live: np.ndarray, state: np.ndarray) -> tuple[float, dict, np.ndarray]:
        """Loss and gradients over one window, by backpropagation that stops at its start.

        Each gradient comes with the rows of the weights that it belongs to: only words and
        classes that occur in the window have any.
        """
        w, trace = self.weights, {}
        states, after = self.forward(words, first, state, trace)
        grad: dict[str, tuple] = {}
        loss = -self._output(states[live], words[live], grad).sum()
        outside = np.zeros_like(states)
        outside[live] = grad.pop("states")
        gates, parts, going = trace["gates"], trace["parts"], trace["going"]
        update, reset, new = gates[..., :UNITS], gates[..., UNITS:2 * UNITS], gates[..., 2 * UNITS:]
        # What each gate's input passes back, for a gradient of one.
        slope = np.concatenate([(states - new) * update * (1 - update), parts * reset * (1 - reset), (1 - update) * (1 - new * new)], 2)
        to_inputs, to_h, back, turned = np.empty_like(gates), np.empty_like(gates), np.zeros_like(after), np.ascontiguousarray(w["state"].T)
        for t in range(len(words) - 1, -1, -1):
            d, h = to_inputs[t], to_h[t]
            np.multiply(back, slope[t, :, :UNITS], out=d[:, :UNITS])
            np.multiply(back, slope[t, :, 2 * UNITS:], out=d[:, 2 * UNITS:])
            np.multiply(d[:, 2 * UNITS:], slope[t, :, UNITS:2 * UNITS], out=d[:, UNITS:2 * UNITS])
            h[:, :2 * UNITS] = d[:, :2 * UNITS]
            np.multiply(d[:, 2 * UNITS:], reset[t], out=h[:, 2 * UNITS:])
            back = (back * update[t] + h @ turned + outside[t]) * going[t]
        flat, kinds = to_inputs.reshape(-1, 3 * UNITS), trace["kinds"]
        order = np.argsort(trace["place"], kind="stable")
        by_word = np.add.reduceat(flat[order], np.searchsorted(trace["place"][order], np.arange(len(kinds))))
        grad |= {"state": (..., states.reshape(-1, UNITS).T @ to_h.reshape(-1, 3 * UNITS)), "gate": (..., flat.sum(0)),
                 "input": (..., w["embed"][kinds].T @ by_word), "embed": (kinds, by_word @ w["input"].T)}
        return float(loss), grad, after


class Fitter:
    """Fits a network by Adam steps, one for each window; the steps' memory lasts over all calls.

    Their size goes from the first to the second of ``rates`` over ``expected`` tokens.
    ``square`` holds the mean squared slopes of an earlier fit, if there was one.
    """

    def __init__(self, net: Network, rates: tuple[float, float] = (RATE, LAST_RATE), expected: float = 1, square: dict | None = None):
        self.net, self.rates, self.expected = net, rates, max(expected, 1)
        self.step, self.seen = 0, 0
        self.mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
        self.resumed = square is not None
        self.square = {k: square[k].copy() if self.resumed else np.zeros_like(v) for k, v in net.weights.items()}

    def _filled(self) -> float:
        """The part of the mean squared slopes that steps have filled, as these start from zero."""
        return 1.0 if self.resumed else 1 - 0.99 ** self.step

    def mean_squares(self) -> list[np.ndarray]:
        return [v / np.float32(self._filled()) for v in self.square.values()]

    def fit(self, words: np.ndarray, bounds: np.ndarray) -> None:
        """Go once through documents of word ids; none may be empty."""
        if not len(words):
            return
        dealt = Lanes.deal(bounds, min(TRAIN_LANES, math.ceil(len(words) / LANE_TOKENS)))
        state = np.zeros((len(dealt.lengths), UNITS), np.float32)
        for index, first, live in dealt.windows():
            _, grad, state = self.net.gradients(words[index], first, live, state[:index.shape[1]])
            self.step += 1
            rate = self.rates[0] + (self.rates[1] - self.rates[0]) * min(1, self.seen / self.expected)
            size = rate * math.sqrt(self._filled()) / (1 - 0.9 ** self.step)
            share = 1 / int(live.sum())
            self.seen += int(live.sum())
            for k, (rows, g) in grad.items():
                g *= share
                mean, square = self.mean[k][rows], self.square[k][rows]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                self.net.weights[k][rows] -= size * mean / (np.sqrt(square) + 1e-6)
                if rows is not ...:
                    self.mean[k][rows], self.square[k][rows] = mean, square


def log_likelihoods(net: Network, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each complete document of word ids; none may be empty."""
    if not len(words):
        return np.zeros(0)
    out, dealt = np.zeros(len(words)), Lanes.deal(bounds, LANES)
    state = np.zeros((len(dealt.lengths), UNITS), np.float32)
    for index, first, live in dealt.windows():
        states, state = net.forward(words[index], first, state[:index.shape[1]])
        at = index[live]
        out[at] = net.log_probability(states[live], words[at])
    return np.add.reduceat(out, bounds[:-1])


def _counts(batches):
    """Arrow batches of one text column to the distinct words of each slice with their counts."""
    for batch in batches:
        for _, data, offsets in flat_text.slices(batch.column(0)):
            hashes, _ = flat_text.words(data, offsets)
            found, n = np.unique(hashes, return_counts=True)
            found, n = np.append(found, END_HASH), np.append(n, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and the texts' bounds."""
    parts, sizes = [], [np.zeros(1, np.int64)]
    for _, data, offsets in flat_text.slices(texts):
        hashes, bounds = flat_text.words(data, offsets)
        parts.append(np.insert(hashes, bounds[1:], END_HASH))
        sizes.append(np.diff(bounds) + 1)
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.cumsum(np.concatenate(sizes))


@dataclass
class Listed:
    """The most frequent words by hash, with their counts and their ids in the network."""

    hashes: np.ndarray
    counts: np.ndarray
    ids: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word in the list, and whether it is there."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


def portions(texts: pa.Array):
    """Consecutive parts of a text column of about PORTION_BYTES each."""
    for row, _, offsets in flat_text.slices(texts, PORTION_BYTES):
        yield texts.slice(row, len(offsets) - 1)


def _fitted(listed: Listed, net: Network, rates: tuple[float, float], expected: float, square: dict | None):
    """Fits ``net`` further on all texts of a partition; gives the
    weights and their mean squared slopes in blocks, and the number of tokens."""
    def run(batches):
        own = Network({k: v.copy() for k, v in net.weights.items()}, net.word_class, net.word_place, net.class_size)
        fitter = Fitter(own, rates, expected, square)
        for batch in batches:
            for texts in portions(batch.column(0)):
                hashes, bounds = tokens(texts)
                at, there = listed.find(hashes)
                fitter.fit(np.where(there, listed.ids[at], UNKNOWN), bounds)
        if fitter.seen:
            flat = np.concatenate([v.ravel() for v in [*own.weights.values(), *fitter.mean_squares()]])
            for block, start in enumerate(range(0, len(flat), BLOCK)):
                yield pa.RecordBatch.from_pylist([{"block": block, "task": TaskContext.get().partitionId(), "n": fitter.seen,
                                                   "weights": flat[start:start + BLOCK].tobytes()}], AVERAGED)
    return run


AVERAGED = pa.schema([("block", pa.int32()), ("task", pa.int32()), ("n", pa.int64()), ("weights", pa.binary())])


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    """One block's weights from several tasks, averaged by their numbers of tokens."""
    total = sum(n * np.frombuffer(w, np.float32).astype(np.float64) for n, w in zip(rows["n"].tolist(), rows["weights"]))
    n = int(rows["n"].sum())
    return pd.DataFrame({"block": rows["block"].iloc[:1], "task": rows["task"].iloc[:1], "n": n, "weights": [(total / n).astype(np.float32).tobytes()]})


def train(texts: DataFrame, listed: Listed, shares: np.ndarray, n_tokens: int) -> tuple[Network, int]:
    """The network fitted on all ``texts`` (one column), and the number of tokens it learnt from."""
    net, square, learnt = Network.start(shares), None, 0
    tasks = math.ceil(n_tokens / (ROUNDS * TASK_TOKENS)) or 1
    rates = np.linspace(RATE, LAST_RATE, ROUNDS + 1).tolist()
    for turn in range(ROUNDS):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).coalesce(tasks)
        run = _fitted(listed, net, (rates[turn], rates[turn + 1]), n_tokens / (ROUNDS * tasks), square)
        schema = "block int, task int, n long, weights binary"
        blocks, left = part.mapInArrow(run, schema), tasks
        while left > 1:
            left = math.ceil(left / FAN_IN)
            blocks = blocks.withColumn("task", F.floor(F.col("task") / FAN_IN).cast("int")).groupBy("block", "task").applyInPandas(_average, schema)
        # One network comes to the driver, whose size SHARE bounds.
        rows = sorted(blocks.collect(), key=lambda r: r.block)
        if rows:
            flat = np.frombuffer(b"".join(r.weights for r in rows), np.float32).reshape(2, -1)
            limits = np.cumsum([v.size for v in net.weights.values()])[:-1]
            net.weights, square = ({k: x.reshape(v.shape) for (k, v), x in zip(net.weights.items(), np.split(half, limits))} for half in flat)
            learnt += rows[0].n
    return net, learnt


def _scored(listed: Listed, net: Network):
    """Arrow batches of (row, text) to what the listed words give, and the other words' counts."""
    def run(batches):
        for batch in batches:
            done = 0
            for texts in portions(batch.column(1)):
                yield part(batch.column(0).slice(done, len(texts)), texts)
                done += len(texts)

    def part(rows, texts):
        hashes, bounds = tokens(texts)
        at, there = listed.find(hashes)
        ids = np.where(there, listed.ids[at], UNKNOWN)
        logs = np.where(there, np.log10(listed.counts[at] + 1.0), 0)
        total = lambda x: np.add.reduceat(x, bounds[:-1])
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))[~there]
        # Equal words of one text become neighbours.
        other = hashes[~there]
        order = np.lexsort((other, row))
        row, other = row[order], other[order]
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (other[1:] != other[:-1]))) if len(row) else np.zeros(0, int)
        limits = np.searchsorted(row[new], np.arange(len(texts) + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(other[new].view(np.int64)), pa.array(np.diff(np.append(new, len(row))).astype(np.int32))], ["word", "n"])
        return pa.RecordBatch.from_arrays([
            rows, pa.array(np.diff(bounds)), pa.array(total(there.astype(np.int64))), pa.array(total(logs)),
            pa.array(total((ids == UNKNOWN).astype(np.int64))), pa.array(total(np.where(ids == UNKNOWN, logs, 0))),
            pa.array(log_likelihoods(net, ids, bounds) / math.log(10)), pa.ListArray.from_arrays(limits, pairs),
        ], ["row", "n_tokens", "n_known", "logs", "n_unknown", "unknown_logs", "network", "others"])
    return run


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """Log-probabilities of all whole texts under a model learnt from those not ``held_out``.

    ``docs`` has doc_id and text; ``held_out`` is a boolean Column over them. A text's tokens
    are its lower-cased words and one end. Returns, per input row: doc_id, held_out, n_tokens,
    n_known (tokens that the training texts contain), train_tokens, base_score (log10
    probability by add-one word counts) and score (log10 probability by the network).

    Every training text is counted, and the network's weights are fitted on all of them. Null and empty texts consist of the
    end alone; repeated rows get equal scores; without training texts every word is new.
    """
    rows = docs.select(F.col("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = rows.where("not held_out").select("text")
    counts = stored(texts.mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "lm")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(LISTED).toArrow()
    hashes, number = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    if not len(hashes):
        hashes, number = np.array([END_HASH]), np.zeros(1, np.int64)
    ids = np.full(len(hashes), UNKNOWN)
    own = np.flatnonzero(hashes != END_HASH)
    own = own[number[own] >= SHARE * n_tokens]
    ids[own], ids[hashes == END_HASH] = np.arange(2, len(own) + 2), END
    known = ids != UNKNOWN
    shares = np.zeros(len(own) + 2)
    shares[ids[known]] = number[known]
    shares[UNKNOWN] = n_tokens - number[known].sum()
    order = np.argsort(hashes)
    listed = Listed(hashes[order], number[order], ids[order])

    net, _ = train(texts, listed, shares, n_tokens)

    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    scored = stored(numbered.select(F.struct("row", "doc_id", "held_out").alias("row"), "text").mapInArrow(
        _scored(listed, net), f"row struct<row:long,doc_id:{dict(rows.dtypes)['doc_id']},held_out:boolean>, n_tokens long, n_known long, logs double, "
        "n_unknown long, unknown_logs double, network double, others array<struct<word:long,n:int>>"), "lm")
    # Words outside the list are looked up by a join; those that no training text has add nothing.
    others = (scored.select(F.col("row.row").alias("row"), F.inline("others").alias("word", "times")).join(counts, "word")
              .groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    outside = math.log10(shares[UNKNOWN] + n_words - int((number[known] > 0).sum()) + 1)
    more = F.coalesce("more", F.lit(0.0))
    return scored.withColumn("id", F.col("row.row")).join(others.withColumnRenamed("row", "id"), "id", "left").select(
        "row.doc_id", "row.held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * math.log10(n_tokens + n_words + 1)).alias("base_score"),
        (F.col("network") + F.col("unknown_logs") + more - F.col("n_unknown") * outside).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; one in seven, by the checksum of its doc_id, is held out."""
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_documents(read(spark, folder, "documents"), part == 2)
