"""Operators on single texts against brute force, the tokenizers library, or held-out labels."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lengthwise.llm import archives, bpe, decontamination, lm, pii, quality, quotations, toxicity, url_filters
from tests.llm.conftest import sentence


def test_tokens_equal_the_library(odd, odd_rows):
    library = Tokenizer.from_file(bpe.default_path())
    rng = random.Random(5)
    parts = ["a", "th", "er", "ing", " ", "  ", "\n", "'s", "12", "é", "日", "🎵", "\x85", "\xa0", "-", "<|endoftext|>", "<|", "aaaa", "\x00"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert np.frombuffer(bpe.encode_text(text, bpe.default_path()), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids
    rows = bpe.decode(bpe.encode(odd)).collect()
    assert len(rows) == len(odd_rows) and all(r.decoded == (r.text or "") for r in rows)


def test_scores_are_probabilities_and_counts_are_exact(spark, odd, odd_rows, empty):
    rows = lm.score_documents(odd, F.col("doc_id") == 4).collect()
    assert len(rows) == len(odd_rows)
    words = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for r in odd_rows if r[0] != 4 for w in words(r[1]))
    total, kinds = sum(counts.values()), len(counts)
    texts = {r[0]: words(r[1]) for r in odd_rows}
    for r in rows:
        known = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(known), sum(w in counts for w in known), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in known))
        assert r.score < 0
    assert lm.score_documents(empty, F.lit(False)).count() == 0


def test_the_network_learns_from_all_texts(spark, monkeypatch):
    """5,000 made-up texts of three words and an end, of which 20 words are frequent."""
    learnt, train = [], lm.train
    monkeypatch.setattr(lm, "train", lambda *given: learnt.append(train(*given)) or learnt[0])
    monkeypatch.setattr(lm, "SHARE", 0.01)
    monkeypatch.setattr(lm, "TASK_TOKENS", 2_000)
    monkeypatch.setattr(lm, "FAN_IN", 2)
    docs = spark.range(5_000).selectExpr("id as doc_id", "concat_ws(' ', 'w' || id % 20, 'w' || (id + 1) % 20, 'x' || id) as text")
    lm.score_documents(docs, F.lit(False)).count()
    (net, n_tokens), = learnt
    assert n_tokens == 20_000 and len(net.weights["embed"]) == 22


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = lm.Network.start(np.ones(9))
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    words, first, live = rng.integers(0, 9, (5, 3)), np.zeros((5, 3), bool), np.ones((5, 3), bool)
    first[0], first[3, 1] = True, True
    start = np.zeros((3, lm.UNITS))
    _, grad, _ = net.gradients(words, first, live, start)
    for name in ("state", "input", "embed", "gate", "class", "inner", "inner_bias"):
        rows, found = grad[name]
        slopes = np.zeros_like(net.weights[name])
        slopes[rows] = found
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        losses = []
        for move in (1e-3, -1e-3):
            net.weights[name][at] += move
            losses.append(net.gradients(words, first, live, start)[0])
            net.weights[name][at] -= move
        assert slopes[at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.02)


def test_probabilities_of_all_words_sum_to_one():
    """Also after learning, and for words in classes of one and of many."""
    rng = np.random.default_rng(1)
    words = np.minimum(rng.geometric(0.02, 20_000), 299)
    net = lm.Network.start(np.bincount(words, minlength=300))
    start = lm.log_likelihoods(net, words[:999], np.array([0, 999]))
    lm.Fitter(net).fit(np.sort(words.reshape(-1, 100), 1).ravel(), np.arange(0, 20_001, 100))
    assert lm.log_likelihoods(net, words[:999], np.array([0, 999])) != start
    assert {1} < set(net.class_size.tolist())
    for state in rng.uniform(-1, 1, (5, lm.UNITS)).astype(np.float32):
        logs = net.log_probability(np.repeat(state[None], 300, 0), np.arange(300))
        assert np.exp(logs.astype(np.float64)).sum() == pytest.approx(1, abs=1e-4)


def test_quality_measures(odd, odd_rows, empty):
    rows = quality.judge(odd).collect()
    assert len(rows) == len(odd_rows)
    texts = {r[0]: r[1] or "" for r in odd_rows}
    for r in rows:
        words = texts[r.doc_id].split()
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.n_symbols == sum(texts[r.doc_id].count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
    assert {r.doc_id: r.n_dup_lines for r in rows}[13] == 2
    assert quality.judge(empty).count() == 0


def test_a_bad_host_takes_its_good_texts_along(spark):
    """Invented hosts: one fails in 45 of 50 texts, twenty in none, and a small one in its only text."""
    rows = [("bad", k % 10 == 0) for k in range(50)] + [(f"host{k % 20}", True) for k in range(1000)] + [("small", False)]
    docs = spark.createDataFrame([(i, sentence(i, 30) if good else "too short", host) for i, (host, good) in enumerate(rows)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert all(got[i].base_failed != good and got[i].kept == (good and host != "bad") for i, (host, good) in enumerate(rows))
    # The shrunk rate lies between the host's own and that of all.
    assert 46 / 1051 < got[0].failure_rate < 0.9 and got[50].failure_rate < 46 / 1051 < got[1050].failure_rate < 1


def test_toxicity_on_held_out_texts(spark, odd, empty):
    """The insults are invented words; one is misspelt in the texts that the model has not seen."""
    text = lambda i: sentence(i + 100, 40) + (f" {'grumblewort' if i % 4 else 'snarkle'} {sentence(i, 3)}" if i % 2 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(model).alias("score")).collect()}
    assert all((got[i] >= toxicity.THRESHOLD) == (i % 2 == 0) for i in range(200, 300))
    bare, misspelt, quoted = model.scores(model.automaton.features(pa.array(["", "so grumblwort it is", 'they said "grumblewort" to me'])))
    assert bare < quoted < toxicity.THRESHOLD <= misspelt
    assert odd.select(toxicity.toxicity(toxicity.learn(odd, labels.limit(0)))).count() == odd.count()


def test_matching_a_long_column_takes_little_memory():
    automaton = toxicity.Automaton.build(["scoundrel"], ["vill"])
    texts = pa.array(["a scoundrel and a villain " * 80] * 4_000)
    tracemalloc.start()
    try:
        found = automaton.features(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(found, [np.log1p([80, 80, 0, 0, 0, 0])])
    assert peak < 5 * texts.nbytes


def test_benchmark_passages(spark, odd, empty):
    items = [sentence(50, 40), sentence(51, 60), "short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    near = items[1].replace("s", "z", 3).upper()
    docs = spark.createDataFrame([(0, f"{sentence(5, 30)} {items[0]}\n{sentence(6, 9)}"), (1, near), (2, sentence(7, 500)), (3, None), (4, items[1][:60])],
                                 "doc_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.benchmark_leaks(decontamination.indexes(benchmark)))).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}
    first = next(r for r in found if r.doc_id == 0)
    assert docs.where("doc_id = 0").first().text[first.start:first.end].strip() == items[0] and first.edits == 0
    assert odd.select(decontamination.benchmark_leaks(decontamination.indexes(benchmark.limit(0)))).count() == odd.count()


def test_personal_data(odd, odd_rows):
    """Addresses and numbers are made up."""
    text = "é mail a.b@example.com or 10.0.0.1, 999.1.1.1, 4111 1111 1111 1111, +1 (555) 010-9999."
    assert [(text[a:b], pii.KINDS[k]) for a, b, k in pii.pattern_spans(text)] == [
        ("a.b@example.com", "email"), ("10.0.0.1", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone")]
    assert pii.masked(text, pii.pattern_spans(text)[:1]) == text.replace("a.b@example.com", "[EMAIL]")
    assert [text[a:b] for a, b, _ in pii.pattern_spans("x" * 200_000 + " a@b.c_d@e.f")] == [] or len(pii.pattern_spans("a@b.c_d@e.f")) == 2
    texts = pa.array([f"{sentence(k, 12)} {100 + k}.20.30.{k} {sentence(k + 1, 12)}" for k in range(100)])
    field = pii.fit(texts)
    ((base, more),) = pii.find_spans(field, pa.array(["call 300.20.30.41 now"]))
    assert base == [] and more == [(5, 17, 1)]  # not an address by the pattern, but shaped like one
    assert odd.select(pii.personal_data(pii.learn(odd))).count() == len(odd_rows)


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", "é" * 70_000), (None, "http://e", "same"), (2, "x", "same")]
    index = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    got = archives.read_records(index).collect()
    assert len(got) == len(rows)
    for r in got:
        html = next((h for i, _, h in rows if i == r.page_id), "same") or ""
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode() and r.payload_bytes == len(html.encode())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id in (1, None) else ("response", None))
        assert r.payload is None or bytes(r.payload) == html.encode()
    assert [r.page_id for r in archives.read_records(index.where("url = 'http://d'")).collect()] == [4]


def test_url_verdicts(spark):
    urls = ["http://A.example.org/es/1", "http://example.org/en/12?q", "http://x.org/", "http://x.org", "no scheme", None, "http://bad.com/de/3", "http://notexample.net/de/3"]
    labelled = [f"http://shop.com/de/{k}" for k in range(40)] + ["http://shop.com/de?page"]
    got = {r.page_id: r for r in url_filters.judge_urls(spark.createDataFrame(list(enumerate(urls + labelled)), "page_id long, url string")).collect()}
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in range(8)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"), ("x.org", "/", "org/", "allow"),
        ("x.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("bad.com", "/de/3", "com/de/", "block"), ("notexample.net", "/de/3", None, "allow")]


def test_templates_block_where_pages_have_no_text(spark):
    """Made-up pages: tag lists are bare, articles are not, also below a path of many segments."""
    deep, full, bare = "/a/b/c/d/e/f/g", f"<p>{sentence(1, 30)}</p>", "<script>var words = 'a b c d e f g h i j k l';</script><p>No hits</p>"
    rows = [(f"http://shop.net{start}/{kind}/{k}", html) for start in ("", deep) for kind, html in (("tag", bare), ("news", full)) for k in range(20)]
    asked = {"http://shop.net/tag/77": "block", "http://shop.net/news/77": "allow", f"http://shop.net{deep}/tag/77": "block",
             f"http://shop.net{deep}/news/77": "allow", "http://other.net/tag/77": "allow", "http://a.org/tag/1": "allow"}
    pages = spark.createDataFrame([(k, *r) for k, r in enumerate([*rows, *((url, None) for url in asked)])], "page_id long, url string, html string")
    judge = lambda pages: url_filters.judge_urls(pages, good=url_filters.has_text(F.col("html")))
    got = {r.page_id: r.verdict for r in judge(pages).collect()}
    assert len(got) == pages.count() and [got[len(rows) + k] for k in range(len(asked))] == list(asked.values())
    assert judge(pages.limit(0)).count() == 0


def test_replies_follow_what_they_quote(spark):
    """An invented exchange; turn 3 answers turn 0, and turn 4 quotes on two levels."""
    mails = [(1, 0, "user", "First question\nwith two lines"), (1, 1, "user", "Another topic"), (1, 2, "assistant", "You wrote:\n> Another topic\n\nAn answer"),
             (1, 3, "assistant", "> First question with\n> two lines\nYes"), (1, 4, "user", ">> Another topic\n> An answer\nThanks"), (2, 0, None, None), (None, 1, "user", "> x")]
    got = {(r.conv_id, r.turn): r for r in quotations.link_quotations(spark.createDataFrame(mails, "conv_id long, turn long, role string, text string")).collect()}
    assert [(got[1, k].parent_turn, got[1, k].root_turn, got[1, k].depth) for k in range(5)] == [(None, 0, 0), (None, 1, 0), (1, 1, 1), (0, 0, 1), (2, 1, 2)]
    assert [got[1, k].content for k in (2, 3, 4)] == ["An answer", "Yes", "Thanks"]
    assert len(got) == len(mails)
