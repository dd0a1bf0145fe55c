"""Periodic runs against a search over every period."""

from __future__ import annotations

import random

from lengthwise.llm.periodic_runs import without_repetition


def runs_by_search(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            run = words[at:end + period]
            smaller = any(all(run[k] == run[k + p] for k in range(length - p)) for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[str]:
    """Words from a small alphabet, with a few loops put in."""
    words = [rng.choice(rng.choice(["ab", "abcdefgh"])) for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(4) if words else 0):
        at, period = rng.randrange(len(words)), rng.randint(1, 7)
        words[at:at] = (words[at:at + period] * 9)[:rng.randrange(50)]
    return words


def test_all_runs_are_found(spark):
    rng = random.Random(4)
    texts = [made_up_words(rng) for _ in range(1500)]
    joined = [rng.choice(["", "\n"]) + "".join(w + rng.choice([" ", " \n", "\t"]) for w in words) for words in texts]
    rows = spark.createDataFrame(list(enumerate(joined)), "doc_id long, text string").repartition(3)
    for r in without_repetition(rows).collect():
        words = texts[r.doc_id]
        runs = runs_by_search(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_long_texts_and_odd_rows(spark, odd, odd_rows, empty):
    loop = [f"w{k}" for k in range(20_000)]
    rows = spark.createDataFrame([(0, " ".join(["x"] * 100_000)), (1, " ".join(loop * 5)), (2, " ".join(loop * 3))], "doc_id long, text string")
    got = {r.doc_id: r for r in without_repetition(rows).collect()}
    assert [[tuple(x) for x in got[k].runs] for k in range(3)] == [[(0, 100_000, 1)], [(0, 100_000, 20_000)], []]
    assert got[0].collapsed == "x" and got[1].collapsed == " ".join(loop)
    assert sorted(r.collapsed for r in without_repetition(odd).collect()) == sorted(" ".join((r[1] or "").split()) for r in odd_rows)
    assert without_repetition(empty).count() == 0
