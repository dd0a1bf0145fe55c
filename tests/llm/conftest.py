"""Made-up documents with the oddities that operators must cope with."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaks string, toxicity string, masked string"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeinorstlmk") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    long = sentence(1, 120)
    texts = [long, long, long.replace("e", "E"), long + " more", sentence(2, 80), "", None, "   \n\t ", "one", "ONE", "two words",
             sentence(3, 6000), "é ß 日本 🎵", sentence(4, 30) + "\n" + sentence(4, 30) + "\n" + sentence(4, 30)]
    rows = [(i, t, None, None if i % 5 == 0 else "hot", len(t or ""), "x", None, "y") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[4], (None, sentence(9, 20), "en", "hot", 1, None, None, None)]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
