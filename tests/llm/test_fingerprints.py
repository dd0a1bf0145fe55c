"""Fingerprints against their promises: order, insertion, deletion and likeness."""

from __future__ import annotations

from pyspark.sql import functions as F

from lengthwise.llm.fingerprints import as_text, fingerprints, likeness, with_paragraphs, without_paragraphs
from tests.llm.conftest import sentence


def test_equal_exactly_when_the_paragraphs_are(spark):
    parts = [sentence(k, 12) for k in range(6)]
    texts = {"as is": parts, "turned round": parts[::-1], "one twice": parts + parts[:1], "one less": parts[:5], "one word": parts[:5] + [parts[5] + "s"]}
    rows = spark.createDataFrame([(k, "\n".join(v)) for k, v in texts.items()] + [("null", None), ("empty", ""), ("two empty", "\n")], "name string, text string")
    got = {r.name: r.f for r in fingerprints(rows, "name").select("name", as_text(F.col("fingerprint")).alias("f")).collect()}
    assert got["as is"] == got["turned round"] and got["null"] == got["empty"]
    assert len(set(got.values())) == len(got) - 2


def test_paragraphs_can_be_put_in_and_taken_out(spark):
    old, new, whole = sentence(1, 300), sentence(2, 40), sentence(1, 300) + "\n" + sentence(2, 40)
    prints = fingerprints(spark.createDataFrame([("old", old), ("new", new), ("whole", whole)], "name string, text string"), "name")
    f = prints.groupBy().pivot("name", ["old", "new", "whole"]).agg(F.first("fingerprint"))
    assert f.select(with_paragraphs(F.col("old"), F.col("new")) == F.col("whole"), without_paragraphs(F.col("whole"), F.col("new")) == F.col("old")).first() == (True, True)


def test_likeness_follows_the_shared_part(spark):
    lines = [sentence(k, 15) for k in range(400)]
    rows = [(k, "\n".join(lines[:200]), "\n".join(lines[200 - 2 * k:400 - 2 * k])) for k in range(0, 101, 20)]
    both = spark.createDataFrame(rows, "percent long, a string, b string")
    a, b = fingerprints(both, "percent", text="a").withColumnRenamed("fingerprint", "a"), fingerprints(both, "percent", text="b").withColumnRenamed("fingerprint", "b")
    for r in a.join(b, "percent").select("percent", likeness(F.col("a"), F.col("b")).alias("got")).collect():
        assert abs(r.got - r.percent / 100) < 0.25
        assert r.percent < 100 or r.got == 1


def test_odd_rows(odd, odd_rows, empty):
    got = fingerprints(odd, "doc_id", "leaks").collect()
    assert len(got) == len({(r[0], r[1]) for r in odd_rows})
    assert got[0].fingerprint and fingerprints(empty, "doc_id").count() == 0
    alone = {r.doc_id: r.fingerprint for r in fingerprints(odd.dropDuplicates(), "doc_id").collect()}
    assert alone == {r.doc_id: r.fingerprint for r in got}
