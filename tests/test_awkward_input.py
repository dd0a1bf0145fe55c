"""Awkward but valid input, reruns and failed releases. All rows are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lengthwise.functions.parse import parse_double, parse_truncated_int
from lengthwise.operators import marts
from lengthwise.plans import cleaning_jobs

GOOD = ('{"count":"12","recordings":[{"id":"a","length":"3:35","artist-credit":"[unknown]"},'
        '{"id":"b","length":215000.5,"artist-credit":[{"name":"B"}]},{"id":"c","length":"180000"}]}')


def _pages(spark, bodies):
    return spark.createDataFrame([(i, "pop", 100, 200, b) for i, b in enumerate(bodies)],
                                 "page_id long, genre_tag string, page_offset long, http_status int, body string")


def test_numbers_are_plain_decimals(spark):
    texts = {"215d": None, "215f": None, "0x1p3": None, "NaN": None, "3:35": None, "": None, " 215.5": 215.5, " 2014 ": 2014.0, "2014.7": 2014.7,
             "\u00852014\u3000": 2014.0, "1e3": 1000.0, "-.5": -0.5, "5.": 5.0, "1-2": None, ".": None, "1 2": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_double("t").alias("x"), parse_truncated_int("t").alias("i"))
    for row in df.collect():
        assert row.x == texts[row.t] and row.i == (None if row.x is None else int(row.x))


def test_study_from_pages_and_a_failed_release(spark, small_dir, tmp_path, monkeypatch):
    out = str(tmp_path)
    rows = {(r.table_name, r.period, r.series): r.n for r in cleaning_jobs.study_from_pages(spark, small_dir, out).collect()}
    current = cleaning_jobs.published(spark, f"{out}/study")
    assert "row_no" not in current["tagged_unit"].columns
    assert sum(n for (name, _, _), n in rows.items() if name == "yearly_overall") == current["unique_unit"].count()
    assert sum(n for (name, _, _), n in rows.items() if name == "summary_cluster") <= current["tagged_unit"].count()

    def fail(_):
        raise marts.MartCheckError("made to fail")

    monkeypatch.setattr(marts, "assert_marts_consistent", fail)
    with pytest.raises(marts.MartCheckError):
        cleaning_jobs.study_from_pages(spark, small_dir, out)
    still = cleaning_jobs.published(spark, f"{out}/study")
    assert still["tagged_unit"].inputFiles() == current["tagged_unit"].inputFiles()
