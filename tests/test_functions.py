"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lengthwise.functions import (
    squish, year_of_date, parse_truncated_int, parse_double, era_of, canonical_cluster,
     blank_as_null, ms_to_seconds,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_squish_unicode_white_space(spark):
    values = ["  a\tb\n c ", " x　 y ", "   ", None, "plain"]
    assert one_col(spark, values, squish) == ["a b c", "x y", "", None, "plain"]


def test_squish_is_idempotent(spark):
    values = [" a  b ", "　c  d", "e"]
    once = one_col(spark, values, squish)
    assert one_col(spark, once, squish) == once


def test_year_of_partial_dates(spark):
    values = ["2014", "2014-05", "2014-05-06", "????", "", None, "99", " 201"]
    assert one_col(spark, values, year_of_date) == [2014, 2014, 2014, None, None, None, 99, 201]


def test_truncated_int_and_double(spark):
    values = ["2014.7", "2014.0", " 2014", "-3.9", "3:35", "NA", None]
    assert one_col(spark, values, parse_truncated_int) == [2014, 2014, 2014, -3, None, None, None]
    assert one_col(spark, [" 215.5", "3:35", "123.0"], parse_double) == [215.5, None, 123.0]


def test_ms_to_seconds_keeps_fraction(spark):
    assert one_col(spark, [215500, 0, -1, None], ms_to_seconds, "bigint") == [215.5, 0.0, -0.001, None]


def test_blank_as_null(spark):
    assert one_col(spark, ["", "NA", "na", " ", None, "x"], blank_as_null) == [None, None, "na", " ", None, "x"]


def test_era_bands(spark):
    values = [1999, 2000, 2012, 2013, 2016, 2017, 2030, None]
    got = one_col(spark, values, era_of, "int")
    assert got == [None, "Pre-Convergence (2000–2012)", "Pre-Convergence (2000–2012)",
                   "Platform Emergence (2013–2016)", "Platform Emergence (2013–2016)",
                   "Dual Algorithmization (2017+)", "Dual Algorithmization (2017+)", None]


def test_canonical_cluster(spark):
    values = ["  Mainstream/Commercial ", "Commercial/Mainstream", "Structured/Classical", "",
              None, "Misc", "mainstream/commercial", "Underground/ Alternative", "Other"]
    assert one_col(spark, values, canonical_cluster) == [
        "Mainstream/Commercial", "Mainstream/Commercial", "Classical/Structured", "Other", "Other",
        None, None, None, "Other"]
