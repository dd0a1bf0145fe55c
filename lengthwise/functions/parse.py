"""Lenient parsing of numeric text: bad text gives null instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lengthwise.functions.text import _col


# A plain decimal number, with white space of any kind around it.
_DECIMAL = r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def parse_double(c) -> Column:
    """Text as a double; outer white space of any kind is ignored.

    Only plain decimal numbers count. Other text (``3:35``) and forms that only some
    parsers know (``215d``, ``0x1p3``, ``NaN``) give null. The text is read by one
    expression, since filters repeat it for every comparison.
    """
    return F.regexp_extract(_col(c).cast("string"), _DECIMAL, 1).try_cast("double")


def parse_truncated_int(c) -> Column:
    """Text as a number truncated toward zero (``2014.7`` -> 2014); null when not numeric."""
    return parse_double(c).try_cast("int")


def year_of_date(c) -> Column:
    """Year of a partial date ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD``: its first four characters.

    Null or empty text and non-numeric characters give null; shorter text is read
    whole (``99`` -> 99). No range check is applied.
    """
    return parse_truncated_int(F.substring(_col(c), 1, 4))


def ms_to_seconds(c) -> Column:
    """Milliseconds to seconds as a double, keeping the fraction."""
    return _col(c).cast("double") / F.lit(1000.0)
