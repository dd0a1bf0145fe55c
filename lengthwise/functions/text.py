"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U), \s matches every Unicode white-space character
# (tab, newline, U+00A0, U+3000, ...), not only ASCII ones.
_WHITE_RUN = r"(?U)\s+"
_ONLY_WHITE = r"(?U)^\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_as_null(c, tokens=("", "NA")) -> Column:
    """Null for text equal to one of ``tokens`` (empty text and ``NA`` by default)."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def squish(c) -> Column:
    """Trim and collapse every run of Unicode white space to one space.

    Null stays null and blank text becomes empty text; squishing twice equals
    squishing once.
    """
    return F.trim(F.regexp_replace(_col(c), _WHITE_RUN, " "))


def only_white_space(c) -> Column:
    """True for non-empty text made only of Unicode white space."""
    return _col(c).rlike(_ONLY_WHITE)
