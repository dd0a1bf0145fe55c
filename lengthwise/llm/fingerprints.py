"""Fingerprints of documents as sums over their paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of these
vectors. So the order of paragraphs doesn't matter, and a paragraph can be put in or taken out
by adding or subtracting its own fingerprint, without the rest of the text.

A vector has two parts. The first WIDE numbers are plain hashes of the paragraph, added modulo
2 ** 32: they tell different documents apart. The others count, bit by bit, the hashes of the
paragraph's phrases: the more phrases two documents share, the more alike these counts are.

All of it is built-in functions, and texts are reduced to sums before anything is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDE = 8        # plain hashes of a paragraph
SKETCHES = 2    # hashes of a phrase, each counted in 64 bits
_HALF = 1 << 32
# A phrase ends after each longer word, so that a changed word changes its own phrase only.
_PHRASE_END = r"(?<=[^ \t\x0B\f\r]{6})[ \t\x0B\f\r]+"


def fingerprints(texts: DataFrame, *keys: str, text: str = "text") -> DataFrame:
    """The ``fingerprint`` (array of long) of each text, with its ``keys``.

    Paragraphs are the parts between line feeds, empty ones included. A null text is an empty
    one. ``keys`` tell texts apart: rows that repeat both keys and text give one row.
    """
    lines = texts.select(*keys, F.posexplode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("_line", "_paragraph"))
    phrases = lines.select(*keys, "_line", "_paragraph", F.posexplode(F.split("_paragraph", _PHRASE_END)).alias("_place", "_phrase"))
    hashed = phrases.select(*keys, "_line", "_place", "_paragraph", *[F.xxhash64("_phrase", F.lit(k)).alias(f"_{k}") for k in range(SKETCHES)])
    once = F.col("_place") == 0
    copies = F.count_if(once & (F.col("_line") == 0))
    wide = [F.sum(F.when(once, F.xxhash64("_paragraph", F.lit(k)).bitwiseAND(F.lit(_HALF - 1))).otherwise(0)) for k in range(WIDE)]
    # One sum holds the counts of two bits, 32 places apart.
    bits = [F.sum(F.shiftrightunsigned(f"_{k}", b).bitwiseAND(F.lit(_HALF + 1))) for k in range(SKETCHES) for b in range(32)]
    sums = [copies, F.count("*"), *wide, *bits]
    summed = hashed.groupBy(*keys).agg(*[s.alias(f"_s{i}") for i, s in enumerate(sums)])
    own = [F.expr(f"_s{i} div _s0") for i in range(1, len(sums))]
    return summed.select(*keys, F.array(own[0], *[s % _HALF for s in own[1:WIDE + 1]], *own[WIDE + 1:]).alias("fingerprint"))


def _each(a: Column, b: Column, sign: int) -> Column:
    """Element by element: a + b or a - b, with the plain hashes modulo 2 ** 32."""
    wrap = lambda x, i: F.when(i.between(1, WIDE), F.pmod(x, F.lit(_HALF))).otherwise(x)
    return F.transform(F.zip_with(a, b, lambda x, y: x + sign * y), wrap)


def with_paragraphs(fingerprint: Column, added: Column) -> Column:
    """The fingerprint after the paragraphs with the fingerprint ``added`` were put in."""
    return _each(fingerprint, added, 1)


def without_paragraphs(fingerprint: Column, removed: Column) -> Column:
    """The fingerprint after the paragraphs with the fingerprint ``removed`` were taken out."""
    return _each(fingerprint, removed, -1)


def likeness(a: Column, b: Column) -> Column:
    """How much of their phrases two documents share, from 0 to 1, by their fingerprints alone.

    This estimates twice the shared phrases over all phrases, with a standard error of about
    0.09 for documents that share nothing. Equal fingerprints give 1.
    """
    def counts(f):
        """Each count turned into ones minus zeros."""
        packed = F.slice(f, WIDE + 2, 32 * SKETCHES)
        return F.flatten(F.transform(packed, lambda x: F.array(
            2 * x.bitwiseAND(F.lit(_HALF - 1)) - F.get(f, 0), 2 * F.shiftrightunsigned(x, 32) - F.get(f, 0)))).cast("array<double>")

    pair = F.zip_with(counts(a), counts(b), lambda x, y: F.struct((2 * x * y).alias("shared"), (x * x + y * y).alias("all")))
    total = F.aggregate(pair, F.struct(F.lit(0.0).alias("shared"), F.lit(0.0).alias("all")), lambda s, p: F.struct(
        (s["shared"] + p["shared"]).alias("shared"), (s["all"] + p["all"]).alias("all")),
        lambda s: F.coalesce(F.greatest(F.try_divide(s["shared"], s["all"]), F.lit(0.0)), F.lit(0.0)))
    return F.when(a == b, 1.0).otherwise(total)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal numbers joined by points."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), ".")
