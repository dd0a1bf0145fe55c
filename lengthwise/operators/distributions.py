"""Equal-width histograms with empty bins included.

Bin edges follow the study's charts: with ``bins`` bins over the data's range the
width is ``(max - min) / (bins - 1)`` and the first bin is centred on the minimum,
so bin ``k`` (1-based) covers ``(lo, hi]`` with ``lo = min - w/2 + (k-1) w``. A
constant column gives one bin centred on its value; no rows give no bins.

The rows are first reduced to a (value, count) histogram, a partial-combined
aggregate whose size is the number of distinct values. The range is a scalar
subquery over that histogram (computed once, then used as a constant), the bin
counts are summed from it, and the full bin list is generated from the range, so
the rows are read once and nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthwise.operators.cleaning import UNIQUE_UNIT_SQL


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """(bin, lo, hi, n) for every bin; the sum of n equals the non-null row count."""
    vals = (df.select(F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
            .groupBy("_x").agg(F.count(F.lit(1)).alias("_c")))
    rng = vals.agg(F.struct(F.min("_x").alias("mn"), F.max("_x").alias("mx")).alias("r")).scalar()
    width = (rng["mx"] - rng["mn"]) / F.lit(float(bins - 1))
    n_bins = F.when(width > 0, F.lit(bins)).otherwise(F.lit(1))
    origin = rng["mn"] - width / 2
    idx = F.when(width > 0, F.ceil((F.col("_x") - origin) / width)).otherwise(F.lit(1))
    counts = (vals.select(F.least(F.greatest(idx, F.lit(1)), n_bins).cast("int").alias("bin"), "_c")
              .groupBy("bin").agg(F.sum("_c").alias("n")))
    all_bins = (vals.agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 0)
                .select(F.explode(F.sequence(F.lit(1), n_bins)).alias("bin")))
    return (all_bins.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (origin + (F.col("bin") - 1) * width).alias("lo"),
                    (origin + F.col("bin") * width).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def length_histogram(unique: DataFrame, bins: int = 40) -> DataFrame:
    """Track length histogram over unique recordings (40 bins by default)."""
    return equal_width_histogram(unique, "length_sec", bins)


def year_histogram(unique: DataFrame, bins: int = 26) -> DataFrame:
    """Release-year coverage of unique recordings (26 bins: one per year over 2000–2025)."""
    return equal_width_histogram(unique, "release_year", bins)


def _histogram_sql(source: str, value: str, bins: int) -> str:
    return f"""
WITH src AS (SELECT CAST({value} AS DOUBLE) AS x FROM ({source}) s WHERE {value} IS NOT NULL),
r AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS c FROM src),
p AS (SELECT mn, (mx - mn) / {bins - 1}.0 AS w, CASE WHEN mx > mn THEN {bins} ELSE 1 END AS nb,
        mn - (mx - mn) / {bins - 1}.0 / 2 AS origin FROM r WHERE c > 0),
b AS (SELECT CAST(g.generate_series AS INTEGER) AS bin, p.* FROM p, generate_series(1, p.nb) g),
k AS (SELECT CAST(least(greatest(CASE WHEN p.w > 0 THEN ceil((x - p.origin) / p.w) ELSE 1 END, 1), p.nb)
             AS INTEGER) AS bin, count(*) AS n
      FROM src, p GROUP BY 1)
SELECT b.bin, b.origin + (b.bin - 1) * b.w AS lo, b.origin + b.bin * b.w AS hi, coalesce(k.n, 0) AS n
FROM b LEFT JOIN k USING (bin)
"""


LENGTH_HISTOGRAM_SQL = _histogram_sql(UNIQUE_UNIT_SQL, "length_sec", 40)
YEAR_HISTOGRAM_SQL = _histogram_sql(UNIQUE_UNIT_SQL, "release_year", 26)
