"""Approximate aggregates for catalogues where exact medians or distinct counts cost too much.

``percentile_approx`` keeps a bounded sketch per group (rank error about
n / accuracy) and always returns a value of the group; ``approx_count_distinct``
is a HyperLogLog++ sketch. Both merge map-side, so group size does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: rank error at most n / 10000, well inside a 1% rank bound.
ACCURACY = 10000


def approx_yearly_quantiles(unique: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per release year: exact n and mean, approximate quartiles of length."""
    q = F.percentile_approx("length_sec", [0.25, 0.5, 0.75], accuracy)
    return (unique.groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("length_sec").alias("mean_len"), q.alias("_q"))
            .select("release_year", "n", "mean_len", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def approx_yearly_by_cluster(tagged: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Yearly cluster series with exact n and mean and an approximate median."""
    return tagged.groupBy("release_year", "genre_cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("length_sec").alias("mean_len"),
        F.percentile_approx("length_sec", 0.5, accuracy).alias("approx_median"))


def approx_recordings_per_tag(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per stored tag: exact rows and the approximate number of distinct recordings."""
    return (raw.where(F.col("genre_tag").isNotNull()).groupBy("genre_tag")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("recording_id", rsd).alias("approx_recordings")))
