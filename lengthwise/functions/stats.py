"""Aggregate expressions shared by the marts and the dashboard queries."""

from __future__ import annotations

from pyspark.sql import functions as F


def length_stats(value: str = "length_sec", weight: str | None = None) -> list:
    """``n``, ``mean_len`` and exact ``median_len`` of a measure.

    The median interpolates linearly (the mean of the two middle values for even
    counts). With ``weight``, each row stands for ``weight`` copies of its value,
    which lets callers pre-aggregate to (value, count) histograms before a shuffle.
    """
    if weight is None:
        return [
            F.count(F.lit(1)).alias("n"),
            F.avg(value).alias("mean_len"),
            F.median(value).alias("median_len"),
        ]
    present = F.when(F.col(value).isNotNull(), F.col(weight))
    return [
        F.sum(weight).cast("long").alias("n"),
        (F.sum(F.col(value) * F.col(weight)) / F.sum(present)).alias("mean_len"),
        F.percentile(F.col(value), F.lit(0.5), F.col(weight)).alias("median_len"),
    ]
