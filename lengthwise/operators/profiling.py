"""Data-quality profiles and size checks of the raw table and the units.

Wide profiles are computed by unpivoting the profiled columns to
(column_name, value) and pre-aggregating distinct values with map-side combining,
so a frequent value (or null) never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthwise.functions import only_white_space
from lengthwise.operators.cleaning import (
    RAW_TEXT_COLUMNS, PREPARED_RAW_SQL, TAGGED_UNIT_SQL, UNIQUE_UNIT_SQL,
)


def dims(df: DataFrame, name: str, columns=RAW_TEXT_COLUMNS, id_col: str = "recording_id") -> DataFrame:
    """One row: dataset name, rows, columns, and distinct ids with null counted as one value."""
    return df.agg(
        F.lit(name).alias("dataset"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(columns)).cast("int").alias("n_cols"),
        (F.count_distinct(id_col)
         + F.max(F.when(F.col(id_col).isNull(), 1).otherwise(0))).cast("long").alias("unique_recordings"),
    ).select("dataset", "n_rows", "n_cols", F.coalesce("unique_recordings", F.lit(0)).cast("long")
             .alias("unique_recordings"))


def dataset_dims(raw: DataFrame, tagged: DataFrame, unique: DataFrame) -> DataFrame:
    """Size of the raw table (as stored) and of both units, row_no excluded."""
    return (dims(raw, "raw").unionByName(dims(tagged, "tagged")).unionByName(dims(unique, "unique")))


def profile_strings(df: DataFrame, columns=RAW_TEXT_COLUMNS) -> DataFrame:
    """Per text column: missing, complete rate, min/max length (code points), empty, distinct, blank-only."""
    long = df.unpivot([], list(columns), "column_name", "value")
    distinct_values = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    v = F.col("value")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("cnt"))), F.lit(0)).cast("long")

    out = distinct_values.groupBy("column_name").agg(
        weighted(v.isNull()).alias("n_missing"),
        F.sum("cnt").alias("_rows"),
        F.min(F.length(v)).cast("int").alias("min_len"),
        F.max(F.length(v)).cast("int").alias("max_len"),
        weighted(v == F.lit("")).alias("n_empty"),
        F.count(v).alias("n_unique"),
        weighted(only_white_space(v)).alias("n_whitespace"),
    )
    return out.select("column_name", "n_missing",
                      (F.lit(1.0) - F.col("n_missing") / F.col("_rows")).alias("complete_rate"),
                      "min_len", "max_len", "n_empty", "n_unique", "n_whitespace")


def profile_numerics(typed: DataFrame, columns=("release_year", "length_ms", "length_sec")) -> DataFrame:
    """Per numeric column: missing, complete rate, mean, sample sd and exact quartiles (p0..p100).

    The rows are reduced once to a (column, value) histogram; every statistic is
    computed from it, so each column's final stage reads one row per distinct
    value rather than every row. The standard deviation takes a second pass over
    the histogram around the column's mean, which keeps it numerically stable.
    """
    long = typed.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    hist = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    q = F.percentile("value", F.array(*[F.lit(p) for p in probs]), F.col("cnt"))
    present = F.when(F.col("value").isNotNull(), F.col("cnt"))
    base = hist.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).cast("long").alias("n_missing"),
        F.sum("cnt").alias("_rows"), F.sum(present).alias("_n"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum(present)).alias("mean"), q.alias("_q"))
    spread = (hist.where(F.col("value").isNotNull())
              .join(base.select("column_name", F.col("mean").alias("_m")), "column_name")
              .groupBy("column_name")
              .agg(F.sum(F.col("cnt") * (F.col("value") - F.col("_m")) ** 2).alias("_ss")))
    sd = F.when(F.col("_n") > 1, F.sqrt(F.col("_ss") / (F.col("_n") - 1)))
    return (base.join(spread, "column_name", "left")
            .select("column_name", "n_missing",
                    (F.lit(1.0) - F.col("n_missing") / F.col("_rows")).alias("complete_rate"),
                    "mean", sd.alias("sd"),
                    *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probs)]))


def servable_guard(tagged: DataFrame, unique: DataFrame) -> DataFrame:
    """Rows of each unit the dashboard would refuse: null year, null length or length <= 0."""
    def guard(df, name):
        refused = (F.col("release_year").isNull() | F.col("length_sec").isNull()
                   | (F.col("length_sec") <= 0))
        return df.agg(F.lit(name).alias("unit"), F.count(F.lit(1)).alias("n_rows"),
                      F.count_if(refused).alias("n_refused")).withColumn(
            "n_served", F.col("n_rows") - F.col("n_refused"))
    return guard(tagged, "tagged").unionByName(guard(unique, "unique"))


def recording_tag_overlap(tagged: DataFrame) -> DataFrame:
    """How many recordings carry each (number of tags, number of clusters), and the extra rows it causes."""
    per = tagged.groupBy("recording_id").agg(F.count(F.lit(1)).cast("int").alias("n_tags"),
                                             F.count_distinct("genre_cluster").cast("int").alias("n_clusters"))
    return (per.groupBy("n_tags", "n_clusters").agg(F.count(F.lit(1)).alias("recordings"))
            .withColumn("extra_rows", F.col("recordings") * (F.col("n_tags") - 1)))


def value_counts(df: DataFrame, columns=("era", "genre_cluster")) -> DataFrame:
    """(column_name, value, n) frequency tables of several columns; nulls left out."""
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))


def value_checks(raw: DataFrame) -> DataFrame:
    """One row: year and length bounds, median length, and missing counts of year and length.

    Computed from a (year, length) histogram, so the global median reads one row
    per distinct pair instead of gathering every row's value in one task.
    """
    hist = raw.groupBy("release_year", "length_sec").agg(F.count(F.lit(1)).alias("cnt"))

    def missing(c):
        return F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("cnt"))), F.lit(0)).cast("long")

    return hist.agg(
        F.min("release_year").alias("min_year"), F.max("release_year").alias("max_year"),
        F.min("length_sec").alias("min_len"), F.max("length_sec").alias("max_len"),
        F.percentile("length_sec", F.lit(0.5), F.col("cnt")).alias("median_len"),
        missing("release_year").alias("missing_year"),
        missing("length_sec").alias("missing_len"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the view raw_tagged.
# ---------------------------------------------------------------------------

def _dims_sql(source: str, name: str) -> str:
    return (f"SELECT '{name}' AS dataset, count(*) AS n_rows, CAST(10 AS INTEGER) AS n_cols, "
            f"count(DISTINCT recording_id) + max(CASE WHEN recording_id IS NULL THEN 1 ELSE 0 END) "
            f"AS unique_recordings FROM ({source}) s")


DATASET_DIMS_SQL = " UNION ALL ".join([
    _dims_sql("SELECT * FROM raw_tagged", "raw"),
    _dims_sql(TAGGED_UNIT_SQL, "tagged"),
    _dims_sql(UNIQUE_UNIT_SQL, "unique"),
])

def _long_sql(source: str, columns, cast: str = "") -> str:
    """(column_name, value) rows of ``columns``, nulls kept, as a UNION ALL."""
    def val(c):
        return f"CAST({c} AS {cast})" if cast else c
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {val(c)} AS value FROM ({source}) s"
                              for c in columns)


PROFILE_STRINGS_SQL = f"""
WITH l AS ({_long_sql('SELECT * FROM raw_tagged', RAW_TEXT_COLUMNS)})
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS n_missing,
  1 - count(*) FILTER (WHERE value IS NULL) / count(*) AS complete_rate,
  CAST(min(length(value)) AS INTEGER) AS min_len, CAST(max(length(value)) AS INTEGER) AS max_len,
  count(*) FILTER (WHERE value = '') AS n_empty, count(DISTINCT value) AS n_unique,
  count(*) FILTER (WHERE regexp_full_match(value, '[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+')) AS n_whitespace
FROM l GROUP BY column_name
"""

PROFILE_NUMERICS_SQL = f"""
WITH l AS ({_long_sql(PREPARED_RAW_SQL, ('release_year', 'length_ms', 'length_sec'), 'DOUBLE')})
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS n_missing,
  1 - count(*) FILTER (WHERE value IS NULL) / count(*) AS complete_rate,
  avg(value) AS mean, stddev_samp(value) AS sd,
  quantile_cont(value, 0.0) AS p0, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.75) AS p75, quantile_cont(value, 1.0) AS p100
FROM l GROUP BY column_name
"""

SERVABLE_GUARD_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS unit, count(*) AS n_rows,
      count(*) FILTER (WHERE release_year IS NULL OR length_sec IS NULL OR length_sec <= 0) AS n_refused,
      count(*) - count(*) FILTER (WHERE release_year IS NULL OR length_sec IS NULL OR length_sec <= 0) AS n_served
    FROM ({src}) s""" for name, src in (("tagged", TAGGED_UNIT_SQL), ("unique", UNIQUE_UNIT_SQL)))

RECORDING_TAG_OVERLAP_SQL = f"""
SELECT n_tags, n_clusters, count(*) AS recordings, count(*) * (n_tags - 1) AS extra_rows FROM (
  SELECT recording_id, CAST(count(*) AS INTEGER) AS n_tags,
    CAST(count(DISTINCT genre_cluster) AS INTEGER) AS n_clusters
  FROM ({TAGGED_UNIT_SQL}) t GROUP BY recording_id) r
GROUP BY n_tags, n_clusters
"""
