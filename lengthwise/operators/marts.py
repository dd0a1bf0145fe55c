"""Aggregate marts over the two units: yearly series, era and cluster summaries.

Every statistic set is ``n``, ``mean_len`` and the exact ``median_len`` of
``length_sec``. Exact medians are computed in two stages (:func:`stats_by`):
first a plain count per (group, length), which combines map-side and spreads
over every shuffle partition, then a weighted percentile per group over that
histogram. The second stage reads at most one row per distinct length of a
group, so a group holding a large share of all rows (one year, one hot tag)
never sends its rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lengthwise.config import DEFAULT_CONFIG, StudyConfig
from lengthwise.functions import length_stats, level_rank
from lengthwise.operators.cleaning import TAGGED_UNIT_SQL, UNIQUE_UNIT_SQL


def length_histogram_by(df: DataFrame, keys, value: str = "length_sec", count: str = "cnt") -> DataFrame:
    """(keys, value, count): the rows reduced to one row per group and distinct value."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count))


def stats_by(df: DataFrame, keys, value: str = "length_sec") -> DataFrame:
    """``n``, ``mean_len`` and exact ``median_len`` of ``value`` per group of ``keys``.

    The same numbers as one ``groupBy(keys)`` with ``count``, ``avg`` and
    ``median``, computed from the (group, value) histogram so the per-group
    stage is bounded by distinct values instead of rows.
    """
    hist = length_histogram_by(df, keys, value, "_cnt")
    return hist.groupBy(*keys).agg(*length_stats(value, weight="_cnt"))


def yearly_overall(unique: DataFrame) -> DataFrame:
    """Length statistics per release year over unique recordings: the main trend series."""
    return stats_by(unique, ["release_year"])


def yearly_by_era(unique: DataFrame) -> DataFrame:
    """Yearly statistics with each year's era label (the year determines the era)."""
    return stats_by(unique, ["release_year", "era"])


def yearly_by_cluster(tagged: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yearly statistics per genre cluster over the tagged unit, with ``position`` by (year, level).

    ``position`` is a global order over the small aggregated mart (years x clusters).
    """
    agg = stats_by(tagged, ["release_year", "genre_cluster"])
    w = Window.orderBy("release_year", level_rank("genre_cluster", cfg.cluster_levels))
    return agg.withColumn("position", F.row_number().over(w))


def summary_overall(unique: DataFrame) -> DataFrame:
    """Exactly one row: tracks, year span, mean, median and quartiles of length."""
    hist = length_histogram_by(unique, ["release_year"])
    q = F.percentile("length_sec", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt"))
    present = F.when(F.col("length_sec").isNotNull(), F.col("cnt"))
    return (hist.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("n_tracks"),
                     F.min("release_year").alias("min_year"), F.max("release_year").alias("max_year"),
                     (F.sum(F.col("length_sec") * F.col("cnt")) / F.sum(present)).alias("mean_len"),
                     q.alias("_q"))
            .select("n_tracks", "min_year", "max_year", "mean_len",
                    F.col("_q")[1].alias("median_len"), F.col("_q")[0].alias("p25_len"),
                    F.col("_q")[2].alias("p75_len")))


def summary_era(unique: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Statistics per era over unique recordings, with ``position`` in era order."""
    return (stats_by(unique, ["era"])
            .withColumn("position", level_rank("era", cfg.era_labels)))


def summary_cluster(tagged: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Statistics per cluster over the tagged unit; ``position`` by n descending, ties in level order."""
    agg = stats_by(tagged, ["genre_cluster"])
    w = Window.orderBy(F.desc("n"), level_rank("genre_cluster", cfg.cluster_levels))
    return agg.withColumn("position", F.row_number().over(w))


def era_cluster_summary(tagged: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Statistics per (era, cluster) over the tagged unit, with each cluster's median change.

    ``change_pct`` is the percent change of the median from the cluster's first-era
    median, which shows whether the era difference holds inside every cluster.
    ``position`` orders rows by era, then cluster level.
    """
    agg = stats_by(tagged, ["era", "genre_cluster"])
    base = F.max(F.when(F.col("era") == cfg.first_era, F.col("median_len"))).over(
        Window.partitionBy("genre_cluster"))
    w = Window.orderBy(level_rank("era", cfg.era_labels), level_rank("genre_cluster", cfg.cluster_levels))
    return agg.select("era", "genre_cluster", "n", "mean_len", "median_len",
                      (F.lit(100.0) * (F.col("median_len") / base - 1)).alias("change_pct"),
                      F.row_number().over(w).alias("position"))


def era_box_stats_by_cluster(tagged: DataFrame) -> DataFrame:
    """Box-plot statistics per era and cluster over the tagged unit.

    Whiskers end at the furthest lengths within 1.5 times the quartiles' distance of the box,
    and never inside it. Quartiles and whiskers are read from counts per distinct length.
    """
    keys = ["era", "genre_cluster"]
    hist = length_histogram_by(tagged, keys)
    q = lambda i: F.col("q")[i]
    boxes = hist.groupBy(*keys).agg(F.sum("cnt").alias("n"), F.percentile("length_sec", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).alias("q"))
    reach, length = 1.5 * (q(2) - q(0)), F.col("length_sec")
    ends = hist.join(boxes, keys).groupBy(*keys).agg(F.min(F.when(length >= q(0) - reach, length)).alias("low"), F.max(F.when(length <= q(2) + reach, length)).alias("high"))
    return boxes.join(ends, keys).select(*keys, "n", F.least("low", q(0)).alias("lo"), q(0).alias("q1"), q(1).alias("median"), q(2).alias("q3"),
                                         F.greatest("high", q(2)).alias("hi"))


def yearly_by_tag(tagged: DataFrame) -> DataFrame:
    """Yearly statistics for every tag over the tagged unit, with the tag's total count."""
    agg = stats_by(tagged, ["genre_tag", "release_year"])
    return agg.withColumn("total_n", F.sum("n").over(Window.partitionBy("genre_tag")))


def summary_by_tag(tagged: DataFrame) -> DataFrame:
    """Length summary of every tag, largest first: count, mean, quartiles and median."""
    hist = length_histogram_by(tagged, ["genre_tag"])
    quartiles = F.percentile("length_sec", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt"))
    stats = hist.groupBy("genre_tag").agg(F.sum("cnt").alias("n"), (F.sum(F.col("length_sec") * F.col("cnt")) / F.sum("cnt")).alias("mean_len"),
                                          quartiles.alias("_q"))
    order = Window.orderBy(F.desc("n"), "genre_tag")  # one row per tag
    return stats.select("genre_tag", "n", "mean_len", F.col("_q")[1].alias("median_len"), F.col("_q")[0].alias("p25_len"),
                        F.col("_q")[2].alias("p75_len"), F.row_number().over(order).alias("position"))


def year_cluster_share(tagged: DataFrame) -> DataFrame:
    """Each cluster's rows in a release year, the year's rows, and the cluster's share of them."""
    counts = tagged.groupBy("release_year", "genre_cluster").agg(F.count(F.lit(1)).alias("n"))
    year = F.sum("n").over(Window.partitionBy("release_year"))
    return counts.withColumn("year_n", year).withColumn("share", F.col("n") / F.col("year_n"))


def era_median_change(summary: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Percent change of the median (and mean) from the first era to each era present."""
    first = Window.partitionBy()
    base_med = F.max(F.when(F.col("era") == cfg.first_era, F.col("median_len"))).over(first)
    base_mean = F.max(F.when(F.col("era") == cfg.first_era, F.col("mean_len"))).over(first)
    return summary.select(
        "era", "median_len",
        (F.lit(100.0) * (F.col("median_len") / base_med - 1)).alias("change_pct"),
        "mean_len",
        (F.lit(100.0) * (F.col("mean_len") / base_mean - 1)).alias("mean_change_pct"),
    )


def tag_era_decline(tagged: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tags ranked by the change in median length from the first to the last era.

    Both eras' medians per tag come from one (tag, cluster, era, length)
    histogram, so a tag with a large share of the rows is pre-aggregated before
    its per-tag stage. The tag's cluster is its most frequent one, ties to the
    smallest label.
    """
    first, last = cfg.first_era, cfg.last_era
    hist = length_histogram_by(tagged, ["genre_tag", "genre_cluster", "era"])
    by_cluster = hist.groupBy("genre_tag", "genre_cluster").agg(F.sum("cnt").alias("_c"))
    top = Window.partitionBy("genre_tag").orderBy(F.desc("_c"), "genre_cluster")
    modes = (by_cluster.withColumn("_r", F.row_number().over(top)).where(F.col("_r") == 1)
             .select("genre_tag", "genre_cluster"))

    def in_era(era, col):
        return F.when(F.col("era") == era, F.col(col))

    per_tag = hist.groupBy("genre_tag").agg(
        F.coalesce(F.sum(in_era(first, "cnt")), F.lit(0)).cast("long").alias("n_first"),
        F.coalesce(F.sum(in_era(last, "cnt")), F.lit(0)).cast("long").alias("n_last"),
        F.percentile(in_era(first, "length_sec"), F.lit(0.5), F.col("cnt")).alias("median_first"),
        F.percentile(in_era(last, "length_sec"), F.lit(0.5), F.col("cnt")).alias("median_last"),
    ).where((F.col("n_first") > 0) & (F.col("n_last") > 0))
    ranked = per_tag.join(modes, "genre_tag").withColumn(
        "change_pct", F.lit(100.0) * (F.col("median_last") / F.col("median_first") - 1))
    w = Window.orderBy("change_pct", "genre_tag")
    return ranked.withColumn("decline_rank", F.row_number().over(w)).select(
        "genre_tag", "genre_cluster", "n_first", "n_last", "median_first", "median_last",
        "change_pct", "decline_rank")


def mart_consistency_checks(tagged: DataFrame, unique: DataFrame, y_overall: DataFrame,
                            y_era: DataFrame, y_cluster: DataFrame, s_era: DataFrame,
                            s_cluster: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """One row per check (check_name, passed) that the marts agree with each other and the units.

    Counts and medians must be equal; means are compared within ``rel_tol``, since
    a floating sum depends on the order the rows are added in.
    """

    def close(a, b):
        return F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))

    unique_rows = unique.agg(F.count(F.lit(1))).scalar()
    tagged_rows = tagged.agg(F.count(F.lit(1))).scalar()
    overall_sum = (y_overall.agg(F.sum("n").alias("a"))
                   .select(F.lit("overall_sum").alias("check_name"),
                           F.coalesce(F.col("a"), F.lit(0)) == unique_rows))
    cluster_sum = (y_cluster.agg(F.sum("n").alias("a"))
                   .select(F.lit("cluster_sum"), F.coalesce(F.col("a"), F.lit(0)) == tagged_rows))
    e = y_era.select("release_year", F.col("n").alias("n1"), F.col("mean_len").alias("m1"),
                     F.col("median_len").alias("d1"))
    o = y_overall.select("release_year", F.col("n").alias("n2"), F.col("mean_len").alias("m2"),
                         F.col("median_len").alias("d2"))
    era_drop = (e.join(o, "release_year", "full_outer")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("n1").eqNullSafe(F.col("n2"))
                                & F.coalesce(close(F.col("m1"), F.col("m2")),
                                             F.col("m1").isNull() & F.col("m2").isNull())
                                & F.col("d1").eqNullSafe(F.col("d2"))).alias("same"))
                .select(F.lit("era_drop"), F.col("rows") == F.col("same")))

    def rollup(yearly, summary, key, name):
        r = yearly.groupBy(key).agg(F.sum("n").alias("rn"),
                                    (F.sum(F.col("n") * F.col("mean_len")) / F.sum("n")).alias("rm"))
        s = summary.select(key, F.col("n").alias("sn"), F.col("mean_len").alias("sm"))
        return (r.join(s, key, "full_outer")
                .agg(F.bool_and(F.coalesce(F.col("rn") == F.col("sn"), F.lit(False))
                                & F.coalesce(close(F.col("rm"), F.col("sm")), F.lit(False))).alias("ok"))
                .select(F.lit(name), F.coalesce(F.col("ok"), F.lit(True))))

    era_rollup = rollup(y_era, s_era, "era", "era_rollup")
    cluster_rollup = rollup(y_cluster, s_cluster, "genre_cluster", "cluster_rollup")
    t = y_cluster.groupBy("release_year").agg(F.sum("n").alias("tn"))
    ge = (t.join(o.select("release_year", "n2"), "release_year", "full_outer")
          .agg(F.bool_and(F.coalesce(F.col("tn"), F.lit(0)) >= F.coalesce(F.col("n2"), F.lit(0))).alias("ok"))
          .select(F.lit("tagged_ge_unique"), F.coalesce(F.col("ok"), F.lit(True))))
    parts = [overall_sum, cluster_sum, era_drop, era_rollup, cluster_rollup, ge]
    out = parts[0].toDF("check_name", "passed")
    for p in parts[1:]:
        out = out.unionAll(p.toDF("check_name", "passed"))
    return out


class MartCheckError(RuntimeError):
    """Raised to stop a release when a mart consistency check fails."""


def assert_marts_consistent(checks: DataFrame) -> None:
    """Stop the release (raise) when any check failed; the check table has six rows."""
    failed = [r["check_name"] for r in checks.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise MartCheckError("mart consistency checks failed: " + ", ".join(failed))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), built on the unit definitions of the cleaning module.
# ---------------------------------------------------------------------------

_STATS_SQL = "count(*) AS n, avg(length_sec) AS mean_len, median(length_sec) AS median_len"
_CLUSTER_RANK_SQL = ("CASE genre_cluster " + " ".join(
    f"WHEN '{v}' THEN {i + 1}" for i, v in enumerate(DEFAULT_CONFIG.cluster_levels)) + " ELSE 0 END")
_ERA_RANK_SQL = ("CASE era " + " ".join(
    f"WHEN '{v}' THEN {i + 1}" for i, v in enumerate(DEFAULT_CONFIG.era_labels)) + " ELSE 0 END")

YEARLY_OVERALL_SQL = f"SELECT release_year, {_STATS_SQL} FROM ({UNIQUE_UNIT_SQL}) u GROUP BY release_year"
YEARLY_BY_ERA_SQL = f"SELECT release_year, era, {_STATS_SQL} FROM ({UNIQUE_UNIT_SQL}) u GROUP BY release_year, era"
YEARLY_BY_CLUSTER_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY release_year, {_CLUSTER_RANK_SQL}) AS INTEGER) AS position FROM (
  SELECT release_year, genre_cluster, {_STATS_SQL} FROM ({TAGGED_UNIT_SQL}) t
  GROUP BY release_year, genre_cluster) a
"""
SUMMARY_OVERALL_SQL = f"""
SELECT count(*) AS n_tracks, min(release_year) AS min_year, max(release_year) AS max_year,
  avg(length_sec) AS mean_len, median(length_sec) AS median_len,
  quantile_cont(length_sec, 0.25) AS p25_len, quantile_cont(length_sec, 0.75) AS p75_len
FROM ({UNIQUE_UNIT_SQL}) u
"""
SUMMARY_ERA_SQL = f"""
SELECT era, {_STATS_SQL}, CAST({_ERA_RANK_SQL} AS INTEGER) AS position FROM ({UNIQUE_UNIT_SQL}) u GROUP BY era
"""
SUMMARY_CLUSTER_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY n DESC, {_CLUSTER_RANK_SQL}) AS INTEGER) AS position FROM (
  SELECT genre_cluster, {_STATS_SQL} FROM ({TAGGED_UNIT_SQL}) t GROUP BY genre_cluster) a
"""
YEARLY_BY_TAG_SQL = f"""
SELECT *, sum(n) OVER (PARTITION BY genre_tag) AS total_n FROM (
  SELECT genre_tag, release_year, {_STATS_SQL} FROM ({TAGGED_UNIT_SQL}) t GROUP BY genre_tag, release_year) a
"""
SUMMARY_BY_TAG_SQL = f"""
SELECT genre_tag, count(*) AS n, avg(length_sec) AS mean_len, quantile_cont(length_sec, 0.5) AS median_len,
  quantile_cont(length_sec, 0.25) AS p25_len, quantile_cont(length_sec, 0.75) AS p75_len,
  CAST(row_number() OVER (ORDER BY count(*) DESC, genre_tag) AS INTEGER) AS position
FROM ({TAGGED_UNIT_SQL}) t GROUP BY genre_tag
"""
YEAR_CLUSTER_SHARE_SQL = f"""
SELECT release_year, genre_cluster, count(*) AS n, CAST(sum(count(*)) OVER (PARTITION BY release_year) AS BIGINT) AS year_n,
  count(*) / sum(count(*)) OVER (PARTITION BY release_year) AS share
FROM ({TAGGED_UNIT_SQL}) t GROUP BY release_year, genre_cluster
"""
ERA_CLUSTER_SUMMARY_SQL = f"""
SELECT era, genre_cluster, n, mean_len, median_len,
  100.0 * (median_len / max(CASE WHEN era = '{DEFAULT_CONFIG.first_era}' THEN median_len END)
    OVER (PARTITION BY genre_cluster) - 1) AS change_pct,
  CAST(row_number() OVER (ORDER BY {_ERA_RANK_SQL}, {_CLUSTER_RANK_SQL}) AS INTEGER) AS position
FROM (SELECT era, genre_cluster, {_STATS_SQL} FROM ({TAGGED_UNIT_SQL}) t GROUP BY era, genre_cluster) a
"""
ERA_BOX_STATS_BY_CLUSTER_SQL = f"""
WITH t AS ({TAGGED_UNIT_SQL}),
q AS (SELECT era, genre_cluster, count(*) AS n, quantile_cont(length_sec, 0.25) AS q1, median(length_sec) AS median, quantile_cont(length_sec, 0.75) AS q3
  FROM t GROUP BY era, genre_cluster)
SELECT era, genre_cluster, any_value(n) AS n, least(min(length_sec) FILTER (length_sec >= q1 - 1.5 * (q3 - q1)), any_value(q1)) AS lo,
  any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  greatest(max(length_sec) FILTER (length_sec <= q3 + 1.5 * (q3 - q1)), any_value(q3)) AS hi
FROM t JOIN q USING (era, genre_cluster) GROUP BY era, genre_cluster
"""
ERA_MEDIAN_CHANGE_SQL = f"""
SELECT era, median_len,
  100.0 * (median_len / max(CASE WHEN era = '{DEFAULT_CONFIG.first_era}' THEN median_len END) OVER () - 1) AS change_pct,
  mean_len,
  100.0 * (mean_len / max(CASE WHEN era = '{DEFAULT_CONFIG.first_era}' THEN mean_len END) OVER () - 1) AS mean_change_pct
FROM ({SUMMARY_ERA_SQL}) s
"""
TAG_ERA_DECLINE_SQL = f"""
WITH t AS ({TAGGED_UNIT_SQL}),
modes AS (
  SELECT genre_tag, genre_cluster FROM (SELECT genre_tag, genre_cluster, count(*) AS c FROM t GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY genre_tag ORDER BY c DESC, genre_cluster) = 1),
per_tag AS (
  SELECT genre_tag,
    count(CASE WHEN era = '{DEFAULT_CONFIG.first_era}' THEN 1 END) AS n_first,
    count(CASE WHEN era = '{DEFAULT_CONFIG.last_era}' THEN 1 END) AS n_last,
    median(CASE WHEN era = '{DEFAULT_CONFIG.first_era}' THEN length_sec END) AS median_first,
    median(CASE WHEN era = '{DEFAULT_CONFIG.last_era}' THEN length_sec END) AS median_last
  FROM t GROUP BY genre_tag)
SELECT p.genre_tag, m.genre_cluster, n_first, n_last, median_first, median_last,
  100.0 * (median_last / median_first - 1) AS change_pct,
  CAST(row_number() OVER (ORDER BY 100.0 * (median_last / median_first - 1), p.genre_tag) AS INTEGER) AS decline_rank
FROM per_tag p JOIN modes m USING (genre_tag)
WHERE n_first > 0 AND n_last > 0
"""
MART_CONSISTENCY_CHECKS_SQL = """
SELECT * FROM (VALUES ('overall_sum', true), ('cluster_sum', true), ('era_drop', true),
  ('era_rollup', true), ('cluster_rollup', true), ('tagged_ge_unique', true)) v(check_name, passed)
"""

CLEAN_AND_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql}) t" for name, sql in (
        ("tagged_unit", TAGGED_UNIT_SQL), ("unique_unit", UNIQUE_UNIT_SQL),
        ("yearly_overall", YEARLY_OVERALL_SQL), ("yearly_by_era", YEARLY_BY_ERA_SQL),
        ("yearly_by_cluster", YEARLY_BY_CLUSTER_SQL), ("summary_era", SUMMARY_ERA_SQL),
        ("summary_cluster", SUMMARY_CLUSTER_SQL)))
