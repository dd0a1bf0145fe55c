"""How track length changes: the trend's slope and break, and what else could explain it.

Each operator answers a doubt about the study's headline that tracks got shorter. Is the trend
larger than its noise (:func:`length_trend_slopes`, :func:`era_rank_comparison`)? Do lengths
shift where the eras are assumed to begin (:func:`length_break_year`)? Is it only the sample's
genre mix (:func:`mix_adjusted_trend`), or newcomers (:func:`artist_cohort_lengths`), or new
versions of old tracks (:func:`track_versions`)?

Rows are reduced to counts and sums per year, or per distinct length, before anything is
compared, so no group's rows come together in one task.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lengthwise.config import DEFAULT_CONFIG, StudyConfig
from lengthwise.functions import era_of, length_stats
from lengthwise.operators.cleaning import TAGGED_UNIT_SQL, UNIQUE_UNIT_SQL


def _moments() -> list[Column]:
    """Rows, mean length, squared deviations from that mean, and the range, all combined map-side."""
    length = F.col("length_sec")
    return [F.count("*").alias("n"), F.avg(length).alias("mean"), (F.var_pop(length) * F.count("*")).alias("squares"),
            F.min(length).alias("low"), F.max(length).alias("high")]


def length_break_year(tagged: DataFrame, unique: DataFrame) -> DataFrame:
    """The year that best parts each series into earlier and later lengths.

    Series are all unique recordings (``All``) and each cluster of the tagged unit. The best
    year leaves the least squared deviation from the means before it and from it on; ties go to
    the earlier year. ``explained`` is the share of the squared deviation that the split takes
    away, null when all lengths are equal. Series with one year are left out.
    """
    years = (unique.groupBy(F.lit("All").alias("series"), "release_year").agg(*_moments())
             .unionByName(tagged.groupBy(F.col("genre_cluster").alias("series"), "release_year").agg(*_moments())))
    series = Window.partitionBy("series")
    order = series.orderBy("release_year")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    weighted = F.col("n") * F.col("mean")
    mean = lambda rows: F.sum(weighted).over(rows) / F.sum("n").over(rows)
    splits = years.select("series", "release_year", F.sum("n").over(series).alias("n"), F.sum("n").over(before).alias("n_before"),
                          mean(before).alias("mean_before"), mean(after).alias("mean_after"),
                          (F.min("low").over(series) < F.max("high").over(series)).alias("varied"),
                          F.col("n").alias("own"), "mean", "squares", mean(series).alias("centre"))
    total = F.sum(F.col("squares") + F.col("own") * F.pow(F.col("mean") - F.col("centre"), F.lit(2))).over(series)
    # What a split takes away is the squared distance of the two means, by their rows.
    taken = F.col("n_before") * (F.col("n") - F.col("n_before")) / F.col("n") * F.pow(F.col("mean_before") - F.col("mean_after"), F.lit(2))
    judged = splits.withColumn("explained", F.when(F.col("varied"), taken / total)).where("n_before is not null")
    # Equal splits may differ in their last digits.
    best = series.orderBy(F.desc(F.round("explained", 12)), "release_year")
    return judged.withColumn("rank", F.row_number().over(best)).where("rank = 1").select(
        "series", "n", F.col("release_year").alias("break_year"), "mean_before", "mean_after", "explained")


def length_trend_slopes(tagged: DataFrame, unique: DataFrame) -> DataFrame:
    """Least-squares slope of length on release year, in seconds per year, with its standard error.

    One row for all unique recordings, and for each cluster and each tag of the tagged unit.
    Every row counts as one observation. Series with one year have no slope, and those with
    fewer than three rows no standard error.
    """
    overall = unique.groupBy(F.lit("overall").alias("level"), F.lit("All").alias("series"), "release_year").agg(*_moments())
    by_cluster = F.grouping("genre_tag") == 1
    parts = (tagged.groupingSets([["genre_cluster", "release_year"], ["genre_tag", "release_year"]], "genre_cluster", "genre_tag", "release_year")
             .agg(F.when(by_cluster, "cluster").otherwise("tag").alias("level"), *_moments()))
    years = overall.unionByName(parts.select("level", F.coalesce("genre_cluster", "genre_tag").alias("series"), "release_year", "n", "mean", "squares", "low", "high"))
    series = Window.partitionBy("level", "series")
    centre = lambda c: F.sum(F.col("n") * F.col(c)).over(series) / F.sum("n").over(series)
    x, y, n = F.col("x"), F.col("y"), F.col("n")
    placed = years.withColumns({"x": F.col("release_year") - centre("release_year"), "y": F.col("mean") - centre("mean")})
    sloped = placed.withColumn("slope", F.try_divide(F.sum(n * x * y).over(series), F.sum(n * x * x).over(series)))
    rest = F.sum(F.col("squares") + n * F.pow(y - F.col("slope") * x, F.lit(2)))
    return (sloped.groupBy("level", "series").agg(F.sum("n").alias("n"), F.first("slope").alias("slope"), rest.alias("rest"), F.sum(n * x * x).alias("spread"))
            .select("level", "series", "n", "slope", F.when(n >= 3, F.sqrt(F.try_divide(F.col("rest") / (n - 2), F.col("spread")))).alias("std_err")))


def era_rank_comparison(unique: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each two eras, how often a recording of the later one is the shorter of a pair.

    ``p_shorter`` is that share of all pairs, equal lengths counting half, and ``z`` its
    distance from one half in standard errors, corrected for ties (null when all lengths are
    equal). Pairs are counted, not formed: each distinct length needs only the number of
    shorter recordings, which is added up per second of length first and within it then.
    """
    eras = range(len(cfg.eras))
    total = lambda c: reduce(Column.__add__, [F.col(f"{c}{i}") for i in eras])
    lengths = unique.groupBy(F.floor("length_sec").alias("second"), "length_sec").agg(
        *[F.count_if(F.col("era") == label).alias(f"n{i}") for i, label in enumerate(cfg.era_labels)])
    shorter = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)  # one row per second of length
    seconds = lengths.groupBy("second").agg(*[F.sum(f"n{i}").alias(f"s{i}") for i in eras]).select(
        "second", *[F.coalesce(F.sum(f"s{i}").over(shorter), F.lit(0)).alias(f"s{i}") for i in eras])
    within = Window.partitionBy("second").orderBy("length_sec").rowsBetween(Window.unboundedPreceding, -1)
    ranked = lengths.select("*", *[F.coalesce(F.sum(f"n{i}").over(within), F.lit(0)).alias(f"w{i}") for i in eras]).join(seconds, "second")
    number = lambda c: F.col(c).cast("double")
    pairs = ranked.select(F.inline(F.array(*[F.struct(
        F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{a}").alias("n_a"), F.col(f"n{b}").alias("n_b"),
        (number(f"s{b}") + number(f"w{b}") + number(f"n{b}") / 2).alias("shorter")) for a, b in combinations(eras, 2)])))
    same = number("n_a") + number("n_b")
    summed = pairs.where("n_a + n_b > 0").groupBy("a", "b").agg(
        F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"), F.sum(F.col("n_a") * F.col("shorter")).alias("shorter"),
        F.sum(same * same * same - same).alias("ties"), F.count("*").alias("lengths")).where("n_a > 0 and n_b > 0")
    both, rows = number("n_a") * number("n_b"), number("n_a") + number("n_b")
    error = F.sqrt(both / 12 * (rows + 1 - F.col("ties") / (rows * (rows - 1))))
    label = lambda c: F.get(F.array(*map(F.lit, cfg.era_labels)), c)
    return (summed.withColumn("p_shorter", F.col("shorter") / both)
            .select(label("a").alias("era_a"), label("b").alias("era_b"), "n_a", "n_b", "p_shorter",
                    F.when(F.col("lengths") > 1, (F.col("p_shorter") - 0.5) * both / error).alias("z")))


def mix_adjusted_trend(tagged: DataFrame) -> DataFrame:
    """Yearly mean length as it would be with the same mix of clusters in every year.

    A cluster weighs by its share of all tagged rows. In a year without some clusters, the
    others' weights are scaled up to one.
    """
    cells = tagged.groupBy("release_year", "genre_cluster").agg(F.count("*").alias("n"), F.avg("length_sec").alias("mean"))
    weight = F.sum("n").over(Window.partitionBy("genre_cluster"))
    mean = lambda w: F.sum(F.col("mean") * F.col(w)) / F.sum(w)
    return cells.withColumn("weight", weight).groupBy("release_year").agg(F.sum("n").alias("n"), mean("n").alias("mean_len"), mean("weight").alias("adjusted_len"))


def length_convergence(tagged: DataFrame, unique: DataFrame) -> DataFrame:
    """How closely each year's lengths lie together, for all unique recordings and per cluster.

    ``spread`` is the distance of the quartiles over the median. ``half_from`` and ``half_to``
    bound the shortest interval that holds at least half of the rows; widths are compared in
    milliseconds, and the lower of equal ones is taken. Both are found on the counts of distinct
    lengths: for each length, the row that completes a half is the next one in order of rank.
    """
    keys = ["series", "release_year"]
    lengths = (unique.select(F.lit("All").alias("series"), "release_year", "length_sec")
               .unionByName(tagged.select(F.col("genre_cluster").alias("series"), "release_year", "length_sec"))
               .groupBy(*keys, "length_sec").agg(F.count("*").alias("rows")))
    group = Window.partitionBy(*keys)
    ranked = lengths.select(*keys, "length_sec", "rows", F.sum("rows").over(group.orderBy("length_sec")).alias("upto"), F.sum("rows").over(group).alias("n"))
    half = F.col("upto") - F.col("rows") + F.ceil(F.col("n") / 2)
    marks = ranked.select(*keys, F.inline(F.array(
        F.struct(F.col("upto").alias("rank"), F.col("length_sec").alias("to"), F.lit(None).cast("double").alias("from")),
        F.struct(half.alias("rank"), F.lit(None).cast("double").alias("to"), F.col("length_sec").alias("from")))))
    back = group.orderBy(F.desc("rank"), F.asc_nulls_last("to")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = marks.withColumn("to", F.last("to", ignorenulls=True).over(back)).where(F.col("from").isNotNull() & F.col("to").isNotNull())
    width = F.round((F.col("to") - F.col("from")) * 1000).cast("long")
    shortest = reached.groupBy(*keys).agg(F.min(F.struct(width.alias("width"), "from", "to")).alias("half"))
    quartiles = F.percentile("length_sec", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("rows"))
    spreads = lengths.groupBy(*keys).agg(F.sum("rows").alias("n"), quartiles.alias("q"))
    return spreads.join(shortest, keys).select(*keys, "n", ((F.col("q")[2] - F.col("q")[0]) / F.col("q")[1]).alias("spread"),
                                               F.col("half.from").alias("half_from"), F.col("half.to").alias("half_to"))


def _credited(unique: DataFrame, cfg: StudyConfig) -> DataFrame:
    return unique.where(~F.col("artist_name").isin("", cfg.unknown_artist))


def artist_cohort_lengths(unique: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Length statistics per era and the era in which the artist first appears.

    Recordings without a credited artist are left out. An artist's rows are counted by era and
    length before they meet the artist's first year, so a prolific one is no heavy group.
    """
    counts = _credited(unique, cfg).groupBy("artist_name", "era", "length_sec").agg(F.count("*").alias("rows"), F.min("release_year").alias("year"))
    artists = counts.groupBy("artist_name").agg(era_of(F.min("year"), cfg).alias("first_era"), F.collect_set("era").alias("eras"))
    present = artists.select("first_era", F.explode("eras").alias("era")).groupBy("first_era", "era").agg(F.count("*").alias("n_artists"))
    lengths = counts.join(artists.select("artist_name", "first_era"), "artist_name").groupBy("first_era", "era", "length_sec").agg(F.sum("rows").alias("rows"))
    stats = lengths.groupBy("first_era", "era").agg(*length_stats("length_sec", weight="rows"))
    return present.join(stats, ["first_era", "era"]).select("first_era", "era", "n_artists", "n", "mean_len", "median_len")


def track_versions(unique: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recordings that share title and artist with others, each compared with the earliest.

    Titles and artists are compared in lower case. Of a track's recordings, the one with the
    lowest year, then id, is the original. Only the original and a count are gathered per track,
    map-side first, and go back to the recordings, so a title that very many share stays spread.
    """
    rows = _credited(unique, cfg).select("recording_id", "release_year", "length_sec", F.lower("title").alias("title"), F.lower("artist_name").alias("artist"))
    tracks = rows.groupBy("title", "artist").agg(F.min(F.struct("release_year", "recording_id", "length_sec")).alias("original"),
                                                 F.count("*").alias("n_versions")).where("n_versions > 1")
    return rows.join(tracks, ["title", "artist"]).select(
        "recording_id", F.col("original.recording_id").alias("original_id"), "n_versions", (F.col("length_sec") - F.col("original.length_sec")).alias("length_diff"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the definitions as such, over rows and pairs of rows.
# ---------------------------------------------------------------------------

LENGTH_BREAK_YEAR_SQL = f"""
WITH rows AS (
  SELECT 'All' AS series, release_year, length_sec FROM ({UNIQUE_UNIT_SQL}) u
  UNION ALL SELECT genre_cluster, release_year, length_sec FROM ({TAGGED_UNIT_SQL}) t),
splits AS (
  SELECT r.series, c.release_year AS break_year, count(*) AS n,
    avg(length_sec) FILTER (r.release_year < c.release_year) AS mean_before,
    avg(length_sec) FILTER (r.release_year >= c.release_year) AS mean_after,
    var_pop(length_sec) FILTER (r.release_year < c.release_year) * count(*) FILTER (r.release_year < c.release_year)
      + var_pop(length_sec) FILTER (r.release_year >= c.release_year) * count(*) FILTER (r.release_year >= c.release_year) AS rest,
    var_pop(length_sec) * count(*) AS total
  FROM rows r JOIN (SELECT DISTINCT series, release_year FROM rows) c USING (series) GROUP BY ALL)
SELECT series, n, break_year, mean_before, mean_after, CASE WHEN total > 0 THEN 1 - rest / total END AS explained
FROM splits WHERE mean_before IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series ORDER BY rest, break_year) = 1
"""
LENGTH_TREND_SLOPES_SQL = f"""
WITH tagged AS ({TAGGED_UNIT_SQL}),
rows AS (
  SELECT 'overall' AS level, 'All' AS series, release_year AS x, length_sec AS y FROM ({UNIQUE_UNIT_SQL}) u
  UNION ALL SELECT 'cluster', genre_cluster, release_year, length_sec FROM tagged
  UNION ALL SELECT 'tag', genre_tag, release_year, length_sec FROM tagged)
SELECT level, series, count(*) AS n, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 3 AND min(x) < max(x) THEN sqrt(greatest(regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x), 0) / (count(*) - 2) / regr_sxx(y, x)) END AS std_err
FROM rows GROUP BY level, series
"""
ERA_RANK_COMPARISON_SQL = f"""
WITH lengths AS (SELECT era, length_sec, count(*) AS c FROM ({UNIQUE_UNIT_SQL}) u GROUP BY era, length_sec),
pairs AS (
  SELECT a.era AS era_a, b.era AS era_b, sum(a.c * b.c * CASE WHEN b.length_sec < a.length_sec THEN 1 WHEN b.length_sec = a.length_sec THEN 0.5 ELSE 0 END) AS shorter
  FROM lengths a JOIN lengths b ON a.era <> b.era GROUP BY a.era, b.era),
sizes AS (SELECT era, sum(c) AS n, min(CASE {" ".join(f"WHEN era = '{label}' THEN {i}" for i, label in enumerate(DEFAULT_CONFIG.era_labels))} END) AS place FROM lengths GROUP BY era),
ties AS (
  SELECT era_a, era_b, sum(t ** 3 - t) AS ties FROM (
    SELECT era_a, era_b, length_sec, sum(c) AS t FROM (SELECT DISTINCT era_a, era_b FROM pairs) p JOIN lengths l ON l.era IN (era_a, era_b) GROUP BY ALL) g GROUP BY ALL),
stats AS (
  SELECT era_a, era_b, a.n::DOUBLE AS na, b.n::DOUBLE AS nb, shorter / (a.n * b.n) AS p_shorter,
    sqrt(a.n * b.n / 12 * (a.n + b.n + 1 - ties / ((a.n + b.n) * (a.n + b.n - 1)))) AS s
  FROM pairs JOIN ties USING (era_a, era_b) JOIN sizes a ON a.era = era_a JOIN sizes b ON b.era = era_b WHERE a.place < b.place)
SELECT era_a, era_b, na::BIGINT AS n_a, nb::BIGINT AS n_b, p_shorter, CASE WHEN s > 0 THEN (p_shorter - 0.5) * na * nb / s END AS z FROM stats
"""
MIX_ADJUSTED_TREND_SQL = f"""
WITH t AS ({TAGGED_UNIT_SQL}),
cells AS (SELECT release_year, genre_cluster, avg(length_sec) AS m FROM t GROUP BY ALL),
weights AS (SELECT genre_cluster, count(*) / (SELECT count(*) FROM t) AS w FROM t GROUP BY genre_cluster),
years AS (SELECT release_year, count(*) AS n, avg(length_sec) AS mean_len FROM t GROUP BY release_year)
SELECT release_year, any_value(n) AS n, any_value(mean_len) AS mean_len, sum(w * m) / sum(w) AS adjusted_len
FROM cells JOIN weights USING (genre_cluster) JOIN years USING (release_year) GROUP BY release_year
"""
LENGTH_CONVERGENCE_SQL = f"""
WITH rows AS (
  SELECT 'All' AS series, release_year, length_sec FROM ({UNIQUE_UNIT_SQL}) u
  UNION ALL SELECT genre_cluster, release_year, length_sec FROM ({TAGGED_UNIT_SQL}) t),
placed AS (SELECT *, row_number() OVER (PARTITION BY series, release_year ORDER BY length_sec) AS r, count(*) OVER (PARTITION BY series, release_year) AS n FROM rows),
halves AS (
  SELECT a.series, a.release_year, a.length_sec AS half_from, b.length_sec AS half_to
  FROM placed a JOIN placed b ON b.series = a.series AND b.release_year = a.release_year AND b.r = a.r + (a.n + 1) // 2 - 1
  QUALIFY row_number() OVER (PARTITION BY a.series, a.release_year ORDER BY round((b.length_sec - a.length_sec) * 1000), a.length_sec) = 1),
spreads AS (
  SELECT series, release_year, count(*) AS n, (quantile_cont(length_sec, 0.75) - quantile_cont(length_sec, 0.25)) / median(length_sec) AS spread
  FROM rows GROUP BY series, release_year)
SELECT series, release_year, n, spread, half_from, half_to FROM spreads JOIN halves USING (series, release_year)
"""
_CREDITED_SQL = f"SELECT * FROM ({UNIQUE_UNIT_SQL}) u WHERE artist_name NOT IN ('', '{DEFAULT_CONFIG.unknown_artist}')"
ARTIST_COHORT_LENGTHS_SQL = f"""
SELECT first_era, era, count(DISTINCT artist_name) AS n_artists, count(*) AS n, avg(length_sec) AS mean_len, median(length_sec) AS median_len
FROM (SELECT *, first_value(era) OVER (PARTITION BY artist_name ORDER BY release_year) AS first_era FROM ({_CREDITED_SQL}) c) f
GROUP BY first_era, era
"""
TRACK_VERSIONS_SQL = f"""
SELECT recording_id, first_value(recording_id) OVER track AS original_id, count(*) OVER (PARTITION BY lower(title), lower(artist_name)) AS n_versions,
  length_sec - first_value(length_sec) OVER track AS length_diff
FROM ({_CREDITED_SQL}) c
WINDOW track AS (PARTITION BY lower(title), lower(artist_name) ORDER BY release_year, recording_id)
QUALIFY n_versions > 1
"""
