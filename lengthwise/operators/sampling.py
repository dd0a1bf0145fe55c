"""Stratified page sampling over a catalogue table, for every tag at once.

A tag search returns the catalogue's recordings that carry the tag and were first
released in the study window, ranked by relevance. The study samples whole result
pages per tag: the first pages, or a reproducible random draw of pages. Here the
ranking and the page draw are Spark jobs over the whole catalogue:

* ranks within a tag come from a range-partitioned sort (see
  :func:`~lengthwise.operators.ordering.dense_rank_within`), so a tag holding a large
  share of the catalogue is spread over many tasks;
* first pages need only each tag's top ``pages * limit`` hits, a per-tag top-k
  that Spark reduces map-side before the shuffle;
* random pages are drawn by hashing (seed, tag, page) and keeping the smallest
  keys, so the draw does not depend on partitioning or on the order of tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lengthwise.config import DEFAULT_CONFIG, StudyConfig
from lengthwise.functions import ms_to_seconds, year_of_date, first_artist_name, credit_variant
from lengthwise.operators.collection import collect_raw, _VALID_SQL, first_artist_sql
from lengthwise.operators.cleaning import _sql_squish, _sql_era, _sql_trunc_int
from lengthwise.operators.marts import stats_by
from lengthwise.operators.ordering import dense_rank_within

HIT_FIELDS = ("recording_id", "title", "length_ms", "first_release_date", "artist_credit")

# Pages enumerated per generated chunk when drawing random pages of a large tag.
PAGE_CHUNK = 4096

_PARTIAL_DATE = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"


def release_day(date) -> Column:
    """First day of a partial date ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD``; null for other text."""
    d = F.col(date) if isinstance(date, str) else date
    padded = (F.when(F.length(d) == 4, F.concat(d, F.lit("-01-01")))
              .when(F.length(d) == 7, F.concat(d, F.lit("-01")))
              .otherwise(d))
    return F.when(d.rlike(_PARTIAL_DATE), F.try_to_date(padded, "yyyy-MM-dd"))


def tag_matches(recordings: DataFrame, taxonomy: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """(genre_tag, recording fields, search_score) per recording and taxonomy tag it matches.

    Tags are trimmed and lower-cased and de-duplicated inside each row before the
    explode, so a recording counts once per tag without a shuffle. The release
    window filter runs before the explode.
    """
    start, end = cfg.release_window
    day = release_day("first_release_date")
    in_window = recordings.where(day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    tags = F.array_distinct(F.transform("tags", lambda t: F.lower(F.trim(t))))
    exploded = in_window.select(F.explode(tags).alias("genre_tag"), "search_score", *HIT_FIELDS)
    return exploded.join(taxonomy.select("genre_tag"), on="genre_tag", how="left_semi")


def catalog_tag_hits(recordings: DataFrame, taxonomy: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG,
                     num_partitions: int | None = None) -> DataFrame:
    """Every hit of every taxonomy tag, ranked from 0 by score descending, then id."""
    matches = tag_matches(recordings, taxonomy, cfg)
    ranked = dense_rank_within(matches, ["genre_tag"], [F.desc("search_score"), F.asc("recording_id")],
                               rank_col="hit_rank", num_partitions=num_partitions)
    return ranked.select("genre_tag", "hit_rank", *HIT_FIELDS)


def top_hits(recordings: DataFrame, taxonomy: DataFrame, k: int, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``k`` best-ranked hits of each tag, with their rank.

    A row-number filter over the tag window, which Spark plans as a partial
    group limit before the shuffle: at most ``k`` rows per tag leave each task.
    """
    w = Window.partitionBy("genre_tag").orderBy(F.desc("search_score"), F.asc("recording_id"))
    matches = tag_matches(recordings, taxonomy, cfg)
    return (matches.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
            .select("genre_tag", (F.col("_rn") - 1).cast("long").alias("hit_rank"), *HIT_FIELDS))


def hit_counts(recordings: DataFrame, taxonomy: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hits per taxonomy tag in the release window; 0 when none."""
    counts = tag_matches(recordings, taxonomy, cfg).groupBy("genre_tag").agg(F.count(F.lit(1)).alias("_n"))
    return (taxonomy.select("genre_tag").join(counts, on="genre_tag", how="left")
            .select("genre_tag", F.coalesce("_n", F.lit(0)).cast("long").alias("n_hits")))


def first_page_offsets(counts: DataFrame, limit: int = 100, pages: int = 4) -> DataFrame:
    """Offsets 0, limit, ... below each tag's hit count, at most ``pages``; none for zero hits."""
    n = F.col("n_hits")
    top = F.least(n, F.lit(pages * limit).cast("long")) - 1
    return (counts.where(n > 0)
            .select("genre_tag", F.explode(F.sequence(F.lit(0).cast("long"), top, F.lit(limit).cast("long")))
                    .alias("page_offset")))


def random_page_offsets(counts: DataFrame, limit: int = 100, pages: int = 4, seed: int = 122,
                        chunk: int = PAGE_CHUNK) -> DataFrame:
    """Up to ``pages`` distinct page offsets per tag, drawn without replacement for ``seed``.

    Every page of a tag gets the key xxhash64(seed, tag, page) and the smallest
    keys win. Pages are enumerated in chunks spread over tasks, so a tag with
    millions of pages is not enumerated by one task, and the per-tag top-k is
    reduced map-side. Output also carries ``draw``, the 1-based order of the offset
    within its tag.
    """
    n = F.col("n_hits")
    n_pages = F.ceil(n / F.lit(limit)).cast("long")
    chunks = (counts.where(n > 0)
              .select("genre_tag", n_pages.alias("_pages"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n_pages - 1) / F.lit(chunk)).cast("long")))
                      .alias("_chunk")))
    spread = chunks.repartition("genre_tag", "_chunk")
    page = F.explode(F.sequence(F.col("_chunk") * chunk,
                                F.least(F.col("_chunk") * chunk + (chunk - 1), F.col("_pages") - 1)))
    candidates = spread.select("genre_tag", page.alias("_page")).withColumn(
        "_key", F.xxhash64(F.lit(seed), "genre_tag", "_page"))
    w = Window.partitionBy("genre_tag").orderBy("_key", "_page")
    chosen = candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= pages)
    return chosen.select("genre_tag", (F.col("_page") * limit).alias("page_offset"),
                         F.col("_rn").cast("int").alias("draw"))


def take_pages(hits: DataFrame, offsets: DataFrame, limit: int = 100) -> DataFrame:
    """Every hit whose page (floor(rank / limit) * limit) is a chosen offset of its tag.

    The offsets table has at most ``pages`` rows per tag; the optimizer broadcasts it
    when its measured size allows.
    """
    page = (F.floor(F.col("hit_rank") / F.lit(limit)) * F.lit(limit)).cast("long")
    return (hits.withColumn("page_offset", page)
            .join(offsets.select("genre_tag", F.col("page_offset").cast("long").alias("page_offset")),
                  on=["genre_tag", "page_offset"], how="left_semi"))


def sampled_raw(sampled: DataFrame, taxonomy: DataFrame, limit: int = 100,
                cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sampled hits treated as landed hits: flattened, filtered, labelled and deduplicated."""
    page = (F.floor(F.col("hit_rank") / F.lit(limit)) * F.lit(limit)).cast("long")
    as_landed = sampled.select(
        F.lit(None).cast("long").alias("page_id"), "genre_tag", page.alias("page_offset"),
        (F.col("hit_rank") - page).cast("int").alias("position"), *HIT_FIELDS)
    return collect_raw(as_landed, taxonomy, cfg)


# ---------------------------------------------------------------------------
# Per-recording columns of the catalogue.
# ---------------------------------------------------------------------------

COLLECTED_RULES = ("no_length", "bad_length", "no_year", "year_range", "too_short", "too_long")


def collected_reason(cfg: StudyConfig = DEFAULT_CONFIG) -> Column:
    """First failed at-collection rule of a catalogue recording, or null."""
    ms = F.col("length_ms")
    year = year_of_date("first_release_date")
    sec = ms_to_seconds(ms)
    return (F.when(ms.isNull(), F.lit("no_length"))
            .when(ms <= 0, F.lit("bad_length"))
            .when(year.isNull(), F.lit("no_year"))
            .when(~year.between(cfg.year_min, cfg.year_max), F.lit("year_range"))
            .when(sec < cfg.seconds_min, F.lit("too_short"))
            .when(sec > cfg.seconds_max, F.lit("too_long")))


def collected_filter(recordings: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    reason = collected_reason(cfg)
    return recordings.select("recording_id", reason.isNull().alias("kept"), reason.alias("reason"))


def search_rank_bias(recordings: DataFrame, taxonomy: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median length of each tag's best-ranked hits beside that of all its hits.

    The top is the hits that the first pages hold; of both sets only hits that pass the
    collection rules count. All hits are reduced to counts per length, and only the top is ranked.
    """
    def stats(hits: DataFrame, name: str) -> DataFrame:
        valid = hits.where(collected_reason(cfg).isNull()).select("genre_tag", ms_to_seconds("length_ms").alias("length_sec"))
        return stats_by(valid, ["genre_tag"]).select("genre_tag", F.col("n").alias(f"n_{name}"), F.col("median_len").alias(f"median_{name}"))

    top = top_hits(recordings, taxonomy, cfg.page_size * cfg.pages_per_tag, cfg)
    return (stats(tag_matches(recordings, taxonomy, cfg), "all").join(stats(top, "top"), "genre_tag", "left")
            .select("genre_tag", "n_all", "median_all", F.coalesce("n_top", F.lit(0)).alias("n_top"), "median_top"))


def first_artist_names(recordings: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return recordings.select(
        "recording_id", first_artist_name(credit_variant("artist_credit"), cfg.unknown_artist).alias("artist_name"))


def release_years(recordings: DataFrame) -> DataFrame:
    return recordings.select("recording_id", year_of_date("first_release_date").alias("release_year"))


def length_seconds(recordings: DataFrame) -> DataFrame:
    return recordings.select("recording_id", ms_to_seconds("length_ms").alias("length_sec"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the views recordings and tag_taxonomy.
# ---------------------------------------------------------------------------

_DAY_SQL = """(CASE WHEN regexp_full_match(first_release_date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')
  THEN TRY_CAST(CASE length(first_release_date) WHEN 4 THEN first_release_date || '-01-01'
    WHEN 7 THEN first_release_date || '-01' ELSE first_release_date END AS DATE) END)"""

_MATCHES_SQL = f"""
SELECT DISTINCT m.genre_tag, r.recording_id, r.title, r.length_ms, r.first_release_date, r.artist_credit,
  r.search_score
FROM (SELECT *, unnest(tags) AS _t FROM recordings
      WHERE {_DAY_SQL} BETWEEN DATE '{DEFAULT_CONFIG.release_window[0]}'
                           AND DATE '{DEFAULT_CONFIG.release_window[1]}') r
JOIN tag_taxonomy m ON m.genre_tag = lower(trim(r._t))
"""

CATALOG_TAG_HITS_SQL = f"""
SELECT genre_tag,
  CAST(row_number() OVER (PARTITION BY genre_tag ORDER BY search_score DESC, recording_id) - 1 AS BIGINT)
    AS hit_rank,
  recording_id, title, length_ms, first_release_date, artist_credit
FROM ({_MATCHES_SQL}) m
"""

CATALOG_HIT_COUNTS_SQL = f"""
SELECT t.genre_tag, CAST(coalesce(c.n, 0) AS BIGINT) AS n_hits
FROM tag_taxonomy t LEFT JOIN (SELECT genre_tag, count(*) AS n FROM ({_MATCHES_SQL}) m GROUP BY genre_tag) c
  USING (genre_tag)
"""

FIRST_PAGE_OFFSETS_SQL = f"""
SELECT genre_tag, CAST(unnest(range(0, least(n_hits, 400), 100)) AS BIGINT) AS page_offset
FROM ({CATALOG_HIT_COUNTS_SQL}) c WHERE n_hits > 0
"""

TAKE_PAGES_SQL = f"""
SELECT h.genre_tag, CAST(floor(h.hit_rank / 100) * 100 AS BIGINT) AS page_offset, h.hit_rank, h.recording_id
FROM ({CATALOG_TAG_HITS_SQL}) h
JOIN ({FIRST_PAGE_OFFSETS_SQL}) o
  ON o.genre_tag = h.genre_tag AND o.page_offset = CAST(floor(h.hit_rank / 100) * 100 AS BIGINT)
"""

SAMPLE_CATALOG_FIRST_PAGES_SQL = f"""
WITH f AS (
  SELECT recording_id, {_sql_squish('title')} AS title, CAST(length_ms AS DOUBLE) AS length_ms,
    {first_artist_sql('CAST(artist_credit AS JSON)')} AS artist_name, first_release_date,
    {_sql_trunc_int('substr(first_release_date, 1, 4)')} AS release_year, genre_tag,
    length_ms / 1000.0 AS length_sec
  FROM ({CATALOG_TAG_HITS_SQL}) h WHERE hit_rank < 400)
SELECT recording_id, title, length_ms, artist_name, first_release_date, release_year, f.genre_tag, length_sec,
  t.genre_cluster, {_sql_era('release_year')} AS era
FROM f JOIN tag_taxonomy t USING (genre_tag)
WHERE {_VALID_SQL}
"""

_YEAR_SQL = _sql_trunc_int("substr(first_release_date, 1, 4)")

COLLECTED_FILTER_SQL = f"""
SELECT recording_id, reason IS NULL AS kept, reason FROM (
  SELECT recording_id, CASE
    WHEN length_ms IS NULL THEN 'no_length'
    WHEN length_ms <= 0 THEN 'bad_length'
    WHEN {_YEAR_SQL} IS NULL THEN 'no_year'
    WHEN {_YEAR_SQL} NOT BETWEEN {DEFAULT_CONFIG.year_min} AND {DEFAULT_CONFIG.year_max} THEN 'year_range'
    WHEN length_ms / 1000.0 < {DEFAULT_CONFIG.seconds_min} THEN 'too_short'
    WHEN length_ms / 1000.0 > {DEFAULT_CONFIG.seconds_max} THEN 'too_long'
  END AS reason FROM recordings) r
"""

FIRST_ARTIST_NAME_SQL = f"""
SELECT recording_id, {first_artist_sql('CAST(artist_credit AS JSON)')} AS artist_name FROM recordings
"""

RELEASE_YEAR_OF_SQL = f"SELECT recording_id, {_YEAR_SQL} AS release_year FROM recordings"

LENGTH_SECONDS_SQL = "SELECT recording_id, length_ms / 1000.0 AS length_sec FROM recordings"


SEARCH_RANK_BIAS_SQL = f"""
SELECT genre_tag, count(*) AS n_all, median(length_ms / 1000.0) AS median_all,
  count(*) FILTER (hit_rank < 400) AS n_top, median(length_ms / 1000.0) FILTER (hit_rank < 400) AS median_top
FROM ({CATALOG_TAG_HITS_SQL}) h JOIN ({COLLECTED_FILTER_SQL}) c USING (recording_id) WHERE kept GROUP BY genre_tag
"""
