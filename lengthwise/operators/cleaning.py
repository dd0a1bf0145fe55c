"""Cleaning the raw checkpoint into the two units of analysis.

The *tagged unit* keeps one valid row per (recording, tag) and feeds genre
comparisons; the *unique unit* keeps one canonical row per recording (its
alphabetically first tag) and feeds overall and era results. Raw text columns are
typed leniently (bad text becomes null), labels are recomputed, and validity
rules are applied before deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthwise.config import DEFAULT_CONFIG, StudyConfig
from lengthwise.functions import (
    blank_as_null, squish, parse_double, parse_truncated_int, era_of, canonical_cluster,
)
from lengthwise.operators.ordering import first_per_key

UNIT_COLUMNS = ("row_no", "recording_id", "title", "length_ms", "artist_name", "first_release_date",
                "release_year", "genre_tag", "length_sec", "genre_cluster", "era")
RAW_TEXT_COLUMNS = UNIT_COLUMNS[1:]

# Validity rules of the analytic stage, in the order they are reported.
ANALYTIC_RULES = ("no_id", "no_title", "no_year", "year_range", "no_length", "length_range",
                  "no_tag", "no_era", "bad_cluster")


def prepare_raw(raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed, normalised raw rows, one per input row (nothing is filtered).

    Empty text and ``NA`` are null in every column; title, artist and cluster are
    squished; year is truncated toward zero and lengths parsed as doubles (seconds
    are not recomputed from milliseconds); the era is recomputed from the year and
    the cluster is canonicalised. The stored era is kept as ``stored_era``.
    """
    t = {c: blank_as_null(c, cfg.missing_text) for c in RAW_TEXT_COLUMNS}
    # Empty text and ``NA`` are no numbers either, so numeric columns are parsed as they are.
    year = parse_truncated_int("release_year")
    return raw.select(
        "row_no",
        t["recording_id"].alias("recording_id"),
        squish(t["title"]).alias("title"),
        parse_double("length_ms").alias("length_ms"),
        squish(t["artist_name"]).alias("artist_name"),
        t["first_release_date"].alias("first_release_date"),
        year.alias("release_year"),
        t["genre_tag"].alias("genre_tag"),
        parse_double("length_sec").alias("length_sec"),
        canonical_cluster(t["genre_cluster"], cfg).alias("genre_cluster"),
        era_of(year, cfg).alias("era"),
        t["era"].alias("stored_era"),
    )


def analytic_reason(cfg: StudyConfig = DEFAULT_CONFIG):
    """First failed analytic rule of a prepared row, or null when it passes."""
    c = F.col
    return (
        F.when(c("recording_id").isNull(), F.lit("no_id"))
        .when(c("title").isNull() | (c("title") == ""), F.lit("no_title"))
        .when(c("release_year").isNull(), F.lit("no_year"))
        .when(~c("release_year").between(cfg.year_min, cfg.year_max), F.lit("year_range"))
        .when(c("length_sec").isNull(), F.lit("no_length"))
        .when(~c("length_sec").between(cfg.seconds_min, cfg.seconds_max), F.lit("length_range"))
        .when(c("genre_tag").isNull() | (c("genre_tag") == ""), F.lit("no_tag"))
        .when(c("era").isNull(), F.lit("no_era"))
        .when(c("genre_cluster").isNull(), F.lit("bad_cluster"))
    )


def valid_rows(raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Prepared rows that pass every analytic rule (duplicates still present).

    A filter parses a column anew for each comparison, so the years that are in bounds and
    belong to an era are listed and looked up once.
    """
    c = F.col
    prepared = prepare_raw(raw, cfg)
    years = [y for y in range(cfg.year_min, cfg.year_max + 1)
             if any(start <= y and (end is None or y <= end) for _, start, end in cfg.eras)]
    return prepared.where(
        c("recording_id").isNotNull() & c("genre_tag").isNotNull() & (c("genre_tag") != "")
        & c("release_year").isin(years) & c("length_sec").between(cfg.seconds_min, cfg.seconds_max)
        & c("genre_cluster").isNotNull() & (c("title") != "")
    ).select(*UNIT_COLUMNS)


def tagged_unit(raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One valid row per (recording_id, genre_tag): the lowest row_no after filtering."""
    return first_per_key(valid_rows(raw, cfg), ["recording_id", "genre_tag"], ["row_no"])


def unique_unit(raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One canonical row per recording: its smallest tag in code-point order.

    Deduplication by (recording, tag) followed by the canonical choice equals one
    top-1 per recording ordered by (tag, row_no), so a single shuffle suffices.
    """
    return first_per_key(valid_rows(raw, cfg), ["recording_id"], ["genre_tag", "row_no"])


def unique_from_tagged(tagged: DataFrame) -> DataFrame:
    """The unique unit from an already-built tagged unit."""
    return first_per_key(tagged, ["recording_id"], ["genre_tag", "row_no"])


def squish_text_columns(raw: DataFrame) -> DataFrame:
    """Row_no with squished title, artist and cluster text (no other change)."""
    return raw.select("row_no", *[squish(c).alias(c) for c in ("title", "artist_name", "genre_cluster")])


def enforce_types(raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed year and lengths of every raw row; bad text becomes null."""
    p = prepare_raw(raw, cfg)
    return p.select("row_no", "release_year", "length_ms", "length_sec")


def relabel_era(raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recomputed era of every raw row and whether the stored label disagrees (null-safe)."""
    p = prepare_raw(raw, cfg)
    return p.select("row_no", "release_year", "era",
                    (~F.col("stored_era").eqNullSafe(F.col("era"))).alias("stale"))


def standardise_cluster(raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Canonical cluster label of every raw row; unknown labels become null."""
    return prepare_raw(raw, cfg).select("row_no", "genre_cluster")


def analytic_filter(raw: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every raw row with ``kept`` and the first failed rule (``reason``), before deduplication."""
    reason = analytic_reason(cfg)
    return prepare_raw(raw, cfg).select(
        "row_no", reason.isNull().alias("kept"), reason.alias("reason"))


def first_copy_per_key(raw: DataFrame) -> DataFrame:
    """First stored copy of each (recording_id, genre_tag), nulls grouped as values.

    A hash aggregate with map-side combining: a hot pair shrinks to one partial row
    per task before the shuffle.
    """
    return (raw.groupBy("recording_id", "genre_tag")
            .agg(F.min("row_no").alias("row_no"), F.count(F.lit(1)).alias("n_copies"))
            .select("row_no", "recording_id", "genre_tag", "n_copies"))


def conflicting_copies(raw: DataFrame) -> DataFrame:
    """(recording_id, genre_tag) pairs whose stored copies differ in any column but row_no."""
    content = [c for c in RAW_TEXT_COLUMNS if c not in ("recording_id", "genre_tag")]
    per_version = (raw.where(F.col("recording_id").isNotNull() & F.col("genre_tag").isNotNull())
                   .groupBy("recording_id", "genre_tag", *content)
                   .agg(F.count(F.lit(1)).alias("_cnt"), F.min("row_no").alias("_first")))
    return (per_version.groupBy("recording_id", "genre_tag")
            .agg(F.sum("_cnt").cast("long").alias("n_copies"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.min("_first").alias("first_row_no"))
            .where(F.col("n_versions") >= 2))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaning queries, over a view named raw_tagged.
# ---------------------------------------------------------------------------

def _sql_blank(col: str) -> str:
    return f"(CASE WHEN {col} IN ('', 'NA') THEN NULL ELSE {col} END)"


def _sql_squish(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+', ' ', 'g'))"


def _sql_era(year: str, cfg: StudyConfig = DEFAULT_CONFIG) -> str:
    parts = []
    for label, start, end in cfg.eras:
        cond = f"{year} >= {start}" if end is None else f"{year} BETWEEN {start} AND {end}"
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "(CASE " + " ".join(parts) + " END)"


def _sql_cluster(expr: str, cfg: StudyConfig = DEFAULT_CONFIG) -> str:
    s = _sql_squish(expr)
    aliased = (f"(CASE WHEN {s} IS NULL OR {s} = '' THEN '{cfg.default_cluster}' "
               + " ".join(f"WHEN {s} = '{a}' THEN '{b}'" for a, b in cfg.cluster_aliases)
               + f" ELSE {s} END)")
    levels = ", ".join(f"'{v}'" for v in cfg.cluster_levels)
    return f"(CASE WHEN {aliased} IN ({levels}) THEN {aliased} END)"


def _sql_trunc_int(expr: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS INTEGER)"


PREPARED_RAW_SQL = f"""
SELECT row_no,
  {_sql_blank('recording_id')} AS recording_id,
  {_sql_squish(_sql_blank('title'))} AS title,
  TRY_CAST({_sql_blank('length_ms')} AS DOUBLE) AS length_ms,
  {_sql_squish(_sql_blank('artist_name'))} AS artist_name,
  {_sql_blank('first_release_date')} AS first_release_date,
  {_sql_trunc_int(_sql_blank('release_year'))} AS release_year,
  {_sql_blank('genre_tag')} AS genre_tag,
  TRY_CAST({_sql_blank('length_sec')} AS DOUBLE) AS length_sec,
  {_sql_cluster(_sql_blank('genre_cluster'))} AS genre_cluster,
  {_sql_era(_sql_trunc_int(_sql_blank('release_year')))} AS era,
  {_sql_blank('era')} AS stored_era
FROM raw_tagged
"""

_UNIT_COLS_SQL = ", ".join(UNIT_COLUMNS)

VALID_ROWS_SQL = f"""
SELECT {_UNIT_COLS_SQL} FROM ({PREPARED_RAW_SQL}) p
WHERE recording_id IS NOT NULL AND era IS NOT NULL AND genre_cluster IS NOT NULL
  AND genre_tag IS NOT NULL AND genre_tag <> '' AND title <> ''
  AND release_year BETWEEN {DEFAULT_CONFIG.year_min} AND {DEFAULT_CONFIG.year_max}
  AND length_sec BETWEEN {DEFAULT_CONFIG.seconds_min} AND {DEFAULT_CONFIG.seconds_max}
"""

TAGGED_UNIT_SQL = f"""
SELECT {_UNIT_COLS_SQL} FROM ({VALID_ROWS_SQL}) v
QUALIFY row_number() OVER (PARTITION BY recording_id, genre_tag ORDER BY row_no) = 1
"""

UNIQUE_UNIT_SQL = f"""
SELECT {_UNIT_COLS_SQL} FROM ({TAGGED_UNIT_SQL}) t
QUALIFY row_number() OVER (PARTITION BY recording_id ORDER BY genre_tag, row_no) = 1
"""

SQUISH_TEXT_COLUMNS_SQL = f"""
SELECT row_no, {_sql_squish('title')} AS title, {_sql_squish('artist_name')} AS artist_name,
  {_sql_squish('genre_cluster')} AS genre_cluster
FROM raw_tagged
"""

ENFORCE_TYPES_SQL = f"SELECT row_no, release_year, length_ms, length_sec FROM ({PREPARED_RAW_SQL}) p"

RELABEL_ERA_SQL = f"""
SELECT row_no, release_year, era, stored_era IS DISTINCT FROM era AS stale FROM ({PREPARED_RAW_SQL}) p
"""

STANDARDISE_CLUSTER_SQL = f"SELECT row_no, genre_cluster FROM ({PREPARED_RAW_SQL}) p"

ANALYTIC_FILTER_SQL = f"""
SELECT row_no, reason IS NULL AS kept, reason FROM (
  SELECT row_no, CASE
    WHEN recording_id IS NULL THEN 'no_id'
    WHEN title IS NULL OR title = '' THEN 'no_title'
    WHEN release_year IS NULL THEN 'no_year'
    WHEN release_year NOT BETWEEN {DEFAULT_CONFIG.year_min} AND {DEFAULT_CONFIG.year_max} THEN 'year_range'
    WHEN length_sec IS NULL THEN 'no_length'
    WHEN length_sec NOT BETWEEN {DEFAULT_CONFIG.seconds_min} AND {DEFAULT_CONFIG.seconds_max} THEN 'length_range'
    WHEN genre_tag IS NULL OR genre_tag = '' THEN 'no_tag'
    WHEN era IS NULL THEN 'no_era'
    WHEN genre_cluster IS NULL THEN 'bad_cluster'
  END AS reason
  FROM ({PREPARED_RAW_SQL}) p) r
"""

FIRST_COPY_PER_KEY_SQL = """
SELECT min(row_no) AS row_no, recording_id, genre_tag, count(*) AS n_copies
FROM raw_tagged GROUP BY recording_id, genre_tag
"""

CONFLICTING_COPIES_SQL = """
SELECT recording_id, genre_tag, count(*) AS n_copies,
  count(DISTINCT (title, length_ms, artist_name, first_release_date, release_year, length_sec,
                  genre_cluster, era)) AS n_versions,
  min(row_no) AS first_row_no
FROM raw_tagged WHERE recording_id IS NOT NULL AND genre_tag IS NOT NULL
GROUP BY recording_id, genre_tag
HAVING count(DISTINCT (title, length_ms, artist_name, first_release_date, release_year, length_sec,
                       genre_cluster, era)) >= 2
"""
