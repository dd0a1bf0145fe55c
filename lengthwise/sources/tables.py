"""Parquet tables of the study, read from one folder holding ``<name>.parquet`` entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

# Columns of each input table, in stored order.
TABLE_COLUMNS = {
    "tag_taxonomy": ("genre_tag", "genre_cluster", "list_position"),
    "recordings": ("recording_id", "title", "length_ms", "first_release_date", "artist_credit",
                   "tags", "search_score", "last_modified"),
    "search_pages": ("page_id", "genre_tag", "page_offset", "fetched_at", "landed_at",
                     "http_status", "body"),
    "raw_tagged": ("row_no", "recording_id", "title", "length_ms", "artist_name",
                   "first_release_date", "release_year", "genre_tag", "length_sec",
                   "genre_cluster", "era"),
    "selections": ("selection_id", "year_from", "year_to", "genre_cluster", "genre_tag",
                   "statistic", "requested_at"),
}


class MissingInputError(FileNotFoundError):
    """Raised before any work when one or more inputs are missing; names all of them."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of ``base_dir``; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def require_tables(spark: SparkSession, base_dir: str, names) -> dict:
    """Resolve every named table; raise one :class:`MissingInputError` naming all missing ones."""
    found, missing = {}, []
    for name in names:
        try:
            found[name] = read_table(spark, base_dir, name)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                missing.append(table_path(base_dir, name))
            else:
                raise
    if missing:
        raise MissingInputError("missing input(s): " + ", ".join(missing))
    return found


def read_tables(spark: SparkSession, base_dir: str, *names) -> list:
    """Several tables at once, after checking that all of them exist."""
    tables = require_tables(spark, base_dir, names)
    return [tables[n] for n in names]
