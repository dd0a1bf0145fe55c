"""Incremental collection: landed pages merged batch by batch into a stored raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthwise.config import DEFAULT_CONFIG, StudyConfig
from lengthwise.sources import read_tables
from lengthwise.sources.workspace import job_path
from lengthwise.streaming import upsert


def landing_batches(pages: DataFrame, unit: str = "day") -> list:
    """The distinct landing periods of the pages, oldest first (one entry per period)."""
    period = F.date_trunc(unit, "landed_at").alias("_period")
    return [r["_period"] for r in pages.select(period).distinct().orderBy("_period").collect()]


def upsert_in_batches(spark: SparkSession, pages: DataFrame, taxonomy: DataFrame, table_dir: str,
                      unit: str = "day", cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge the pages into the stored table one landing period at a time; return the table.

    Only the list of periods reaches the driver (one value per period). Each
    period's pages are merged with :func:`lengthwise.streaming.upsert.upsert_pages`,
    so re-running after a stop skips the pages already merged.
    """
    period = F.date_trunc(unit, "landed_at")
    for start in landing_batches(pages, unit):
        upsert.upsert_pages(spark, table_dir, pages.where(period == F.lit(start)), taxonomy, cfg)
    return upsert.current_table(spark, table_dir)


def incremental_raw_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw collected table built by daily upserts of the landed pages."""
    pages, taxonomy = read_tables(spark, base_dir, "search_pages", "tag_taxonomy")
    return upsert_in_batches(spark, pages, taxonomy, job_path(spark, "incremental_raw_upsert"))
