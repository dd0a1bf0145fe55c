"""Jobs over the searchable catalogue (``recordings``) and the tag taxonomy.

They derive the study's collected columns per recording and draw the study
sample from the catalogue: tag hits in the release window, page offsets per tag,
whole sampled pages, and the sampled raw table, written and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lengthwise.config import DEFAULT_CONFIG, StudyConfig
from lengthwise.operators import sampling
from lengthwise.sources import read_table, read_tables
from lengthwise.sources.workspace import job_path


def _catalog(spark: SparkSession, base_dir: str):
    return read_tables(spark, base_dir, "recordings", "tag_taxonomy")


def first_artist_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.first_artist_names(read_table(spark, base_dir, "recordings"))


def release_year_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release year of every catalogue recording, read from its partial first-release date."""
    return sampling.release_years(read_table(spark, base_dir, "recordings"))


def length_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track length in seconds of every catalogue recording."""
    return sampling.length_seconds(read_table(spark, base_dir, "recordings"))


def collected_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue recordings with whether they pass the at-collection rules, and the first rule failed."""
    return sampling.collected_filter(read_table(spark, base_dir, "recordings"))


def catalog_tag_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.catalog_tag_hits(*_catalog(spark, base_dir))


def catalog_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue hits per taxonomy tag in the release window; zero where none."""
    return sampling.hit_counts(*_catalog(spark, base_dir))


def first_page_offsets(spark: SparkSession, base_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    counts = sampling.hit_counts(*_catalog(spark, base_dir), cfg)
    return sampling.first_page_offsets(counts, cfg.page_size, cfg.pages_per_tag)


def random_page_offsets(spark: SparkSession, base_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    counts = sampling.hit_counts(*_catalog(spark, base_dir), cfg)
    return sampling.random_page_offsets(counts, cfg.page_size, cfg.pages_per_tag, cfg.seed)


def take_pages(spark: SparkSession, base_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hits on each tag's first pages. Only those that the pages can hold are ranked and moved."""
    recordings, taxonomy = _catalog(spark, base_dir)
    hits = sampling.top_hits(recordings, taxonomy, cfg.page_size * cfg.pages_per_tag, cfg)
    offsets = sampling.first_page_offsets(sampling.hit_counts(recordings, taxonomy, cfg),
                                          cfg.page_size, cfg.pages_per_tag)
    return (sampling.take_pages(hits, offsets, cfg.page_size)
            .select("genre_tag", "page_offset", "hit_rank", "recording_id"))


def search_rank_bias(spark: SparkSession, base_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether the top of each tag's search results differs in length from all its results."""
    return sampling.search_rank_bias(*_catalog(spark, base_dir), cfg)


def _write_sample(spark: SparkSession, raw: DataFrame, name: str, base_dir: str) -> DataFrame:
    path = job_path(spark, name, "raw_tagged")
    raw.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sample_catalog_first_pages(spark: SparkSession, base_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The study sample from each tag's first pages, written as the raw table and read back."""
    recordings, taxonomy = _catalog(spark, base_dir)
    top = sampling.top_hits(recordings, taxonomy, cfg.page_size * cfg.pages_per_tag, cfg)
    raw = sampling.sampled_raw(top, taxonomy, cfg.page_size, cfg)
    return _write_sample(spark, raw, "sample_catalog_first_pages", base_dir)


def sample_catalog_random_pages(spark: SparkSession, base_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The study sample from random pages of each tag, written as the raw table and read back."""
    recordings, taxonomy = _catalog(spark, base_dir)
    hits = sampling.catalog_tag_hits(recordings, taxonomy, cfg)
    offsets = sampling.random_page_offsets(sampling.hit_counts(recordings, taxonomy, cfg),
                                           cfg.page_size, cfg.pages_per_tag, cfg.seed)
    sampled = sampling.take_pages(hits, offsets, cfg.page_size)
    raw = sampling.sampled_raw(sampled, taxonomy, cfg.page_size, cfg)
    return _write_sample(spark, raw, "sample_catalog_random_pages", base_dir)
