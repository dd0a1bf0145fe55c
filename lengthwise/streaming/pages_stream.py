"""Structured Streaming: the raw collected table built from pages as they land.

Each micro-batch of landed pages is parsed once and stored (hits and quarantined
pages apart, under the batch's version), then its valid hits are merged into the
stored raw table by key with :func:`lengthwise.streaming.upsert.merge_candidates`.
The merge keeps the first hit by (page_offset, position, page_id) whatever the
arrival order, so late and re-fetched pages are never dropped and never counted
twice. Micro-batch ids are stable across restarts, and every write of batch ``N``
goes to ``version=N``, so a batch replayed from the checkpoint rewrites the same
folders with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lengthwise.config import DEFAULT_CONFIG, StudyConfig
from lengthwise.operators.collection import collected_candidates
from lengthwise.sources import versions
from lengthwise.sources.pages import land_pages
from lengthwise.streaming import upsert

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("genre_tag", T.StringType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Every quarantined page seen so far: page_id, genre_tag, page_offset, reason."""
    done = versions.complete_versions(spark, f"{out_dir}/landed")
    if not done:
        return None
    paths = [versions.version_path(f"{out_dir}/landed", v) for v in done]
    stored = spark.read.option("basePath", f"{out_dir}/landed").parquet(*paths)
    return (stored.where(F.col("kind") == "quarantine")
            .select("page_id", "genre_tag", "page_offset", "reason").dropDuplicates(["page_id"]))


def process_pages_batch(batch: DataFrame, batch_id: int, taxonomy: DataFrame, out_dir: str,
                        cfg: StudyConfig = DEFAULT_CONFIG) -> None:
    """Land one micro-batch of pages and merge its hits into the stored raw table."""
    spark = batch.sparkSession
    landed = versions.version_path(f"{out_dir}/landed", batch_id)
    land_pages(batch).write.mode("overwrite").partitionBy("kind").parquet(landed)
    stored = spark.read.parquet(landed)
    hits = stored.where(F.col("kind") == "hit").drop("kind", "reason")
    upsert.merge_candidates(spark, out_dir, collected_candidates(hits, taxonomy, cfg), batch_id)


def start_pages_to_raw(spark: SparkSession, landing_dir: str, taxonomy: DataFrame, out_dir: str,
                       checkpoint_dir: str, files_per_batch: int = 1,
                       cfg: StudyConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Start the stream over parquet files of landed pages; processes what is there, then stops.

    Use ``current_raw_table`` to read the result after ``awaitTermination``.
    """
    source = (spark.readStream.schema(PAGES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    return (source.writeStream
            .foreachBatch(lambda df, bid: process_pages_batch(df, bid, taxonomy, out_dir, cfg))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())


def current_raw_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return upsert.current_table(spark, out_dir)
