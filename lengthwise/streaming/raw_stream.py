"""Structured Streaming over raw collected rows: the tagged unit and the yearly series.

Raw rows carry their collection order (``row_no``) but may arrive in any order. Each
micro-batch is cleaned and filtered as in
:func:`lengthwise.operators.cleaning.tagged_unit` and reduced to its first valid copy
per (recording_id, genre_tag). Copies that come after a stored one in collection order
are discarded; the rest is appended as the batch's own version. Readers take the first
copy per key over all complete versions. A batch replayed after a restart rewrites its
own version and only compares against earlier ones, so replays change nothing.

The yearly series is kept as a (release_year, length, count) histogram of the
recordings' canonical rows (a recording's row with its smallest tag). A batch only
touches the recordings it brings rows for: their canonical rows before and after
the batch are looked up, their old contribution is subtracted from the previous
histogram and the new one added. A later row with a smaller tag can move a
recording to another year; the subtraction handles that. The histogram is bounded
by years x distinct lengths, and the yearly statistics (count, mean, exact
median) are read from it, so a batch never reshuffles the whole tagged table.
Each batch writes its own histogram and series version from versions below it,
so a replayed batch writes the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lengthwise.config import DEFAULT_CONFIG, StudyConfig
from lengthwise.functions import length_stats
from lengthwise.operators import cleaning
from lengthwise.operators.ordering import first_per_key
from lengthwise.sources import versions

KEY = ["recording_id", "genre_tag"]

RAW_TAGGED_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in cleaning.RAW_TEXT_COLUMNS])


def tagged_dir(out_dir: str) -> str:
    return f"{out_dir}/tagged"


def yearly_dir(out_dir: str) -> str:
    return f"{out_dir}/yearly_overall"


def histogram_dir(out_dir: str) -> str:
    return f"{out_dir}/canonical_histogram"


def stored_copies(spark: SparkSession, out_dir: str, below: int | None = None) -> DataFrame | None:
    """Union of the complete tagged versions (only those below ``below`` when given).

    A key has several copies if a later batch brought one that was collected earlier.
    """
    done = [v for v in versions.complete_versions(spark, tagged_dir(out_dir)) if below is None or v < below]
    if not done:
        return None
    return spark.read.parquet(*[versions.version_path(tagged_dir(out_dir), v) for v in done])


def stored_tagged(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The tagged unit of all rows processed so far."""
    copies = stored_copies(spark, out_dir)
    return None if copies is None else first_per_key(copies, KEY, ["row_no"])


def process_raw_batch(batch: DataFrame, batch_id: int, out_dir: str, with_yearly: bool = False,
                      cfg: StudyConfig = DEFAULT_CONFIG) -> None:
    """Clean one micro-batch of raw rows, append its new keys, and refresh the yearly series."""
    spark = batch.sparkSession
    fresh = first_per_key(cleaning.valid_rows(batch, cfg), KEY, ["row_no"])
    seen = stored_copies(spark, out_dir, below=batch_id)
    if seen is None:
        new = fresh
    else:
        # Stored keys are filtered by the batch's keys first (a probe of the small
        # side), so the stored table is scanned but never shuffled.
        stored_keys = (seen.select(*KEY, "row_no").join(fresh.select(*KEY), on=KEY, how="left_semi")
                       .groupBy(*KEY).agg(F.min("row_no").alias("_stored_no")))
        new = (fresh.join(stored_keys, on=KEY, how="left")
               .where(F.col("_stored_no").isNull() | (F.col("row_no") < F.col("_stored_no")))
               .select(*fresh.columns))
    new = versions.write_version(new, tagged_dir(out_dir), batch_id)
    if with_yearly:
        hist = versions.write_version(updated_histogram(spark, out_dir, new, seen, batch_id),
                                      histogram_dir(out_dir), batch_id)
        yearly = hist.groupBy("release_year").agg(*length_stats(weight="cnt"))
        versions.write_version(yearly, yearly_dir(out_dir), batch_id)


def updated_histogram(spark: SparkSession, out_dir: str, new: DataFrame, seen: DataFrame | None,
                      batch_id: int) -> DataFrame:
    """The canonical-row histogram after the batch's ``new`` tagged rows.

    Only recordings with new rows can change their canonical row; their rows stored
    before the batch are found with a semi join on the batch's recording ids.
    """
    cols = ["recording_id", "genre_tag", "row_no", "release_year", "length_sec"]
    touched = new.select("recording_id").distinct()
    before = (new.where(F.lit(False)) if seen is None
              else seen.join(touched, "recording_id", "left_semi")).select(*cols)
    after = before.unionByName(new.select(*cols))

    def canonical(df, sign):
        return (first_per_key(df, ["recording_id"], ["genre_tag", "row_no"])
                .select("release_year", "length_sec", F.lit(sign).cast("long").alias("cnt")))

    delta = canonical(after, 1).unionByName(canonical(before, -1))
    prev_v = versions.latest_version(spark, histogram_dir(out_dir), below=batch_id)
    if prev_v is not None:
        delta = delta.unionByName(versions.read_version(spark, histogram_dir(out_dir), prev_v))
    return (delta.groupBy("release_year", "length_sec").agg(F.sum("cnt").cast("long").alias("cnt"))
            .where(F.col("cnt") != 0))


def start_raw_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     with_yearly: bool = False, files_per_batch: int = 1,
                     cfg: StudyConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Start the stream over parquet files of raw rows; processes what is there, then stops."""
    source = (spark.readStream.schema(RAW_TAGGED_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    return (source.writeStream
            .foreachBatch(lambda df, bid: process_raw_batch(df, bid, out_dir, with_yearly, cfg))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())


def current_yearly(spark: SparkSession, out_dir: str) -> DataFrame | None:
    v = versions.latest_version(spark, yearly_dir(out_dir))
    return None if v is None else versions.read_version(spark, yearly_dir(out_dir), v)
