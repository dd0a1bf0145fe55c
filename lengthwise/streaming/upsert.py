"""Key-based upsert of landed page batches into a stored raw table.

The stored table keeps, per (recording_id, genre_tag), the candidate hit that
comes first by (page_offset, position, page_id), together with those ordering
columns. Merging is "keep the first under a total order", which is associative,
commutative and idempotent: any split of the pages into batches, in any arrival
order, merged any number of times, ends with the table a single batch run gives.

Layout under ``table_dir``:

* ``state/version=N/slot=S`` – what update N wrote. Keys are hashed into SLOTS slots. An
  update appends its own rows, and merges one slot only, in turn, with all that is stored for
  it. So a small batch rewrites a fixed small share of the table, and readers never need more
  than the last SLOTS versions (see :mod:`lengthwise.sources.versions`);
* ``ledger/version=N`` – ids of the pages merged by update N. Pages already in the
  ledger are skipped, so re-running a batch after a restart changes nothing.

Nothing is deleted here: :func:`unread_versions` lists the folders that no reader needs any
more, for whoever owns the table to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthwise.config import DEFAULT_CONFIG, StudyConfig
from lengthwise.operators.collection import (
    RAW_COLUMNS, RAW_KEY, collected_candidates, keep_first_hits,
)
from lengthwise.sources import versions
from lengthwise.sources.pages import scan_hits

SLOTS = 16

STATE_SCHEMA = ("recording_id string, title string, length_ms double, artist_name string, first_release_date string, "
                "release_year int, genre_tag string, length_sec double, genre_cluster string, era string, "
                "page_offset bigint, position int, page_id bigint")


def state_dir(table_dir: str) -> str:
    return f"{table_dir}/state"


def ledger_dir(table_dir: str) -> str:
    return f"{table_dir}/ledger"


def _merged_at(slot: Column, version: int) -> Column:
    """The last version, up to ``version``, that holds all rows of a slot."""
    return F.lit(version) - F.pmod(F.lit(version) - slot, F.lit(SLOTS))


def stored_rows(spark: SparkSession, table_dir: str, below: int | None = None, slot: int | None = None) -> DataFrame | None:
    """All rows that may still be the first of their key, of one slot or of all; None before the first update."""
    done = [v for v in versions.complete_versions(spark, state_dir(table_dir)) if below is None or v < below]
    if not done:
        return None
    paths = [versions.version_path(state_dir(table_dir), v) for v in done if v > done[-1] - SLOTS]
    rows = (spark.read.schema(f"{STATE_SCHEMA}, version int, slot int").option("basePath", state_dir(table_dir)).parquet(*paths)
            .where(F.col("version") >= _merged_at(F.col("slot"), done[-1])))
    return (rows if slot is None else rows.where(F.col("slot") == slot)).drop("version", "slot")


def current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The stored raw table in its published columns."""
    rows = stored_rows(spark, table_dir)
    return None if rows is None else keep_first_hits(rows).select(*RAW_COLUMNS)


def unread_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of versions that later ones have replaced in every slot."""
    done = versions.complete_versions(spark, state_dir(table_dir))
    return [versions.version_path(state_dir(table_dir), v) for v in done if v <= done[-1] - SLOTS]


def merge_candidates(spark: SparkSession, table_dir: str, candidates: DataFrame, version: int) -> None:
    """Write ``version``: the first of each key in ``candidates``, and of all rows stored for one slot."""
    stored = stored_rows(spark, table_dir, below=version, slot=version % SLOTS)
    merged = keep_first_hits(candidates if stored is None else stored.unionByName(candidates))
    slots = merged.withColumn("slot", F.pmod(F.xxhash64(*RAW_KEY), F.lit(SLOTS)).cast("int"))
    # Rebalancing gives each slot few files, and splits a slot that is large.
    slots.hint("rebalance", "slot").write.mode("overwrite").partitionBy("slot").parquet(versions.version_path(state_dir(table_dir), version))


def processed_pages(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Ids of every page merged so far, or None before the first update."""
    done = versions.complete_versions(spark, ledger_dir(table_dir))
    if not done:
        return None
    return spark.read.parquet(*[versions.version_path(ledger_dir(table_dir), v) for v in done])


def upsert_pages(spark: SparkSession, table_dir: str, pages: DataFrame, taxonomy: DataFrame,
                 cfg: StudyConfig = DEFAULT_CONFIG) -> int | None:
    """Merge one batch of landed pages into the stored table; returns the new version or None.

    Pages whose id is in the ledger are skipped. The merged state is written
    before the ledger entry, so a stop between the two only causes a harmless
    re-merge of the same pages on the next run.
    """
    done = processed_pages(spark, table_dir)
    fresh = pages if done is None else pages.join(done, on="page_id", how="left_anti")
    if fresh.isEmpty():
        return None
    latest = versions.latest_version(spark, state_dir(table_dir))
    version = 0 if latest is None else latest + 1
    merge_candidates(spark, table_dir, collected_candidates(scan_hits(fresh), taxonomy, cfg), version)
    versions.write_version(fresh.select("page_id").distinct(), ledger_dir(table_dir), version)
    return version
