"""Order-dependent operators: first row per key, and dense ranks that survive skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lengthwise.sources.workspace import checkpoint_root


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (which must break all ties).

    Planned as a window top-1, which Spark executes with a partial group limit before
    the shuffle, so a hot key is reduced to one row per map task before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dense_rank_within(df: DataFrame, group_cols, order_cols, rank_col: str = "rank",
                      num_partitions: int | None = None) -> DataFrame:
    """0-based position of each row within its group under a total order.

    A window partitioned by the group would send a whole group to one task, which
    fails when one group holds a large share of the rows. Instead the rows are
    range-partitioned on (group, order), sorted within partitions, and numbered in
    place; a small table of per-(partition, group) counts gives each partition's
    starting offset within the group. ``order_cols`` must make the order total.
    The numbered rows are checkpointed under the session's checkpoint folder.
    """
    sort_cols = [F.col(c) if isinstance(c, str) else c for c in group_cols] + list(order_cols)
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = (df.repartitionByRange(int(n), *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # The numbering depends on physical partitions, and it is read twice below, so
    # it is stored once (a reliable checkpoint) and both reads see the same rows.
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    gkeys = list(group_cols)
    per_part = ranged.groupBy("_pid", *gkeys).agg(
        F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*gkeys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    joined = ranged.join(offsets.select("_pid", *gkeys, "_first_mid", "_before"),
                         on=["_pid", *gkeys], how="inner")
    return (joined.withColumn(rank_col, (F.col("_mid") - F.col("_first_mid") + F.col("_before")).cast("long"))
            .drop("_pid", "_mid", "_first_mid", "_before"))
