"""Reading input tables, and storing intermediate ones where every executor can reach them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthwise.sources.workspace import work_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the running tasks only, and later
    steps read the columns they need. Shuffle files of the write are deleted as soon as it
    ends, since otherwise they stay on disk until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path = work_path(spark, name, uuid.uuid4().hex)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` has written and given back; nothing may read them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def lowest_hashes(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """The ``size`` rows of ``df`` with the lowest hash of ``keys``, in one partition.

    The limit is found on hashes alone, so that only about ``size`` whole rows are moved.
    """
    value = F.xxhash64(*keys)
    last = df.select(value.alias("value")).orderBy("value").limit(size).agg(F.max("value")).first()[0]
    return df.where(value <= F.lit(last)).orderBy(value, *keys).limit(size).coalesce(1)
