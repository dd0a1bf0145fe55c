"""Versioned parquet tables: each update writes ``version=N`` and readers take the newest complete one.

Parquet files cannot be updated in place, so an upsert writes the merged table
as a new version folder. A version is complete once Spark has written its
``_SUCCESS`` marker; a version left half-written by a stopped job is ignored and
overwritten by the next attempt. Folders are listed with the Hadoop file system
API, so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def complete_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under ``table_dir`` whose write finished, ascending."""
    fs, jpath, jvm = _fs_and_path(spark, table_dir)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """The newest complete version, optionally only among those below ``below``."""
    versions = [v for v in complete_versions(spark, table_dir) if below is None or v < below]
    return versions[-1] if versions else None


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/{_PREFIX}{version}"


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(table_dir, version))


def write_version(df: DataFrame, table_dir: str, version: int) -> DataFrame:
    """Write ``df`` as ``version`` (replacing a half-written attempt) and return it read back."""
    path = version_path(table_dir, version)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def next_version_path(spark: SparkSession, table_dir: str) -> str:
    """A folder for the next version, above every version begun so far."""
    fs, jpath, _ = _fs_and_path(spark, table_dir)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    begun = [int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()]
    return version_path(table_dir, max(begun, default=-1) + 1)


def complete(spark: SparkSession, path: str) -> None:
    """Mark a version folder that holds several tables as complete; readers then see it."""
    fs, jpath, jvm = _fs_and_path(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS"), True).close()
