"""Where jobs write the tables they produce: under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared folder every executor can
reach. Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="lengthwise-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's output tables under the checkpoint folder."""
    return "/".join([checkpoint_root(spark), "lengthwise", *parts])


def job_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A new output folder for one run of a job, so that no run touches an earlier one's result."""
    return work_path(spark, job, uuid.uuid4().hex, *parts)
