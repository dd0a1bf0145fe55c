"""lengthwise: track-length trend analytics over tagged music catalogues, built on Spark.

The package turns landed tag-search pages or a catalogue table into a cleaned
"raw" table, cleans that into two units of analysis (one row per recording and
tag, and one canonical row per recording), and answers questions about how track
length changes across release years, eras and genre clusters.

Layout:

* ``functions``  – Column -> Column building blocks (text, parsing, labels, credits, stats).
* ``sources``    – readers and writers: parquet tables, JSON page bodies, CSV checkpoints.
* ``operators``  – DataFrame -> DataFrame operators: cleaning, marts, selections,
  distributions, profiling, collection and catalogue sampling.
* ``plans``      – end-to-end jobs that read tables from a folder and return results.
* ``streaming``  – incremental and Structured Streaming variants of the collection and
  cleaning jobs.

``python -m lengthwise --list`` lists the jobs; ``python -m lengthwise JOB IN OUT`` runs
one over a folder of tables and writes its result.
"""

from lengthwise.config import StudyConfig, DEFAULT_CONFIG

__all__ = ["StudyConfig", "DEFAULT_CONFIG"]
