"""The raw table as a headed CSV checkpoint, written and read back with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("recording_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("length_ms", T.DoubleType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("first_release_date", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("genre_tag", T.StringType()),
    T.StructField("length_sec", T.DoubleType()),
    T.StructField("genre_cluster", T.StringType()),
    T.StructField("era", T.StringType()),
])

# One dialect both ways: nulls as NA, quotes doubled, padding kept, multi-line fields.
_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_raw_checkpoint(raw: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the raw table as headed CSV (the folder is created)."""
    cols = [f.name for f in RAW_SCHEMA.fields]
    (raw.select(*cols).write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("quoteAll", "false").csv(path))


def read_raw_checkpoint(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw checkpoint with the declared schema; empty and ``NA`` text read as null."""
    df = (spark.read.schema(RAW_SCHEMA).options(**_CSV_OPTIONS)
          .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    return df.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in RAW_SCHEMA.fields
    ])
