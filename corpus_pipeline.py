"""From raw documents to token ids: drop toxic texts, near-duplicates and benchmark leaks, mask
personal data, and encode what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lengthwise.llm import bpe
from lengthwise.llm.decontamination import without_leaks
from lengthwise.llm.near_duplicates import without_near_duplicates
from lengthwise.llm.pii import without_personal_data
from lengthwise.llm.tables import read, stored
from lengthwise.llm.toxicity import without_toxic


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with their token ids, and the text as decoded from these."""
    return bpe.decode(bpe.encode(docs))


# Each function takes the session, the documents that the stage before kept, and the tables' folder.
STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_leaks),
    ("personal_data", without_personal_data),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's result is stored and read again, so that a
    failure repeats one stage at most."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
