"""Readers and writers: parquet tables, JSON page bodies and CSV checkpoints."""

from lengthwise.sources.tables import read_table, read_tables, require_tables, TABLE_COLUMNS
from lengthwise.sources.checkpoint import write_raw_checkpoint, read_raw_checkpoint, RAW_SCHEMA

__all__ = [
    "read_table", "read_tables", "require_tables", "TABLE_COLUMNS",
    
    "write_raw_checkpoint", "read_raw_checkpoint", "RAW_SCHEMA",
]
