"""Column -> Column building blocks. All are built-in Spark expressions (no Python UDFs)."""

from lengthwise.functions.text import blank_as_null, squish, only_white_space
from lengthwise.functions.parse import parse_double, parse_truncated_int, year_of_date, ms_to_seconds
from lengthwise.functions.labels import era_of, canonical_cluster, level_rank, choose_statistic
from lengthwise.functions.stats import length_stats

__all__ = [
    "blank_as_null", "squish", "only_white_space",
    "parse_double", "parse_truncated_int", "year_of_date", "ms_to_seconds",
    "era_of", "canonical_cluster", "level_rank", "choose_statistic",
     "length_stats",
]
