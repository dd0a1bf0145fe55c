"""Categorical labels: eras from years, canonical genre clusters, level order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lengthwise.config import DEFAULT_CONFIG, StudyConfig
from lengthwise.functions.text import _col, squish


def era_of(year, cfg: StudyConfig = DEFAULT_CONFIG) -> Column:
    """Era label of a release year; null for null years and years before the first band."""
    year = _col(year)
    expr = None
    for label, start, end in cfg.eras:
        cond = year >= start if end is None else year.between(start, end)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def canonical_cluster(c, cfg: StudyConfig = DEFAULT_CONFIG, default: str | None = None,
                      aliases=None, levels=None) -> Column:
    """Canonical genre-cluster label.

    Squishes white space, turns null or empty text into the default level, rewrites
    legacy spellings, and gives null for anything outside the declared levels
    (case-sensitive), so that cleaning drops the row. Idempotent.

    The squished text is looked up once in a literal map (levels map to
    themselves, aliases to their level, empty text to the default), so the regular
    expression runs once per row however often Catalyst inlines the result.
    """
    default = cfg.default_cluster if default is None else default
    aliases = cfg.cluster_aliases if aliases is None else aliases
    levels = cfg.cluster_levels if levels is None else levels
    mapping = {v: v for v in levels}
    mapping.update(dict(aliases))
    mapping[""] = default
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return lookup[F.coalesce(squish(c), F.lit(""))]


def level_rank(c, levels) -> Column:
    """1-based position of a value in a declared level list; 0 when absent."""
    return F.array_position(F.array(*[F.lit(v) for v in levels]), _col(c)).cast("int")


def choose_statistic(statistic, mean_col="mean_len", median_col="median_len") -> Column:
    """The dashboard's chosen series value: the mean when ``statistic`` is 'mean', else the median."""
    return F.when(_col(statistic) == F.lit("mean"), _col(mean_col)).otherwise(_col(median_col))
