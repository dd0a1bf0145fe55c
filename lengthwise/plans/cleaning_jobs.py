"""Jobs over the raw checkpoint (``raw_tagged``): cleaning steps, units and marts.

Each function takes a Spark session and the folder holding the study's parquet
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthwise.config import DEFAULT_CONFIG
from lengthwise.operators import approx, cleaning, collection, distributions, marts, profiling, trends
from lengthwise.sources import read_table, read_tables, versions
from lengthwise.sources.checkpoint import read_raw_checkpoint, write_raw_checkpoint
from lengthwise.sources.pages import scan_hits
from lengthwise.sources.workspace import job_path


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_tagged")


def tagged_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid row per recording and tag."""
    return cleaning.tagged_unit(_raw(spark, base_dir))


def unique_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One canonical row per recording."""
    return cleaning.unique_unit(_raw(spark, base_dir))


def squish_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.squish_text_columns(_raw(spark, base_dir))


def enforce_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.enforce_types(_raw(spark, base_dir))


def relabel_era(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.relabel_era(_raw(spark, base_dir))


def standardise_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.standardise_cluster(_raw(spark, base_dir))


def analytic_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.analytic_filter(_raw(spark, base_dir))


def first_copy_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.first_copy_per_key(_raw(spark, base_dir))


def conflicting_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.conflicting_copies(_raw(spark, base_dir))


def yearly_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main trend series: length statistics per release year over unique recordings."""
    return marts.yearly_overall(unique_unit(spark, base_dir))


def yearly_by_era(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.yearly_by_era(unique_unit(spark, base_dir))


def yearly_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.yearly_by_cluster(tagged_unit(spark, base_dir))


def summary_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.summary_overall(unique_unit(spark, base_dir))


def summary_era(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.summary_era(unique_unit(spark, base_dir))


def summary_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.summary_cluster(tagged_unit(spark, base_dir))


def summary_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.summary_by_tag(tagged_unit(spark, base_dir))


def year_cluster_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.year_cluster_share(tagged_unit(spark, base_dir))


def yearly_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.yearly_by_tag(tagged_unit(spark, base_dir))


def era_median_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.era_median_change(summary_era(spark, base_dir), DEFAULT_CONFIG)


def era_cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length statistics per era and cluster, with each cluster's change from its first era."""
    return marts.era_cluster_summary(tagged_unit(spark, base_dir))


def tag_era_decline(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.tag_era_decline(tagged_unit(spark, base_dir))


def mart_consistency_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six consistency checks between the published marts and the two units."""
    tagged = tagged_unit(spark, base_dir)
    unique = cleaning.unique_from_tagged(tagged)
    return marts.mart_consistency_checks(
        tagged, unique, marts.yearly_overall(unique), marts.yearly_by_era(unique),
        marts.yearly_by_cluster(tagged), marts.summary_era(unique), marts.summary_cluster(tagged))


def length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.length_histogram(unique_unit(spark, base_dir))


def year_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.year_histogram(unique_unit(spark, base_dir))


def dataset_dims(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    tagged = cleaning.tagged_unit(raw)
    return profiling.dataset_dims(raw, tagged, cleaning.unique_from_tagged(tagged))


def profile_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.profile_strings(_raw(spark, base_dir))


def profile_numerics(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.profile_numerics(cleaning.enforce_types(_raw(spark, base_dir)))


def servable_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    tagged = tagged_unit(spark, base_dir)
    return profiling.servable_guard(tagged, cleaning.unique_from_tagged(tagged))


def recording_tag_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.recording_tag_overlap(tagged_unit(spark, base_dir))


def approx_yearly_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_yearly_quantiles(unique_unit(spark, base_dir))


def approx_yearly_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_yearly_by_cluster(tagged_unit(spark, base_dir))


def approx_recordings_per_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_recordings_per_tag(_raw(spark, base_dir))


def length_break_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The year at which track length shifts most, overall and per cluster."""
    return trends.length_break_year(tagged_unit(spark, base_dir), unique_unit(spark, base_dir))


def length_trend_slopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds per year by which track length changes, overall, per cluster and per tag."""
    return trends.length_trend_slopes(tagged_unit(spark, base_dir), unique_unit(spark, base_dir))


def era_rank_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a recording of a later era is shorter than one of an earlier era."""
    return trends.era_rank_comparison(unique_unit(spark, base_dir))


def length_convergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely each year's track lengths lie together, overall and per cluster."""
    return trends.length_convergence(tagged_unit(spark, base_dir), unique_unit(spark, base_dir))


def era_box_stats_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of track length per era and genre cluster."""
    return marts.era_box_stats_by_cluster(tagged_unit(spark, base_dir))


def mix_adjusted_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mean track length with the genre mix held constant."""
    return trends.mix_adjusted_trend(tagged_unit(spark, base_dir))


def artist_cohort_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track length per era, by the era in which the artist first appears."""
    return trends.artist_cohort_lengths(unique_unit(spark, base_dir))


def track_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings of the same title and artist, compared with the earliest."""
    return trends.track_versions(unique_unit(spark, base_dir))


PUBLISHED_TABLES = ("tagged_unit", "unique_unit", "yearly_overall", "yearly_by_era", "yearly_by_cluster",
                    "summary_era", "summary_cluster")


def write_study(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Clean ``raw`` and write both units and five marts as a new version under ``out_dir``.

    The tagged unit is written first and read back; the unique unit and every mart
    are computed from written tables, so each stage starts from stored data rather
    than from the whole lineage. The six mart consistency checks then run over the
    written tables. Only if all pass does the version become current; a failure
    raises :class:`marts.MartCheckError` and leaves the tables before it in place.
    A raw table whose keys are unique needs no ``row_no``, and then the units have none.
    """
    folder = versions.next_version_path(spark, out_dir)
    numbered = "row_no" in raw.columns
    if not numbered:
        raw = raw.withColumn("row_no", F.lit(None).cast("long"))

    def write(df: DataFrame, name: str) -> DataFrame:
        (df if numbered else df.drop("row_no")).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    tagged = write(cleaning.tagged_unit(raw), "tagged_unit")
    ordered = tagged if numbered else tagged.withColumn("row_no", F.lit(None).cast("long"))
    unique = write(cleaning.unique_from_tagged(ordered), "unique_unit")
    written = {
        "tagged_unit": tagged,
        "unique_unit": unique,
        "yearly_overall": write(marts.yearly_overall(unique), "yearly_overall"),
        "yearly_by_era": write(marts.yearly_by_era(unique), "yearly_by_era"),
        "yearly_by_cluster": write(marts.yearly_by_cluster(tagged), "yearly_by_cluster"),
        "summary_era": write(marts.summary_era(unique), "summary_era"),
        "summary_cluster": write(marts.summary_cluster(tagged), "summary_cluster"),
    }
    marts.assert_marts_consistent(marts.mart_consistency_checks(
        tagged, unique, written["yearly_overall"], written["yearly_by_era"], written["yearly_by_cluster"],
        written["summary_era"], written["summary_cluster"]))
    versions.complete(spark, folder)
    return written


def published(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The current tables under ``out_dir``, by name."""
    version = versions.latest_version(spark, out_dir)
    if version is None:
        raise FileNotFoundError(f"nothing is published under {out_dir}")
    return {name: spark.read.parquet(f"{versions.version_path(out_dir, version)}/{name}") for name in PUBLISHED_TABLES}


def publish(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the study (see :func:`write_study`); returns (table_name, n_rows) of its tables."""
    written = write_study(spark, raw, out_dir)
    counts = [written[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
              for name in PUBLISHED_TABLES]
    return reduce(DataFrame.unionByName, counts)


def clean_and_publish(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole cleaning job over ``raw_tagged``; fails first if any input is missing.

    Without ``out_dir``, the tables go to a new folder under the checkpoint folder.
    """
    (raw,) = read_tables(spark, base_dir, "raw_tagged")
    return publish(spark, raw, out_dir or job_path(spark, "clean_and_publish"))


def study_from_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed search pages to the published study; returns the rows of all five aggregates.

    The collected table is saved as a headed CSV checkpoint under ``out_dir``, cleaned from
    there, and published beside it. Without ``out_dir``, everything goes to a new folder
    under the checkpoint folder.
    """
    pages, taxonomy = read_tables(spark, base_dir, "search_pages", "tag_taxonomy")
    out_dir = out_dir or job_path(spark, "study_from_pages")
    checkpoint = versions.next_version_path(spark, f"{out_dir}/raw_tagged_csv")
    write_raw_checkpoint(collection.collect_raw(scan_hits(pages), taxonomy), checkpoint)
    raw = read_raw_checkpoint(spark, checkpoint)
    written = write_study(spark, raw.select([F.col(c).cast("string").alias(c) for c in raw.columns]), f"{out_dir}/study")
    keys = {
        "yearly_overall": ("release_year", None), "yearly_by_era": ("release_year", "era"),
        "yearly_by_cluster": ("release_year", "genre_cluster"), "summary_era": (None, "era"), "summary_cluster": (None, "genre_cluster"),
    }
    text = lambda c: F.lit("All") if c is None else F.col(c).cast("string")
    return reduce(DataFrame.unionByName, [
        written[name].select(F.lit(name).alias("table_name"), text(period).alias("period"), text(series).alias("series"),
                             "n", "mean_len", "median_len") for name, (period, series) in keys.items()])
