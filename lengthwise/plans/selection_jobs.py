"""Jobs answering the logged dashboard selections (``selections``) over the cleaned units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lengthwise.operators import cleaning, marts, selections as S
from lengthwise.sources import read_table


def _inputs(spark: SparkSession, base_dir: str):
    tagged = cleaning.tagged_unit(read_table(spark, base_dir, "raw_tagged"))
    return read_table(spark, base_dir, "selections"), tagged


def selection_tagged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.selection_tagged_rows(*_inputs(spark, base_dir))


def selection_unique_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.selection_unique_rows(*_inputs(spark, base_dir))


def selection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.selection_summary(*_inputs(spark, base_dir))


def selection_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.selection_trend(*_inputs(spark, base_dir))


def era_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.era_box_stats(*_inputs(spark, base_dir))


def era_box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.era_box_outliers(*_inputs(spark, base_dir))


def length_display_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.length_display_limits(*_inputs(spark, base_dir))


def cluster_trend_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    sel, tagged = _inputs(spark, base_dir)
    return S.cluster_trend_slice(sel, marts.yearly_by_cluster(tagged))


def tag_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.tag_trend(*_inputs(spark, base_dir))


def genre_trend_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    sel, tagged = _inputs(spark, base_dir)
    return S.genre_trend_panel(sel, tagged, marts.yearly_by_cluster(tagged))


def selection_batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    sel, tagged = _inputs(spark, base_dir)
    return S.selection_batch_report(sel, tagged, marts.yearly_by_cluster(tagged))


def tag_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.tag_options(cleaning.tagged_unit(read_table(spark, base_dir, "raw_tagged")))


def year_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.year_domain(cleaning.unique_unit(read_table(spark, base_dir, "raw_tagged")))
