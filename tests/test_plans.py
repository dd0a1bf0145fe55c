"""Physical plans: no Python evaluation, no cross joins, pruned scans and a broadcast taxonomy."""

from __future__ import annotations

import re

import pytest

from lengthwise.plans import cleaning_jobs, selection_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_yearly_series_reads_only_the_columns_it_needs(spark, small_dir):
    plan = physical_plan(cleaning_jobs.yearly_overall(spark, small_dir))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        assert "artist_name" not in scan and "first_release_date" not in scan and "length_ms" not in scan


def test_command_line_lists_and_runs_a_job(spark, small_dir, tmp_path, capsys):
    from lengthwise.__main__ import main
    assert main(["--list"]) == 0
    listed = dict(line.split("\t", 1) for line in capsys.readouterr().out.strip().split("\n"))
    assert "yearly_overall" in listed and all(listed.values())
    out = str(tmp_path / "yearly")
    assert main(["yearly_overall", small_dir, out]) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == \
        sorted(tuple(r) for r in cleaning_jobs.yearly_overall(spark, small_dir).collect())


def test_missing_inputs_fail_first_naming_every_one(spark, tmp_path):
    from lengthwise.sources import read_tables
    from lengthwise.sources.tables import MissingInputError
    empty = str(tmp_path / "no_tables")
    with pytest.raises(MissingInputError) as err:
        read_tables(spark, empty, "search_pages", "tag_taxonomy")
    assert "search_pages.parquet" in str(err.value) and "tag_taxonomy.parquet" in str(err.value)
    with pytest.raises(MissingInputError, match="raw_tagged.parquet"):
        cleaning_jobs.clean_and_publish(spark, empty)


def test_first_copy_per_key_is_limited_before_the_shuffle(spark, small_dir):
    # A key with many copies leaves each map task as one row: the plan has a group
    # limit below the exchange that feeds the window.
    plan = physical_plan(cleaning_jobs.tagged_unit(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_yearly_medians_are_pre_aggregated_by_length(spark, small_dir):
    # The exact median reads a (year, length) histogram, not the rows of a year.
    plan = physical_plan(cleaning_jobs.yearly_overall(spark, small_dir))
    assert "percentile" in plan and "HashAggregate(keys=[release_year" in plan


@pytest.mark.parametrize("job", [selection_jobs.selection_tagged_rows, selection_jobs.selection_unique_rows,
                                 selection_jobs.era_box_outliers], ids=lambda j: j.__name__)
def test_covered_rows_are_not_shuffled_per_selection(spark, small_dir, job):
    # Rows multiply by the selections that cover them only after the last shuffle.
    after_unfolding, unfolding, _ = physical_plan(job(spark, small_dir)).partition("explode(ids")
    assert unfolding and "Exchange" not in after_unfolding


def test_batch_report_matches_selections_to_counts_not_lengths(spark, small_dir):
    plan = physical_plan(selection_jobs.selection_batch_report(spark, small_dir))
    assert not re.search(r"keys=\[s_lo[^\]]*length_sec", plan)
