"""Approximate aggregates against brute force: exact sorted values and exact distinct counts."""

from __future__ import annotations

import math
import os

import pytest

from lengthwise.operators.cleaning import TAGGED_UNIT_SQL, UNIQUE_UNIT_SQL
from lengthwise.plans import cleaning_jobs
from tests.conftest import duck_for

FOLDERS = ["sf0.001", "odd"]


def _rank_ok(value, ordered, p) -> bool:
    """``value`` sits at some 1-based rank within 0.01 * n + 1 of ceil(p * n)."""
    n = len(ordered)
    target = math.ceil(p * n)
    slack = 0.01 * n + 1
    return any(v == value and abs(i + 1 - target) <= slack for i, v in enumerate(ordered))


def _groups(con, sql: str, keys: str) -> dict:
    rows = con.execute(
        f"SELECT {keys}, list(length_sec ORDER BY length_sec) FROM ({sql}) s GROUP BY {keys}").fetchall()
    return {tuple(r[:-1]): r[-1] for r in rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_yearly_quantiles_within_rank_bound(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = _groups(duck_for(path), UNIQUE_UNIT_SQL, "release_year")
    got = cleaning_jobs.approx_yearly_quantiles(spark, path).collect()
    assert {(r["release_year"],) for r in got} == set(exact)
    for r in got:
        ordered = exact[(r["release_year"],)]
        assert r["n"] == len(ordered)
        assert abs(r["mean_len"] - sum(ordered) / len(ordered)) <= 1e-6 * max(1.0, r["mean_len"])
        for col, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(r[col], ordered, p), (r["release_year"], col, r[col])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_yearly_by_cluster_median_within_rank_bound(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = _groups(duck_for(path), TAGGED_UNIT_SQL, "release_year, genre_cluster")
    got = cleaning_jobs.approx_yearly_by_cluster(spark, path).collect()
    assert {(r["release_year"], r["genre_cluster"]) for r in got} == set(exact)
    for r in got:
        ordered = exact[(r["release_year"], r["genre_cluster"])]
        assert r["n"] == len(ordered)
        assert _rank_ok(r["approx_median"], ordered, 0.5)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_recordings_per_tag_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = duck_for(path).execute(
        "SELECT genre_tag, count(*), count(DISTINCT recording_id) FROM raw_tagged "
        "WHERE genre_tag IS NOT NULL GROUP BY genre_tag").fetchall()
    exact = {t: (n, d) for t, n, d in rows}
    got = cleaning_jobs.approx_recordings_per_tag(spark, path).collect()
    assert {r["genre_tag"] for r in got} == set(exact)
    for r in got:
        n_rows, distinct = exact[r["genre_tag"]]
        assert r["rows"] == n_rows
        assert abs(r["approx_recordings"] - distinct) <= 0.05 * distinct
