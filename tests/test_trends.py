"""Trend operators on small made-up units with known answers, and against pairs of rows."""

from __future__ import annotations

import math
import random

import pytest

from lengthwise.config import DEFAULT_CONFIG
from lengthwise.operators import marts, trends

ERAS = DEFAULT_CONFIG.era_labels


def unit(spark, rows):
    """(year, length, cluster, artist, title) to a unit."""
    era = lambda y: ERAS[0] if y <= 2012 else ERAS[1] if y <= 2016 else ERAS[2]
    full = [(f"r{i:03}", y, float(s), c, "tag", era(y), a, t) for i, (y, s, c, a, t) in enumerate((*r, *("Other", "A", f"t{i}")[len(r) - 2:]) for i, r in enumerate(rows))]
    return spark.createDataFrame(full, "recording_id string, release_year int, length_sec double, genre_cluster string, genre_tag string, era string, artist_name string, title string")


def test_break_year(spark):
    rows = unit(spark, [(2014, 200), (2015, 210), (2016, 150), (2017, 150)])
    got = {r.series: r for r in trends.length_break_year(rows, rows).collect()}
    assert (got["All"].break_year, got["All"].mean_before, got["All"].mean_after) == (2016, 205, 150)
    assert got["All"].explained == pytest.approx(1 - 50 / 3075) and set(got) == {"All", "Other"}
    flat = unit(spark, [(y, 123.456) for y in range(2001, 2020) for _ in range(y % 4 + 1)])
    assert [(r.break_year, r.explained) for r in trends.length_break_year(flat.limit(0), flat).collect()] == [(2002, None)]
    assert trends.length_break_year(flat.where("release_year = 2001"), flat.limit(0)).count() == 0


def test_slopes(spark):
    rows = unit(spark, [(2000, 200, "X"), (2001, 190, "X"), (2002, 180, "X"), (2005, 100, "Y"), (2005, 120, "Y")])
    got = {(r.level, r.series): (r.n, r.slope, r.std_err) for r in trends.length_trend_slopes(rows, rows).collect()}
    assert got["cluster", "X"] == (3, pytest.approx(-10), pytest.approx(0, abs=1e-9))
    assert got["cluster", "Y"] == (2, None, None)
    assert got["overall", "All"] == got["tag", "tag"] and got["overall", "All"][0] == 5


def test_rank_comparison_counts_every_pair(spark):
    rng = random.Random(2)
    rows = [(rng.choice([2005, 2014, 2020]), rng.choice([100, 100.25, 100.5, 101, 250.75, 1800])) for _ in range(400)]
    got = {(r.era_a, r.era_b): r for r in trends.era_rank_comparison(unit(spark, rows)).collect()}
    assert len(got) == 3
    lengths = {e: [s for y, s in rows if y == year] for e, year in zip(ERAS, (2005, 2014, 2020))}
    for (a, b), r in got.items():
        x, y = lengths[a], lengths[b]
        wins = sum((v < u) + (v == u) / 2 for u in x for v in y)
        ties = sum(t ** 3 - t for t in ((x + y).count(v) for v in set(x + y)))
        n = len(x) + len(y)
        error = math.sqrt(len(x) * len(y) / 12 * (n + 1 - ties / (n * (n - 1))))
        assert (r.n_a, r.n_b) == (len(x), len(y)) and r.p_shorter == pytest.approx(wins / len(x) / len(y))
        assert r.z == pytest.approx((wins - len(x) * len(y) / 2) / error)
    (small,) = trends.era_rank_comparison(unit(spark, [(2001, 200), (2002, 300), (2018, 100), (2018, 200)])).collect()
    assert small.p_shorter == 0.875
    assert [(r.p_shorter, r.z) for r in trends.era_rank_comparison(unit(spark, [(2001, 200), (2018, 200)])).collect()] == [(0.5, None)]


def test_mix_is_held_constant(spark):
    rows = [(2001, 200, "X")] * 3 + [(2001, 300, "Y")] + [(2002, 100, "Y")] * 2
    got = {r.release_year: tuple(r)[1:] for r in trends.mix_adjusted_trend(unit(spark, rows)).collect()}
    assert got == {2001: (4, 225, 250), 2002: (2, 100, 100)}


def test_cohorts_and_versions(spark):
    rows = unit(spark, [(2001, 300, "X", "Old", "Song"), (2018, 200, "X", "Old", "SONG"), (2018, 100, "X", "New", "Song"), (2018, 120, "X", "New", "Other"),
                        (2001, 90, "X", "Unknown", "Song"), (2001, 90, "X", None, "Song"), (2001, 310, "X", "OLD", "song")])
    cohorts = {(r.first_era, r.era): (r.n_artists, r.n, r.median_len) for r in trends.artist_cohort_lengths(rows).collect()}
    assert cohorts == {(ERAS[0], ERAS[0]): (2, 2, 305), (ERAS[0], ERAS[2]): (1, 1, 200), (ERAS[2], ERAS[2]): (1, 2, 110)}
    versions = {r.recording_id: tuple(r)[1:] for r in trends.track_versions(rows).collect()}
    assert versions == {"r000": ("r000", 3, 0), "r001": ("r000", 3, -100), "r006": ("r000", 3, 10)}


def test_convergence_takes_the_shortest_half(spark):
    rows = unit(spark, [(2001, s) for s in (100, 200, 210, 215, 400)] + [(2002, 90)] + [(2003, s) for s in (100, 100, 100, 300, 310, 320)])
    got = {r.release_year: (r.n, r.half_from, r.half_to) for r in trends.length_convergence(rows.limit(0), rows).collect()}
    assert got == {2001: (5, 200, 215), 2002: (1, 90, 90), 2003: (6, 100, 100)}


def test_boxes_by_cluster(spark):
    rows = [(2001, s, "X") for s in [*range(100, 200, 10), 1000]] + [(2018, s, "Y") for s in (100, 100, 100, 1000)]
    got = {r.genre_cluster: tuple(r)[2:] for r in marts.era_box_stats_by_cluster(unit(spark, rows)).collect()}
    assert got == {"X": (11, 100, 125, 150, 175, 190), "Y": (4, 100, 100, 100, 325, 325)}
