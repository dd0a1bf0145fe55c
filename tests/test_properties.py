"""Properties: ranks against brute force, sampled offsets, partition independence, restarts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from lengthwise.operators import cleaning, marts, sampling
from lengthwise.operators.distributions import equal_width_histogram
from lengthwise.operators.ordering import dense_rank_within
from lengthwise.sources import read_tables
from lengthwise.streaming import upsert


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_rank_within_groups_matches_row_number_with_a_hot_group(spark):
    # Made-up rows: one group holds most of the rows, others are tiny; scores tie often.
    data = [("hot", i % 7, f"id{i:05d}") for i in range(3000)]
    data += [("cold", i % 3, f"c{i:03d}") for i in range(20)] + [("single", 1, "s")]
    df = spark.createDataFrame(data, "g string, score int, id string")
    order = [F.desc("score"), F.asc("id")]
    expected = rows(df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)) - 1),
                    "g", "id")
    for parts in (1, 3, 16):
        got = dense_rank_within(df, ["g"], order, num_partitions=parts)
        assert rows(got.select("g", "score", "id", F.col("rank").cast("int")), "g", "id") == \
            [(g, s, i, int(r)) for g, s, i, r in expected]


def test_histogram_statistics_equal_row_statistics_with_a_hot_group(spark):
    # Made-up rows: one year holds a third of them, values repeat, some are null.
    data = [(2001, float(100 + i % 37) + 0.5 * (i % 2)) for i in range(900)]
    data += [(2000 + i % 9, float(30 + (i * 7) % 500)) for i in range(1800)]
    data += [(2003, None), (2004, None), (2005, 42.0)]
    df = spark.createDataFrame(data, "release_year int, length_sec double")
    plain = df.groupBy("release_year").agg(F.count(F.lit(1)).alias("n"), F.avg("length_sec").alias("mean_len"),
                                           F.median("length_sec").alias("median_len"))
    for parts in (1, 7):
        got = rows(marts.stats_by(df.repartition(parts), ["release_year"]), "release_year")
        want = rows(plain, "release_year")
        assert [r[:2] for r in got] == [r[:2] for r in want]
        for g, w in zip(got, want):
            assert abs(g[2] - w[2]) <= 1e-9 * abs(w[2]) and g[3] == w[3]


def test_histogram_bins_cover_every_row_and_empty_input_gives_no_bins(spark):
    # Made-up values with a repeated minimum, a null and a value on a bin edge.
    df = spark.createDataFrame([(v,) for v in (1.0, 1.0, 2.5, 4.0, 7.0, None)], "x double")
    got = rows(equal_width_histogram(df, "x", 4), "bin")
    assert [r[0] for r in got] == [1, 2, 3, 4]
    assert sum(r[3] for r in got) == 5
    assert got[0][1] == 0.0 and got[-1][2] == 8.0
    assert equal_width_histogram(df.where("x > 100"), "x", 4).count() == 0
    constant = rows(equal_width_histogram(df.where("x = 1.0"), "x", 4), "bin")
    assert [(r[0], r[3]) for r in constant] == [(1, 2)]


def test_first_page_offsets_bounds(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 101), ("c", 450), ("d", 0), ("e", 400)],
                                   "genre_tag string, n_hits bigint")
    got = rows(sampling.first_page_offsets(counts, 100, 4), "genre_tag", "page_offset")
    assert got == [("a", 0), ("b", 0), ("b", 100), ("c", 0), ("c", 100), ("c", 200), ("c", 300),
                   ("e", 0), ("e", 100), ("e", 200), ("e", 300)]


def test_random_page_offsets_distinct_aligned_in_range_and_stable(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 250), ("c", 1_000_000), ("d", 0), ("e", 399)],
                                   "genre_tag string, n_hits bigint")
    first = sampling.random_page_offsets(counts, 100, 4, seed=122, chunk=1000)
    got = rows(first, "genre_tag", "page_offset")
    per_tag = {}
    for tag, off, _ in got:
        per_tag.setdefault(tag, []).append(off)
    assert per_tag["a"] == [0]
    assert sorted(per_tag["b"]) == [0, 100, 200]
    assert len(per_tag["c"]) == 4 and len(set(per_tag["c"])) == 4
    assert all(o % 100 == 0 and 0 <= o < 1_000_000 for o in per_tag["c"])
    assert sorted(per_tag["e"]) == [0, 100, 200, 300]
    assert "d" not in per_tag
    again = sampling.random_page_offsets(counts.repartition(5), 100, 4, seed=122, chunk=77)
    assert rows(again, "genre_tag", "page_offset") == got
    other_seed = rows(sampling.random_page_offsets(counts, 100, 4, seed=7), "genre_tag", "page_offset")
    assert [r for r in other_seed if r[0] == "c"] != [r for r in got if r[0] == "c"]


def test_cleaning_does_not_depend_on_partitioning(spark, small_dir):
    (raw,) = read_tables(spark, small_dir, "raw_tagged")
    base = rows(cleaning.tagged_unit(raw), "recording_id", "genre_tag")
    shuffled = rows(cleaning.tagged_unit(raw.repartition(7, "title")), "recording_id", "genre_tag")
    assert base == shuffled


def test_a_small_batch_rewrites_one_slot(spark, tmp_path):
    """Made-up hits in 40 batches; every batch brings a first hit for old keys and for new ones."""
    table = str(tmp_path)
    hits = (spark.range(40 * 50).select((F.col("id") % 300).cast("string").alias("recording_id"), F.lit("pop").alias("genre_tag"), F.lit("t").alias("title"),
                                        (-F.col("id")).alias("page_offset"), F.lit(0).alias("position"), F.col("id").alias("page_id")))
    for c, kind in (("length_ms", "double"), ("artist_name", "string"), ("first_release_date", "string"), ("release_year", "int"),
                    ("length_sec", "double"), ("genre_cluster", "string"), ("era", "string")):
        hits = hits.withColumn(c, (F.col("page_id") % 1000).cast(kind))
    for n in range(40):
        upsert.merge_candidates(spark, table, hits.where(F.floor(F.col("page_id") / 50) == n), n)
    got = {r.recording_id: r.length_sec for r in upsert.current_table(spark, table).collect()}
    assert got == {str(k): float(max(i for i in range(2000) if i % 300 == k) % 1000) for k in range(300)}
    last = spark.read.parquet(f"{upsert.state_dir(table)}/version=39")
    assert last.where(f"slot <> {39 % upsert.SLOTS}").count() < 50 and last.count() < 100
    assert len(upsert.unread_versions(spark, table)) == 40 - upsert.SLOTS


def test_half_written_version_is_ignored(spark, tmp_path):
    from lengthwise.sources import versions
    table = str(tmp_path / "t")
    versions.write_version(spark.range(3), table, 0)
    os.makedirs(versions.version_path(table, 1))  # a stopped write: no _SUCCESS marker
    assert versions.latest_version(spark, table) == 0
    versions.write_version(spark.range(5), table, 1)
    assert versions.latest_version(spark, table) == 1


def _type7(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    lo, hi = int(h // 1), int(-(-h // 1))
    return v[lo] if lo == hi else (hi - h) * v[lo] + (h - lo) * v[hi]


def test_raw_stream_batches_and_replays_give_the_batch_yearly_series(spark, small_dir, tmp_path):
    from lengthwise.operators import marts
    from lengthwise.streaming import raw_stream
    (raw,) = read_tables(spark, small_dir, "raw_tagged")
    out = str(tmp_path / "stream")
    # Batches split by collection order; row_no is unique and increasing.
    bounds = raw.agg(F.min("row_no"), F.max("row_no")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    batches = [raw.where(F.floor((F.col("row_no") - bounds[0]) / step) == k) for k in range(3)]
    for k, batch in enumerate(batches):
        raw_stream.process_raw_batch(batch, k, out, with_yearly=True)
    # A restart replays the last two batches.
    for k in (1, 2):
        raw_stream.process_raw_batch(batches[k], k, out, with_yearly=True)
    got = rows(raw_stream.current_yearly(spark, out), "release_year")
    want = rows(marts.yearly_overall(cleaning.unique_unit(raw)), "release_year")
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert all(abs(g[2] - w[2]) <= 1e-9 * w[2] and g[3] == w[3] for g, w in zip(got, want))


def test_raw_stream_keeps_the_first_copy_whatever_the_arrival_order(spark, small_dir, tmp_path):
    from lengthwise.streaming import raw_stream
    (raw,) = read_tables(spark, small_dir, "raw_tagged")
    # Every row comes twice, the later copy under another title and length, so that keeping it would show.
    last = raw.agg(F.max("row_no")).first()[0] + 1
    later = raw.withColumns({"row_no": F.col("row_no") + last, "title": F.lit("later copy"), "length_ms": F.lit("60000"), "length_sec": F.lit("60")})
    out = str(tmp_path / "stream")
    for k, batch in enumerate([later, raw.where("row_no % 2 = 1"), raw.where("row_no % 2 = 0")]):
        raw_stream.process_raw_batch(batch, k, out, with_yearly=True)
    both = raw.unionByName(later)
    assert rows(raw_stream.stored_tagged(spark, out), "recording_id", "genre_tag") == rows(cleaning.tagged_unit(both), "recording_id", "genre_tag")
    got = rows(raw_stream.current_yearly(spark, out), "release_year")
    want = rows(marts.yearly_overall(cleaning.unique_unit(both)), "release_year")
    assert [(r[0], r[1], r[3]) for r in got] == [(r[0], r[1], r[3]) for r in want]


def test_selection_answers_do_not_depend_on_shuffle_partitions(spark, small_dir):
    from lengthwise.plans import selection_jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((rows(selection_jobs.selection_summary(spark, small_dir), "selection_id"),
                            rows(selection_jobs.era_box_stats(spark, small_dir), "selection_id", "era")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
