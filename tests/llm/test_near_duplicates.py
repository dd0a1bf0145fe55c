from __future__ import annotations

import random
import time
from itertools import combinations

import pytest

from lengthwise.llm.graph import components
from lengthwise.llm.near_duplicates import KEYS, PART, _among, _crossing, _parts, near_duplicates
from lengthwise.llm.tables import stored


def _shingles(text, size):
    words = [w.lower() for w in (text or "").encode().split()]
    return frozenset(zip(*(words[k:] for k in range(size)))) if len(words) >= size else frozenset([tuple(words)] if words else [])


def _expected(rows, size, percent=80):
    sets = {i: _shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_all_pairs(spark, size):
    """A group of near copies, copies of its members, and texts without relatives."""
    rng = random.Random(size)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    texts = []
    for k in range(90):
        words = list(base) if k < 60 else [f"w{rng.randrange(500)}" for _ in range(rng.randrange(12))]
        for _ in range(rng.randrange(8)):
            if words:
                words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size).collect()}
    assert got == _expected(rows, size)


@pytest.mark.parametrize("block", [1_000, 50])
def test_pairs_within_a_template_family(spark, monkeypatch, block):
    """Made-up pages of one template are 78 % alike, and planted pairs among them 81 %."""
    monkeypatch.setattr("lengthwise.llm.near_duplicates.BLOCK", block)
    template = [f"t{k}" for k in range(400)]
    own = lambda page, n: [f"p{page}x{k}" for k in range(n)]
    texts = [" ".join(template + own(page, 56)) for page in range(300)]
    for pair in range(40):
        shared = [f"s{pair}x{k}" for k in range(8)]
        texts += [" ".join(template + shared + own(f"{pair}{side}", 48)) for side in "ab"]
    rows = list(enumerate(texts))
    random.Random(4).shuffle(rows)
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()}
    assert got == {k: k - (k >= 300 and k % 2) for k in range(380)}


def test_texts_with_missing_or_shared_ids(spark):
    """Made-up near copies whose rows lack an id, or share one with another text."""
    words = [f"w{k}" for k in range(200)]
    near = lambda k: " ".join([*words, f"x{k}"])
    rows = [(None, near(0)), (None, near(1)), (7, near(2)), (7, "another text altogether"), (3, near(3)), (9, " ".join(words[:20]))]
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()}
    assert got == {(None, 201, 3), (7, 201, 3), (7, 3, 7), (3, 201, 3), (9, 20, 9)}
    lone = near_duplicates(spark.createDataFrame([(None, near(0)), (None, near(1)), (5, near(2) + " y" * 3)], "doc_id long, text string"), 1)
    assert {r.component_id for r in lone.collect()} == {5}


def test_large_tables_are_sorted_in_parts(spark):
    members = spark.range(4 * PART).selectExpr("1L as key", "id as node", f"{4 * PART}L as n")
    sizes = [r["count"] for r in _parts(members, 3).groupBy("key", "part").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.1 * PART


def test_nodes_of_large_tables_meet_one_neighbour_a_turn(spark):
    rng = random.Random(6)
    nodes = range(200)
    members = spark.createDataFrame([(key, node, node, 100, 200) for key in range(30) for node in nodes], "key long, node long, root long, size long, n long")
    keys = spark.createDataFrame([(node, [rng.randrange(20) for _ in range(24)]) for node in nodes], "node long, keys array<long>")
    for turn in range(3):
        met = _crossing(members, keys, turn, 80).collect()
        assert len(nodes) - 1 <= len(met) == len({r.b for r in met})


def test_small_tables_are_compared_once(spark, monkeypatch):
    """Made-up pairs of texts that share tables but are not alike, beside a chain of near copies that takes several turns."""
    seen = []

    def crossing(members, *rest):
        seen.append(members.where("n <= 12").count())
        return _crossing(members, *rest)
    monkeypatch.setattr("lengthwise.llm.near_duplicates._crossing", crossing)
    words = lambda name, a, b: [f"{name}{k}" for k in range(a, b)]
    texts = [" ".join(words("c", 9 * k, 9 * k + 100)) for k in range(120)]
    texts += [" ".join(words(f"p{k}x", 0, 150) + words(f"p{k}{side}", 0, 25)) for k in range(60) for side in "ab"]
    rows = list(enumerate(texts))
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()}
    assert got == {k: 0 if k < 120 else k for k in range(240)}
    assert seen and not any(seen[1:])


def test_large_tables_are_not_unfolded_for_every_node(spark, monkeypatch):
    """Made-up pages of one template are 78 % alike, so that they share most tables and have no links; two others are 99 % alike."""
    seen = []

    def crossing(members, *rest):
        seen.append([r["count"] for r in members.where("n > 12").groupBy("node").count().collect()])
        return _crossing(members, *rest)
    monkeypatch.setattr("lengthwise.llm.near_duplicates._crossing", crossing)
    template = [f"t{k}" for k in range(400)]
    texts = [" ".join(template + [f"p{page}x{k}" for k in range(56)]) for page in range(120)]
    rows = list(enumerate([*texts, texts[50] + " more"]))
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()}
    assert got == {k: 50 if k == 120 else k for k in range(121)}
    assert len(seen[0]) == 121 and max(map(max, filter(None, seen))) <= 2 * KEYS


def test_wanted_rows_are_picked_without_moving_any(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) as id", "id * 31 as hash", "repeat('x', 50) as text")
    wanted = spark.createDataFrame([(k, k * 31) for k in range(0, 20_000, 40)] + [(None, 7 * 31)], "id long, hash long").repartition(5)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        picked = _among(rows, wanted, "id", "hash")
        found = {(r.id, r.hash) for r in picked.select("id", "hash").collect()}
        assert "SortMergeJoin" not in picked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {tuple(r) for r in wanted.collect()} <= found and len(found) < 520


def test_odd_rows(odd, odd_rows, empty):
    rows = near_duplicates(odd).collect()
    assert len(rows) == len(odd_rows)
    by_id = {r.doc_id: r for r in rows}
    assert {by_id[k].component_id for k in (0, 1, 2, 3)} == {0}
    assert by_id[9].component_id == 8 and not by_id[9].kept
    assert all(by_id[k].kept and by_id[k].n_shingles == 0 for k in (5, 6, 7))
    assert near_duplicates(empty).count() == 0


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {(r.node, r.root) for r in components(edges).collect()} == {*((i, 0) for i in range(41)), (100, 100), (101, 100)}


def test_stored_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {b.toString() for b in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(blocks.getAllBlocks())
                        if b.toString().startswith("shuffle_")}
    before = shuffled()
    table = stored(spark.range(5_000).repartition(7, "id"), "test")
    deadline = time.monotonic() + 5
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 5_000
