"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Plain banding needs fresh minhashes for every table. Here two small collections of short
keys are computed, and every pair of one key from each collection is a table's key: 12 + 12
short keys of three minhashes each serve 144 tables of six minhashes, from 72 minhashes
instead of 864. Two documents share a table exactly if they share a key in both
collections, which at a similarity of 0.8 fails for about 1 pair in 2,700.

Tables only suggest pairs. Documents with equal shingle sets are one node from the start,
so copies cost nothing. A table can't join two components unless both of its short keys do.
So each node is first compared with a few hubs, each the node that shares most of its short
keys, and only short keys that still belong to different components are paired into tables.
Small tables compare all their pairs. Large ones are not unfolded: their nodes are ordered by
likeness within the short keys that form them, and neighbours from different components are
compared. A group of thousands of near copies so costs a few rows and comparisons for each
member, never all pairs.

Neighbours alone would miss links inside large families whose members are just not alike
enough, such as pages from one template. Nodes of large tables that stay mixed are therefore
joined exactly in the end: any two that are alike share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lengthwise.llm import flat_text
from lengthwise.llm.graph import components
from lengthwise.llm.tables import discard, read, stored

KEYS = 12        # short keys in each of the two collections
DEPTH = 3        # minhashes in a short key
SMALL_TABLE = 12  # nodes of a table that are all compared with each other
PART = 5_000     # nodes of a table that are put in order together, about
HUBS = 3         # nodes that each one is compared with before tables are formed
BLOCK = 1_000    # nodes with one shingle that a task compares with as many others
SPOTS = 1 << 25   # bits that tell which texts are compared: 4 MB for every task
_SEED = 20_231


def _shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, or of the whole text where it has fewer."""
    counts = np.diff(bounds)
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    ends = np.cumsum(runs)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - runs), runs)
    last = np.repeat(bounds[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for step in range(size):
        here = np.minimum(at + step, len(words) - 1)
        out = np.where(at + step < last, flat_text.mix(out * np.uint64(31) + words[here]), out)
    return out, np.concatenate([[0], ends])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts: distinct sorted shingle hashes end to end, and their bounds."""
    for _, data, offsets in flat_text.slices(texts):
        hashes, bounds = _shingles(*flat_text.words(data, offsets), size)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield (np.concatenate(sets) if sets else hashes), np.cumsum([0, *map(len, sets)])


def _digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set that isn't empty: its node."""
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return np.zeros(0, np.int64)
    sums = np.add.reduceat(flat_text.mix(hashes ^ np.uint64(_SEED)), bounds[filled])
    return flat_text.mix(sums + np.diff(bounds)[filled].astype(np.uint64)).view(np.int64)


def _signatures(size: int):
    """Arrow batches of (doc_id, text, text's hash) to set size, a hash of the set, and its short keys."""
    rng = np.random.default_rng(_SEED)
    factors = rng.integers(0, 1 << 63, (2 * KEYS, DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches):
        for batch in batches:
            parts = []
            for hashes, bounds in shingle_sets(batch.column(1), size):
                filled = np.flatnonzero(np.diff(bounds))
                keys = np.zeros((len(bounds) - 1, 2 * KEYS), np.int64)
                digest = np.zeros(len(bounds) - 1, np.int64)
                if len(filled):
                    starts = bounds[filled]
                    digest[filled] = _digests(hashes, bounds)
                    for k, row in enumerate(factors):
                        key = np.full(len(filled), k + 1, np.uint64)
                        for factor in row:
                            low = np.minimum.reduceat(hashes * factor, starts)
                            key = flat_text.mix(key * np.uint64(31) + low)
                        keys[filled, k] = key.view(np.int64)
                parts.append((np.diff(bounds), digest, keys))
            if not parts:
                continue
            counts, digests, keys = (np.concatenate(x) for x in zip(*parts))
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, 2 * KEYS, dtype=np.int32), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts.astype(np.int64)), pa.array(digests), lists],
                ["doc_id", "text_hash", "n_shingles", "node", "keys"])
    return run


def _sets(size: int):
    """Arrow batches of texts to the node and the full set of each that has words."""
    def run(batches):
        for batch in batches:
            for hashes, bounds in shingle_sets(batch.column(0), size):
                ends = np.concatenate([[0], bounds[1:][np.diff(bounds) > 0]])
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(_digests(hashes, bounds)), lists], ["node", "shingles"])
    return run


def _among(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """The ``rows`` whose ``keys`` are in ``wanted``, and a few others.

    Every task gets a map of ``SPOTS`` bits, whatever the size of ``wanted``, so that no row is shuffled.
    """
    spot = F.pmod(F.xxhash64(*keys), F.lit(SPOTS))
    bits = (wanted.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")))
    place = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bits), F.bitmap_bucket_number(spot) == F.col("bucket"))
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns))


def _alike(one: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can be ``percent`` per cent alike."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * percent


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """A stored table of the pairs (a, b) of nodes whose full sets are at least ``percent`` per cent alike."""
    left = pairs.distinct().join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return stored(left.join(right, "b").where(shared * 100 >= (F.size("x") + F.size("y") - shared) * percent).select("a", "b"),
                  "near_duplicates")


def _placed(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` (node and others) with the ``root`` of each node's component."""
    return members.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _mixed(members: DataFrame, key: str) -> DataFrame:
    """The rows of ``members`` whose ``key`` belongs to more than one component."""
    mixed = members.groupBy(key).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select(key)
    return members.join(mixed, key, "left_semi")


def _closest(met: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node, b, and the one that it has ``met`` (node, other) most often, a."""
    best = met.groupBy("node", "other").agg(F.count("*").alias("times")).groupBy("node").agg(F.max(F.struct("times", "other")).alias("best"))
    return best.select(F.col("best.other").alias("a"), F.col("node").alias("b"))


def _hubs(short: DataFrame, turn: int, percent: int) -> DataFrame:
    """For each node the one from another component that most of its short keys have in common as their hub."""
    hubs = short.groupBy("short").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "root", "size")).alias("hub"))
    return _closest(short.join(hubs, "short").where("root <> hub.root").where(_alike("size", "hub.size", percent)).select("node", F.col("hub.node").alias("other")))


def _tables(short: DataFrame) -> DataFrame:
    """The tables (key) that each node may share with another, from pairs of its short keys."""
    sides = short.groupBy("node", "root", "size").agg(
        F.collect_list(F.when(F.col("place") < KEYS, F.col("short"))).alias("x"), F.collect_list(F.when(F.col("place") >= KEYS, F.col("short"))).alias("y"))
    pairs = sides.select("node", "root", "size", "y", F.explode("x").alias("x")).select("node", "root", "size", "x", F.explode("y").alias("y"))
    return pairs.withColumn("key", F.xxhash64("x", "y"))


def _groups(short: DataFrame) -> DataFrame:
    """Members of the groups (key, of ``n`` nodes) that are compared: small tables that mix
    components, and in place of larger ones the short keys that form them.

    A node of a large family may be in all ``KEYS * KEYS`` tables, but has only ``2 * KEYS`` short keys.
    """
    tables = _tables(short)
    mixed = stored(tables.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"), F.first("x").alias("x"),
                                             F.first("y").alias("y")).where("low <> high").select("key", "n", "x", "y"), "near_duplicates")
    small = tables.join(mixed.where(F.col("n") <= SMALL_TABLE).select("key", "n"), "key")
    large = short.join(mixed.where(F.col("n") > SMALL_TABLE).select(F.explode(F.array("x", "y")).alias("short")).distinct(), "short", "left_semi")
    large = large.join(large.groupBy("short").agg(F.count("*").alias("n")), "short").withColumnRenamed("short", "key")
    columns = ["key", "node", "root", "size", "n"]
    groups = stored(small.select(columns).union(large.select(columns)), "near_duplicates")
    discard(mixed)
    return groups


def _parts(members: DataFrame, turn: int) -> DataFrame:
    """``members`` with the ``part`` of their table: large tables are dealt anew at each turn, so
    that no task has to sort a whole one."""
    return members.withColumn("part", F.pmod(F.xxhash64("node", F.lit(turn)), F.ceil(F.col("n") / PART)))


def _crossing(members: DataFrame, keys: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of nodes from different components that share a group: all of them in small
    groups; in larger ones, ordered by three of the short keys, each node and its most frequent neighbour."""
    other = members.select("key", F.col("node").alias("b"), F.col("root").alias("root_b"), F.col("size").alias("size_b"))
    within = (members.where(F.col("n") <= SMALL_TABLE).join(other, "key").where("node < b and root <> root_b").where(_alike("size", "size_b", percent))
              .select(F.col("node").alias("a"), "b"))
    order = [F.element_at("keys", (turn * 7 + i * 5) % (2 * KEYS) + 1) for i in range(3)]
    likeness = keys.select("node", F.struct(*order).alias("likeness"))
    beside = F.lag(F.struct("node", "root", "size")).over(Window.partitionBy("key", "part").orderBy("likeness", "node"))
    across = (_parts(members.where(F.col("n") > SMALL_TABLE), turn).join(likeness, "node").withColumn("beside", beside).where("beside.root <> root")
              .where(_alike("size", "beside.size", percent)).select("node", F.col("beside.node").alias("other")))
    return within.union(_closest(across))


def _rarest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each node (node, root), as many as a node alike may lack and one more.

    A shingle that only one component has can't link two of them, so it ranks first and is left
    out. ``short`` marks the fewer shingles that do for partners of at least the node's own size;
    ``main`` is the component that has the shingle most often.
    """
    held = members.join(sets, "node").select("node", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    spread = (held.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle")
              .agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("roots")).where("roots > 1"))
    ranked = (held.join(spread, "shingle").groupBy("node", "root", "size")
              .agg(F.array_sort(F.collect_list(F.struct("n", "shingle", F.col("most.root").alias("main")))).alias("common")))
    least = lambda part, whole: F.expr(f"size - (size * {part} + {whole - 1}) div {whole} + 1")
    return (ranked.withColumn("before", F.col("size") - F.size("common")).withColumn("wanted", least(percent, 100) - F.col("before")).where("wanted > 0")
            .select("node", "root", "size", "before", F.posexplode(F.slice("common", F.lit(1), F.col("wanted").cast("int"))).alias("place", "c"))
            .select("node", "root", "size", "c.shingle", "c.main", (F.col("size") - F.col("before") - F.col("place")).alias("rest"),
                    (F.col("before") + F.col("place") < least(2 * percent, 100 + percent)).alias("short")))


def _across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes from different components that may be ``percent`` per cent alike.

    Of two such nodes, the smaller has a shingle marked ``short`` that is also among the other's
    rarest. A frequent shingle's nodes are dealt into blocks, and each pair of blocks is a join
    key of its own. Nodes of the shingle's main component only meet nodes of others.
    """
    rare = stored(_rarest(members, sets, percent), "near_duplicates")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    sizes = (rare.groupBy("shingle").agg(F.count_if("short").alias("few"), F.count("*").alias("many")).where("few > 0 and many > 1")
             .select("shingle", blocks("few").alias("few"), blocks("many").alias("many")))
    rare = rare.join(sizes, "shingle").withColumn("is_main", F.col("root") == F.col("main"))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rare.where("short").select("shingle", "is_main", own("few").alias("i"), every("many").alias("j"), F.col("node").alias("a"),
                                      F.col("root").alias("root_a"), F.col("size").alias("size_a"), F.col("rest").alias("rest_a"))
    meets = F.when(F.col("is_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    right = (rare.withColumn("meets", F.explode(meets))
             .select("shingle", F.col("meets").alias("is_main"), every("few").alias("i"), own("many").alias("j"), F.col("node").alias("b"),
                     F.col("root").alias("root_b"), F.col("size").alias("size_b"), F.col("rest").alias("rest_b")))
    # From the first shared shingle on, both must have as many shingles left as they need to share.
    enough = (F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent)
    return (left.join(right, ["shingle", "is_main", "i", "j"]).where("root_a <> root_b and size_a <= size_b").where(enough)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` per cent or more.

    ``docs`` has doc_id and text; other columns are ignored. A document's set holds its
    distinct runs of ``shingle_words`` lower-cased words, or its whole word sequence if it
    has fewer. Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (doc_id = component_id).

    Documents without words have no shingles and are each their own component. Repeated
    rows get equal answers. A null doc_id never names a component unless all its members
    lack one; such rows are not kept if a named document is among them.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    source = source.withColumn("text_hash", F.xxhash64("text"))
    rows = stored(source.mapInArrow(_signatures(shingle_words), "doc_id long, text_hash long, n_shingles long, node long, keys array<long>"),
                  "near_duplicates")
    nodes = (rows.where("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("size"), F.first("keys").alias("keys")))
    nodes = stored(nodes, "near_duplicates")
    short = nodes.select("node", F.col("node").alias("root"), "size", F.posexplode("keys").alias("place", "short"))
    short = stored(_mixed(short, "short"), "near_duplicates")

    # An id alone doesn't name a text: it may be missing, or stand for several texts.
    wanted = rows.join(short.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.max(F.struct("doc_id", "text_hash")).alias("row"))
    texts = _among(source, wanted.select("row.*"), "doc_id", "text_hash").select("text")
    found = texts.mapInArrow(_sets(shingle_words), "node long, shingles array<long>")
    # Dealt by node once: a comparison then moves one set for each pair, and none that no pair names.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = found.repartition(parts, "node").dropDuplicates(["node"]).persist(StorageLevel.DISK_ONLY)

    keys = nodes.select("node", "keys")
    links = _confirm(_hubs(short, 0, percent), sets, percent)
    roots = components(links)
    for turn in range(1, HUBS + 1):
        old, short = short, stored(_mixed(_placed(short, roots), "short"), "near_duplicates")
        discard(old)
        if turn < HUBS:
            links = links.union(_confirm(_hubs(short, turn, percent), sets, percent))
            discard(roots)
            roots = components(links)

    members = _groups(short)
    discard(short)
    turn, seen = 0, roots.where("node <> root").count()
    while not members.isEmpty():
        links = links.union(_confirm(_crossing(members, keys, turn, percent), sets, percent))
        discard(roots)
        roots = components(links)
        # All pairs of small tables have been compared by now.
        old, members = members, stored(_mixed(_placed(members.where(F.col("n") > SMALL_TABLE), roots), "key"), "near_duplicates")
        discard(old)
        merged = roots.where("node <> root").count()
        # What large tables still hide is found by the exact join below.
        if (merged - seen) * 100 <= seen:
            break
        seen, turn = merged, turn + 1

    mixed = stored(members.select("node", "root").distinct(), "near_duplicates")
    if not mixed.isEmpty():
        found = _confirm(_across(mixed, sets, percent), sets, percent)
        if not found.isEmpty():
            roots = components(links.union(found))
    sets.unpersist()

    groups = nodes.select("node", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = groups.join(groups.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("node", "component_id")
    return (rows.drop("keys", "text_hash").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents`` on two-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=2)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates on five-word shingles, with its columns.

    The one with the smallest doc_id stays. Rows that repeat its doc_id and text count as one;
    documents without words or without doc_id all stay.
    """
    judged = stored(near_duplicates(docs), "near_duplicates").where("doc_id is not null")
    by_id = judged.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("kept").alias("kept"))
    left = docs.join(by_id.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = by_id.where("kept and n > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))
