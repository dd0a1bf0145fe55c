"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthwise.llm.tables import discard, stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its smaller) neighbours to the smallest node around it."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else down
    low = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    met = around.join(low, "a")
    if larger:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """A stored table of ``node`` and ``root`` (the smallest node reachable) for every node of edges (a, b).

    Each step is a join and a grouping that combines map-side, so a node with very many
    neighbours is never gathered. The number of steps grows with the logarithm of the
    longest chain. Self-links are ignored; no edges give no rows.
    """
    edges = stored(edges.select("a", "b").where("a <> b"), name)
    before = None
    while True:
        old, edges = edges, stored(_star(_star(edges, larger=True), larger=False), name)
        discard(old)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    found = stored(edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots), name)
    discard(edges)
    return found
