"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import checkpoint_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (``a``, ``b``), the least node it can reach.

    Returns ``node`` and ``root``.  Edges are replaced by edges to ever lesser
    nodes until every component is a star: first each node's greater
    neighbours are tied to its least one, then its lesser neighbours are.  Each
    round is a few aggregates and joins, so no component meets in a task."""
    checkpoint_folder(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(down, "a")
        small = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.unionByName(down.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
