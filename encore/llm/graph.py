"""Connected components of an edge table, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import Scratch


def _least(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The smallest neighbour ``least`` of each node; stored, so that the join can split the edges of a hub."""
    return scratch.materialise(edges.groupBy("a").agg(F.min("b").alias("least")), name)


def _large_star(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node in its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    least = _least(both, scratch, name)
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()


def _small_star(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = _least(edges, scratch, name)
    moved = edges.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()


def components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (columns a, b).

    Each round is written to the shared checkpoint folder.  The number of rounds grows with the logarithm of
    the longest path.  Loops and null ends are ignored.
    """
    state = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before, turn = scratch.materialise(state, f"{name}-0"), None, 0
    while True:
        now = state.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if not now[0] or tuple(now) == before:
            roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before, turn = tuple(now), turn + 1
        large = scratch.materialise(_large_star(state, scratch, f"{name}-{turn}-hubs"), f"{name}-{turn}-large")
        state = scratch.materialise(_small_star(large, scratch, f"{name}-{turn}-least"), f"{name}-{turn}")
