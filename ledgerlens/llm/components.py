"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _least_neighbour(edges: DataFrame, small: bool) -> DataFrame:
    """Link neighbours of each node to its least neighbour: larger ones, or ones up to the node itself."""
    both = edges if small else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = both.join(least, "a")
    if small:
        out = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    else:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least member (``b``) of the component of every other node (``a``) that an edge touches.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction, repeats and loops don't
    matter.  A node's neighbours are only ever reduced and joined, never collected, so hubs may have any
    number of them.  Rounds grow with the logarithm of the longest path; each is checkpointed.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        edges = _least_neighbour(_least_neighbour(edges, small=False), small=True).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return edges
        seen = now
