"""Connected components of a graph given by its edges, as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import staged


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (itself included)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; ``a > b`` in every edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return linked.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """For every node in an edge, the smallest node it is connected to: ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b`` of one ordered type.  Alternating
    large and small stars turn each component into a star around its
    smallest node in a number of rounds that grows with the logarithm of
    the graph.  Loops are ignored.  No join broadcasts a side, since all of
    them grow with the graph and every round would leave some in the driver.
    """
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = staged(ordered, "edges"), None
    for _ in range(rounds):
        # Equal sums of hashes over equal counts: the edges no longer change.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges, before = staged(small_star(large_star(edges)), "edges"), now
    raise RuntimeError(f"components did not settle in {rounds} rounds")
