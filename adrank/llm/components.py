"""Connected components of a graph of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is its component's least node.

    Each round points every node at the least node among its neighbours, first
    for larger and then for smaller neighbours, until all point at the root.
    Chains shorten by a constant factor per round. Rounds are written to the
    shared folder; the driver only learns whether all are done. Least neighbours
    are found by partial aggregates, so a node with very many links doesn't
    gather them in one task.
    """
    state = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not all_point_at_roots(state):
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        state = stored(small.filter("a != b").distinct(), "links")
    roots = state.select(F.col("b").alias("a"), "b").distinct()
    return state.unionByName(roots).toDF("node", "root")


def all_point_at_roots(links: DataFrame) -> bool:
    """Whether each node has one link at most, and none leads to a node that has one."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out")), F.struct(F.col("b").alias("node"), F.lit(0).alias("out")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.out").alias("out"), F.min("e.out").alias("least"))
    return nodes.filter("out > 1 OR (out = 1 AND least = 0)").isEmpty()
