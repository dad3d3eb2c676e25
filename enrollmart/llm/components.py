"""Connected components of a graph given as an edge table.

Alternating star contraction: every round links the neighbours of each node
to the smallest of them, so the number of rounds grows with the logarithm of
the longest path and a node of very high degree is only ever an aggregate and
a join key, never a group that is held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import Workspace


def _star(pairs: DataFrame) -> DataFrame:
    """(u, v) pairs with the smallest of u and its neighbours in this table as m."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return pairs.join(lowest, "u")


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node with an edge to another; the component is its smallest node.

    ``edges`` holds two long columns. Loops, repeated edges and edges with a
    null end are allowed and change nothing.
    """
    a, b = edges.columns[:2]
    now = work.write(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    )
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct()
            )
        seen = state
        both = now.union(now.select("v", "u"))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        starred = _star(large)
        small = starred.select(F.col("v").alias("u"), F.col("m").alias("v")).union(starred.select("u", "m"))
        after = work.write(small.where("u != v").distinct())
        work.drop(now)
        now = after
