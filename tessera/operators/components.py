"""Connected components of a graph held as a table of edges.

Two steps alternate. The large step links every larger neighbour of a node to the node's
smallest neighbour; the small step links the node and its smaller neighbours to the smallest of
them. Both keep the components as they are, and the edges end up as one star per component with
its smallest node in the middle. Rounds grow with the logarithm of the longest path, not with its
length, and the loop runs until the edges no longer change. Minima are combined before the
shuffle, and the joins are plain equi-joins, whose large partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import workspace


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_step(edges: DataFrame) -> DataFrame:
    """Takes and gives edges whose first node is the larger one."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the edges: equal for equal edge sets."""
    h = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``src, dst`` edges; component is its smallest node.

    Loops and edges with a null end link nothing, but their nodes are listed.
    """
    workspace.shared_root(edges.sparkSession)  # checkpoints go to the shared checkpoint folder
    edges = edges.select("src", "dst").distinct().checkpoint()
    stars = edges.where("src != dst").select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    ).distinct()
    before = None
    while (now := _state(stars)) != before:
        before = now
        stars = _small_step(_large_step(stars)).checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("a")).where("a is not null").distinct()
    return nodes.join(stars, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
