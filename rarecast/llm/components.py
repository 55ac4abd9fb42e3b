"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.session import shared_root


def saved(df: DataFrame) -> DataFrame:
    """The rows, stored once in the shared checkpoint folder, so lost executors lose none."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node among them and itself.

    With ``larger_only`` the neighbours larger than the node are linked anew; otherwise the smaller
    ones and the node itself are.
    """
    both = edges.select("a", "b")
    if larger_only:
        both = both.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    linked = both.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))
    if larger_only:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; a component is named by its smallest node.

    ``edges`` has the columns a and b, of one integer type. Alternates between linking larger and
    smaller neighbours to the smallest one until the edges are stars. That takes a number of rounds
    that grows with the logarithm of the graph's size.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = saved(towards_smallest(towards_smallest(edges, True), False))
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
