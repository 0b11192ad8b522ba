"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.session import work_root


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link a node's larger (or, with ``small``, its smaller) neighbours to the least node nearby."""
    pairs = edges if small else edges.union(edges.select("b", "a"))
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    near = pairs.join(least, "a")
    linked = near.where(F.lit(small) | (F.col("b") > F.col("a"))).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if small:
        linked = linked.union(least.select("a", F.col("least").alias("b")))
    return linked.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its least node.

    Alternates two steps that replace edges until each component is a star
    around its least node. The number of passes grows with the logarithm of
    the longest path. Only the number of nodes that are in no star yet reaches
    the driver.
    """
    work_root(edges.sparkSession)
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where(F.col("a") != F.col("b")).distinct())
    open_nodes = 1
    while open_nodes:
        edges = _star(_star(edges, small=False).select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), small=True).checkpoint()
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("root")).union(
            edges.select("b", F.lit(0), F.lit(1)))
        open_nodes = (ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("root").alias("root"))
                      .where(F.col("links") + F.col("root") > 1).count())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
