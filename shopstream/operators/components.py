"""Connected components of an undirected graph given as an edge list.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each round is a few joins and
aggregations over the edge list, every node ends up pointing at the smallest
node of its component, and the number of rounds grows with the logarithm
of the component size. Every round's edges are written to the shared work folder
and read back, which computes them once and cuts their lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import written


def _large_star(e: DataFrame) -> DataFrame:
    # For every node u, link each larger neighbour to the smallest node of
    # u's neighbourhood (u included).
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    # For every node u, link each smaller-or-equal neighbour and u itself to
    # the smallest of them.
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = oriented.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _settled(e: DataFrame) -> bool:
    # Every edge leads from a node to its root: one edge per node, and none that leaves a root.
    ends = e.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("root")).unionByName(
        e.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("root")))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("root").alias("root")).where(
        F.col("out") + F.col("root") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges(u, v)`; the component is
    the smallest node in it. Nodes must be of an orderable type."""
    nodes = edges.select(F.col("u").alias("node")).unionByName(
        edges.select(F.col("v").alias("node"))).distinct()
    e = edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    e = written(e, "edges")
    while not _settled(e):
        e = written(_small_star(_large_star(e)), "edges")
    roots = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
