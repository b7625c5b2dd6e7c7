"""Connected components of an undirected graph given as an edge list.

Two steps alternate (large-star and small-star): every vertex hands its larger
neighbours, then its smaller ones, to the smallest vertex it knows.  The edges
turn into stars around the smallest vertex of each component in a number of
rounds that grows with the logarithm of the graph, whatever the order of the
vertices along a chain.  Each round is checkpointed, so lineage stays short and
a lost executor recomputes one round at most.  Only a count and a checksum
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.sources.shared import shared_dir


def _star(edges: DataFrame) -> DataFrame:
    """For edges ``(u, v)``: each ``v`` with the smallest of ``u`` and all its
    ``v``.  The minimum is combined before the shuffle."""
    least = edges.groupBy(F.col("u").alias("hub")).agg(F.min("v").alias("least"))
    return edges.join(least, F.col("u") == F.col("hub")).select(
        "u", "v", F.least("u", "least").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger vertex to the smaller one."""
    met = _star(edges)
    return met.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        met.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices`` has a column ``v``; ``edges`` has ``src`` and ``dst``
    (vertex values, any orderable type).  Returns ``v`` and ``component``, the
    smallest vertex of its connected component, for every vertex."""
    shared_dir(vertices.sparkSession)
    stars = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint(eager=True)
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = _small_star(_large_star(stars)).checkpoint(eager=True)
    return vertices.select("v").distinct().join(
        stars.select(F.col("u").alias("_member"), F.col("v").alias("_component")),
        F.col("v") == F.col("_member"), "left").select("v", F.coalesce("_component", "v").alias("component"))
