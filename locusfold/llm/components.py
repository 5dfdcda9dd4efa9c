"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of links (a, b).

    Both steps replace links by links to the smallest neighbour and keep the
    components; the graph ends as one star per component after a number of
    rounds that grows with the logarithm of the largest component. Each round's
    links are written, so none depends on an earlier one. No links, no rows.
    """
    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()

    edges = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(edges)
    while before[0]:
        # Large star: a node's larger neighbours move to its smallest neighbour.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        edges = saved(edges, "links")
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = saved(edges.groupBy("a").agg(F.min("b").alias("m")), "least")
        moved = edges.join(least, "a").select(F.explode(F.array(
            F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e")).select(
            F.col("e.b").alias("a"), F.col("e.m").alias("b")).filter("a <> b")
        edges = saved(moved.distinct(), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionAll(stars.select(F.col("root").alias("node"), "root").distinct())
