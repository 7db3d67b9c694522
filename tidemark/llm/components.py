"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node: ``node`` and ``component``, its smallest node.

    ``edges`` has columns ``a`` and ``b``; loops and pairs with a null are left out.
    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest of them, until all nodes point at their component's smallest. Minima
    are aggregated before they are joined back, so a node with very many neighbours
    is never gathered in one place, and every round is written to the shared
    folder, where it outlives lost executors.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "component_links")
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = mark
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .union(least.select("a", "m")).distinct())
        links = stored(small, "component_links")
