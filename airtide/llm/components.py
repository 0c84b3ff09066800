"""Connected components of large graphs, without gathering any node's links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.scratch import kept


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of the links ``a``, ``b``.

    Links are rewritten in turns until each component is a star around its smallest node: first every node hands
    its larger neighbours to its smallest one, then its smaller neighbours. The number of turns grows with the
    logarithm of the longest chain, and each is a join on grouped minima.
    """
    # The arrow runs from the larger node to the smaller.
    links = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest_neighbour(both).select("a", F.least("a", "least").alias("least"))
        outer = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outer = outer.distinct()
        least = _smallest_neighbour(outer)
        inner = outer.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = kept(inner.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
