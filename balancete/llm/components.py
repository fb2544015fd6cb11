"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _directed(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))


def _towards(pairs: DataFrame, smaller_only: bool) -> DataFrame:
    """Point every neighbour of a node (only the larger ones, or only the smaller) to the least of them."""
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    joined = pairs.join(least, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.union(least.select("a", F.col("low").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links(a, b)``: the smallest node that links reach.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its least neighbour, then its smaller ones.  The number of
    rounds grows with the logarithm of the longest path; every round is a
    grouping and a join, and is stored with ``checkpoint``.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        links = _towards(_directed(links), smaller_only=False)
        links = _towards(links, smaller_only=True).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    # Every node now points straight to the smallest node of its component.
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
