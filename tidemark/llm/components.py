"""Connected components of a link table, by alternating star contractions.

Each round replaces links by links to the smallest known neighbour, first
towards larger nodes and then towards smaller ones, until every component is a
star around its smallest node.  Links stay in DataFrames throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each link ``(a, b)`` with the smallest of ``a`` and its partners as ``low``."""
    # The sum gives the small side an exchange of its own, so that a node with
    # very many links can be split over tasks in the join.
    least = links.groupBy("a").agg(F.min("b").alias("low")).select(
        (F.col("a") + F.lit(0)).alias("node"), F.least("a", "low").alias("low"))
    return links.join(least, links.a == least.node).select("a", "b", "low")


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``, ``root`` the smallest node reachable.

    Repeated links, links to oneself and links in both directions are allowed;
    rows with a missing end are ignored.  Each round is checkpointed.
    """
    shared_root(links.sparkSession)
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, now = None, now.checkpoint()
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            break
        both = now.select("a", "b").union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        marked = _with_smallest(large)
        small = marked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(marked.select("a", F.col("low").alias("b")))
        before, now = state, small.where("a != b").distinct().checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
