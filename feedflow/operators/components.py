"""Connected components of a graph of links, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least(links: DataFrame) -> DataFrame:
    """For each node, the least of itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked to over any number of ``links`` (``a``, ``b``).

    Links count both ways. Nodes without links don't appear; nulls and self-links are ignored.
    Each round hangs every node's neighbours, then its lesser neighbours, below the least one it
    knows, which shortens paths by at least half, until nothing moves. Rounds are cut by
    checkpoints, and no node's links are ever gathered in one place.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_least(large), "a")
        links = (
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionAll(small.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
