"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import checkpointed


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star step, then one small-star step.

    ``links`` holds (a, b) with b < a.  The large star hangs every larger
    neighbour of a node on the smallest node next to it; the small star hangs
    a node's smaller neighbours, and the node itself, on their smallest.  Both
    keep what is connected and pull chains together, so that the number of
    rounds follows the logarithm of the longest chain.
    """
    ends = links.select(F.col("a").alias("b"), F.col("b").alias("m")).unionByName(
        links.select("b", F.col("a").alias("m")))
    lowest = ends.groupBy("b").agg(F.least("b", F.min("m")).alias("m"))
    large = links.join(lowest, "b").select("a", F.col("m").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("m"))
    rest = (large.join(lowest, "a").where(F.col("b") != F.col("m"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return lowest.select("a", F.col("m").alias("b")).unionByName(rest).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                 .first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches.

    ``links`` has two BIGINT columns ``a`` and ``b`` in any order; loops, NULLs
    and repeats are ignored.  Nodes without a link to another node, and the
    smallest node of each component, are not listed.  Rounds go on until
    nothing changes; each is checkpointed to the shared folder, and no link
    passes through the driver.
    """
    links = checkpointed(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _digest(links)
    while before[0]:
        links = checkpointed(_star_round(links))
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
