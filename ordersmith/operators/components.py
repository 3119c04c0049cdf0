"""Connected components of a link table, as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b, no nulls);
    ``root`` is the smallest node of its component.

    Each round first ties every node's larger neighbours to the node's
    smallest one, then every node and its smaller neighbours to the smallest
    of them. The number of links never grows, and the rounds end when all of
    them point at roots, after about the logarithm of the longest chain. Links
    stay distributed and are stored between rounds; only their count and a
    checksum reach the driver.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        near = _both_ways(links)
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(
            small.where("a <> b").union(least.select("a", F.col("m").alias("b"))).distinct(), "links"
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root")
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
