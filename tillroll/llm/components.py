"""Connected components of a graph held as a table of links.

Large-star and small-star steps alternate until the links stop changing. Both steps
aggregate before they shuffle and join back on the node, so a node with very many
links is split across tasks; no links are brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the smallest of the node and its neighbours."""
    near = _both_ways(links)
    least = near.groupBy("a").agg(F.min("b").alias("m"))
    return (near.filter("b > a").join(least, "a")
            .select(F.least("a", "m").alias("a"), "b").filter("a < b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every neighbour below a node, and the node, are linked to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("m"))
    below = links.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b"))
    own = least.select(F.col("m").alias("a"), "b")
    return below.unionByName(own).filter("a < b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"),
                    F.sum(F.xxhash64("b", "a").bitwiseAND(F.lit(0xFFFFFFFF))).alias("s")).first()
    return row["n"], row["x"], row["s"]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. Self-links and
    repeats are ignored; an empty table gives an empty one.
    """
    links = checkpoint(links.filter("a <> b").select(F.least("a", "b").alias("a"),
                                                     F.greatest("a", "b").alias("b")).distinct())
    seen = _fingerprint(links)
    while seen[0]:
        links = checkpoint(_small_star(_large_star(links)))
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return (links.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()))
