"""Connected components of a distributed link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it: the larger ones, or the smaller ones and itself.

    The smallest neighbour is aggregated before the shuffle and joined back, so a
    node with very many links is a skewed join, which Spark splits.
    """
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    around = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else down
    least = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = around.join(least, "u")
    if large:
        return joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return (
        joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
        .unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        .where("a != b")
    )


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node that is reachable.

    Steps repeat until the link table no longer changes, which takes about the
    logarithm of the longest chain. Links of a node to itself and nulls are ignored.
    """
    current = written(links.where("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        after = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(b as decimal(38, 0)))")).first()
        if after == state or not after[0]:
            break
        state = after
        current = written(_star(_star(current, True), False).distinct(), "links")
    nodes = current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    return nodes.unionByName(nodes.select(F.col("root").alias("node"), "root").distinct())
