"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.lineage import reliable_checkpoint


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every linked node.

    Each round lets all larger neighbours of a node, and then the node itself,
    point to the smallest neighbour. The links of a component thereby shrink to a
    star around its smallest node, in a number of rounds that grows with the
    logarithm of its size. Links are written to the checkpoint folder every
    round, so a lost executor costs one round at most.
    """
    edges = reliable_checkpoint(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                                .where("u <> v").distinct())
    state = _summary(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .where("u <> v").distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        edges = reliable_checkpoint(
            smaller.select("u", F.col("m").alias("v"))
            .unionByName(smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")).distinct())
        before, state = state, _summary(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _summary(edges: DataFrame) -> tuple:
    """A count and a checksum, by which two rounds are compared."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
