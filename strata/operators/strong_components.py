"""Strongly connected components: nodes that can all reach each other along directed links."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.lineage import reliable_checkpoint


def _trimmed(links: DataFrame) -> DataFrame:
    """Drop links at nodes that nothing leads to or from, for as long as that removes many.

    Such nodes lie on no cycle. Without their links, the nodes behind them may be next.
    """
    before = links.count()
    while before:
        links = reliable_checkpoint(
            links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))
        left = links.count()
        if left > 0.9 * before:
            break
        before = left
    return links


def _spread(links: DataFrame, nodes: DataFrame, source: str, target: str) -> DataFrame:
    """Each node's smallest ``value`` among those of all nodes that reach it from ``source`` to ``target``.

    Only nodes whose value fell in the last round pass it on. A null value takes any other. The
    nodes are written every round, so plans stay short and a lost executor costs one round at most.
    The links are dealt by ``source`` once and kept, so a round shuffles only nodes and new values.
    """
    tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = links.repartition(tasks, source).sortWithinPartitions(source).persist(StorageLevel.DISK_ONLY)
    links.count()  # how they are dealt is known only once they are there
    state = nodes.withColumn("fresh", F.col("value").isNotNull())
    while True:
        sent = (links.join(state.where("fresh").select(F.col("id").alias(source), "value"), source)
                .groupBy(F.col(target).alias("id")).agg(F.min("value").alias("got")))
        fresh = F.col("got").isNotNull() & (F.col("value").isNull() | (F.col("got") < F.col("value")))
        state = reliable_checkpoint(state.join(sent, "id", "left").select(
            "id", F.least("value", "got").alias("value"), fresh.alias("fresh")))
        if state.where("fresh").isEmpty():
            links.unpersist()
            return state.select("id", "value")


def strong_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest node of each node's component, for every end of ``edges(src, dst)``.

    Each round marks every node with the smallest node that reaches it. A component lies within one mark,
    so links between different marks go. The nodes of a mark from which its smallest node can be
    reached are that node's component, and leave the graph. Rounds end when no cycle is left.
    """
    links = reliable_checkpoint(edges.where("src <> dst").select("src", "dst").distinct())
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    found = None
    while True:
        links = _trimmed(links)
        nodes = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        if nodes.isEmpty():
            break
        marks = _spread(links, nodes.withColumn("value", F.col("id")), "src", "dst")
        own, other = (marks.select(F.col("id").alias(end), F.col("value").alias(mark))
                      for end, mark in (("src", "mark"), ("dst", "other")))
        links = reliable_checkpoint(links.join(own, "src").join(other, "dst").where("mark = other").select("src", "dst"))
        roots = marks.select("id", F.when(F.col("id") == F.col("value"), F.col("value")).alias("value"))
        part = _spread(links, roots, "dst", "src").where("value IS NOT NULL")
        found = part if found is None else found.unionByName(part)
        gone = part.select("id")
        links = reliable_checkpoint(links.join(gone.withColumnRenamed("id", "src"), "src", "left_anti")
                                    .join(gone.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst"))
    if found is None:
        return ids.select("id", F.col("id").alias("component"))
    return ids.join(found, "id", "left").select("id", F.coalesce("value", "id").alias("component"))
