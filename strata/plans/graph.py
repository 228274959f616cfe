"""Link-graph analytics: link counts, pages without links, PageRank.

Inputs: ``titles(id, title)`` (a page exists when it has a title) and
``edges(src, dst)`` from :func:`strata.sources.adjacency.adjacency_edges`,
repeats and self-links included.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lineage import reliable_checkpoint
from strata.operators.strong_components import strong_components


def link_counts(edges: DataFrame) -> DataFrame:
    """(id, in_links, out_links) for every id at either end of an edge.

    Each edge is read once and emits its two ends; the sums aggregate
    partially per task, so a page receiving a large share of all links costs
    one row per task before the shuffle.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
    return (ends.groupBy(F.col("e.id").alias("id"))
            .agg(F.sum("e.i").cast("bigint").alias("in_links"),
                 F.sum("e.o").cast("bigint").alias("out_links")))


def no_outlinks(titles: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """(id, title): the ``k`` lowest-numbered titled pages that are no edge's source."""
    return (titles.join(edges.select(F.col("src").alias("id")).distinct(), "id", "left_anti")
            .select("id", "title").orderBy("id").limit(k))


def no_inlinks(titles: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """(id, title): the ``k`` lowest-numbered titled pages that are no edge's target.

    Targets are made distinct per task before they are shuffled, so a page that
    receives a large share of all links sends one row from each task.
    """
    return (titles.join(edges.select(F.col("dst").alias("id")).distinct(), "id", "left_anti")
            .select("id", "title").orderBy("id").limit(k))


def untitled_targets(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, in_links, sources): link targets without a title, with their link counts.

    Links are counted by source and target, then by target, before titles are
    looked up, so the join sees one row for each target.
    """
    counts = (edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(F.col("dst").alias("id"))
              .agg(F.sum("n").alias("in_links"), F.count("src").alias("sources")))
    return counts.join(titles.select("id"), "id", "left_anti")


def _edge_weights(edges: DataFrame) -> DataFrame:
    """(src, dst, w): share of a source's rank sent along each distinct link.

    A link repeated m times out of c links of its source carries m / c.
    """
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("c"))
    return (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
            .join(out_degree, "src")
            .select("src", "dst", (F.col("m") / F.col("c")).alias("w")))


def pagerank(spark: SparkSession, titles: DataFrame, edges: DataFrame, iterations: int = 10,
             damping: float = 0.85, checkpoint_every: int = 3) -> DataFrame:
    """(id, rank): fixed-iteration PageRank, rescaled once to total 100.

    Every titled page starts at 100/N (N titled pages). In each step a
    ranked page sends rank x w along each of its links; a page's new rank is
    (1 - d) x 100/N + d x received, for every page ranked before or reached
    now. Pages without out-links send nothing, so their rank is lost rather
    than redistributed; untitled targets gain and pass on rank and count in
    the final total. There is no convergence test.

    The edge weights are computed and checkpointed once, then cached
    hash-partitioned by source, so each step shuffles only the rank vector and
    the shares; a lost cached partition is rebuilt from the checkpoint.
    Each step refers to the previous ranks once, and the ranks are checkpointed to the
    reliable checkpoint folder every ``checkpoint_every`` steps, so the plan
    stays small and a lost executor recomputes at most a few steps.
    """
    n = titles.select("id").distinct().count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, rank double")
    base = (1.0 - damping) * 100.0 / n
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weights = reliable_checkpoint(_edge_weights(edges)).repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    weights.count()  # fills the cache: Spark knows its partitioning only from then on
    ranks = titles.select("id").distinct().select("id", F.lit(100.0 / n).alias("rank"))
    for step in range(1, iterations + 1):
        # One left join per step: every ranked page emits a zero for itself
        # (it stays ranked) and its share along each link.
        joined = ranks.join(weights, ranks["id"] == weights["src"], "left")
        shares = (joined.select(F.explode(F.array(
            F.struct(F.col("id").alias("id"), F.lit(0.0).alias("x")),
            F.struct(F.col("dst").alias("id"), (F.col("rank") * F.col("w")).alias("x")))).alias("s"))
            .where(F.col("s.id").isNotNull()))
        ranks = (shares.groupBy(F.col("s.id").alias("id"))
                 .agg((F.lit(base) + F.lit(damping) * F.sum("s.x")).alias("rank")))
        if checkpoint_every and step % checkpoint_every == 0 and step < iterations:
            ranks = reliable_checkpoint(ranks)
    ranks = reliable_checkpoint(ranks)
    weights.unpersist()
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") * F.lit(100.0 / total)).alias("rank"))


def top_pages(titles: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """(id, title, rank): the ``k`` highest-ranked titled pages, ties by smaller id."""
    return (ranks.join(titles, "id").select("id", "title", "rank")
            .orderBy(F.col("rank").desc(), F.col("id").asc()).limit(k))


def link_components(edges: DataFrame) -> DataFrame:
    """(id, component, pages): groups of pages in which links lead from every page to every other.

    ``component`` is the group's smallest page id, and ``pages`` its size. Sizes are counted by group
    before they are joined, so one group may hold most of the pages.
    """
    parts = reliable_checkpoint(strong_components(edges))
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("pages"))
    return parts.join(sizes, "component").select("id", "component", "pages")
