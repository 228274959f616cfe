"""Link-graph jobs: ``job(spark, data_dir)`` over page_titles and link_lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import graph as G
from strata.session import new_run_dir
from strata.sinks.tables import write_table
from strata.sinks.text import write_tuple_lines
from strata.sources.adjacency import adjacency_edges, rejected_lines
from strata.sources.tables import read_table


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_titles")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency_edges(read_table(spark, data_dir, "link_lines"))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of all well-formed lines; lines that do not parse go to a quarantine table."""
    lines = read_table(spark, data_dir, "link_lines")
    write_table(rejected_lines(lines), f"{new_run_dir(spark, 'link-quarantine')}/rejected_lines")
    return adjacency_edges(lines)


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.link_counts(_edges(spark, data_dir))


def no_outlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.no_outlinks(_titles(spark, data_dir), _edges(spark, data_dir))


def no_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.no_inlinks(_titles(spark, data_dir), _edges(spark, data_dir))


def untitled_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.untitled_targets(_titles(spark, data_dir), _edges(spark, data_dir))


def link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ten-page reports, each also written as '(id,title)' text lines."""
    titles, edges = _titles(spark, data_dir), _edges(spark, data_dir)
    out_dir = new_run_dir(spark, "link-report")
    reports = {"no_outlinks": G.no_outlinks(titles, edges), "no_inlinks": G.no_inlinks(titles, edges)}
    result = None
    for name, rows in reports.items():
        path = f"{out_dir}/{name}"
        write_table(rows, path)
        stored = spark.read.parquet(path)
        write_tuple_lines(stored.orderBy("id"), f"{out_dir}/{name}.txt", ["id", "title"])
        tagged = stored.select(F.lit(name).alias("report"), "id", "title")
        result = tagged if result is None else result.unionByName(tagged)
    return result


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.pagerank(spark, _titles(spark, data_dir), _edges(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    titles = _titles(spark, data_dir)
    return G.top_pages(titles, G.pagerank(spark, titles, _edges(spark, data_dir)))


def pagerank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten pages after PageRank, also written as '(id,title,rank)' lines, highest first."""
    titles = _titles(spark, data_dir)
    top = G.top_pages(titles, G.pagerank(spark, titles, _edges(spark, data_dir)))
    out_dir = new_run_dir(spark, "pagerank-report")
    write_table(top, f"{out_dir}/top_pages")
    stored = spark.read.parquet(f"{out_dir}/top_pages")
    ordered = stored.orderBy(F.col("rank").desc(), F.col("id").asc())
    write_tuple_lines(ordered, f"{out_dir}/top_pages.txt", ["id", "title", "rank"])
    return ordered


def rejected_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lines that give no edges because they do not parse, with the reason."""
    return rejected_lines(read_table(spark, data_dir, "link_lines"))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.link_components(_edges(spark, data_dir))
