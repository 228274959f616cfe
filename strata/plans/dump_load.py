"""Load a bibliography dump file into the article, inproceedings and authorship tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lineage import reliable_checkpoint
from strata.sinks.tables import current_table, publish_tables
from strata.sources import dump
from strata.sources.textfile import numbered_lines

#: Columns in which :func:`stored_rows` shows the three tables together.
SHOWN = "table_name string, pubkey string, title string, venue string, year int, author string"


def dump_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, raw): the lines of an ISO-8859-1 file, or of a folder of such files in name order.

    Spark's text reader hands each line's bytes on unchecked, so they are taken back as they were.
    """
    lines = numbered_lines(spark, path, name="line_no", column="raw", line_sep="\n")
    return lines.select("line_no", F.col("raw").cast("binary").alias("raw"))


def load_dump_file(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load the dump file at ``path`` into the tables under ``out_dir``; return their rows.

    The first record of each kind and key gives the paper, and every record its authors. What
    cannot be parsed goes to the table ``problems``, published together with the other three.
    Another load into the same folder replaces all four.
    """
    segments = reliable_checkpoint(dump.dump_segments(dump_file_lines(spark, path)))
    records = reliable_checkpoint(dump.records_from_segments(segments))
    papers = dump.papers_from_records(records, keep=["idx"])
    place = F.struct("start_line", "idx")
    first = (papers.groupBy("kind", F.col("rec_key").alias("pubkey"))
             .agg(F.min_by(F.struct("title", "venue", "year"), place).alias("p"))
             .select("kind", "pubkey", "p.*"))

    def of_kind(kind: str, venue: str) -> DataFrame:
        return first.where(F.col("kind") == kind).select("pubkey", "title", F.col("venue").alias(venue), "year")

    publish_tables(spark, out_dir, {
        "article": of_kind("article", "journal"),
        "inproceedings": of_kind("inproceedings", "booktitle"),
        "authorship": (papers.select(F.col("rec_key").alias("pubkey"), F.explode("authors").alias("author"))
                       .where(F.col("author") != "").distinct()),
        "problems": dump.problems_from(records, segments),
    })
    return stored_rows(spark, out_dir)


def stored_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows of the three stored tables, with the table's name; columns a table lacks are NULL."""
    rows = spark.createDataFrame([], SHOWN)
    for name, venue in (("article", "journal"), ("inproceedings", "booktitle"), ("authorship", None)):
        table = current_table(spark, out_dir, name).withColumn("table_name", F.lit(name))
        rows = rows.unionByName(table.withColumnRenamed(venue, "venue") if venue else table,
                                allowMissingColumns=True)
    return rows
