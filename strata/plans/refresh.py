"""Bring stored bibliography tables up to date with a newer dump.

The tables keep the modification date of each paper's record, and authors are stored with the
kind of paper, because an article and a conference paper may share a key. All three are stored
in buckets of paper keys (:mod:`strata.sinks.buckets`), so a refresh reads and writes only the
buckets that hold papers of the dump.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lineage import reliable_checkpoint
from strata.sinks.buckets import BucketedTables, buckets_for
from strata.sources.bibliography import PAPER_KINDS, shred_articles, shred_authorship, shred_inproceedings

VENUES = {"article": "journal", "inproceedings": "booktitle"}
TABLES = {
    "article": "pubkey string, title string, journal string, year int, mdate string",
    "inproceedings": "pubkey string, title string, booktitle string, year int, mdate string",
    "authorship": "kind string, pubkey string, author string",
}


def dated_tables(spark: SparkSession, out_dir: str) -> BucketedTables:
    """The stored tables under ``out_dir``."""
    return BucketedTables(spark, out_dir, TABLES, key="pubkey")


def load_dated_bibliography(spark: SparkSession, records: DataFrame, out_dir: str, buckets: int | None = None) -> None:
    """Store the tables of ``records``, ready for later refreshes."""
    authors = [shred_authorship(records.where(F.col("kind") == k)).select(F.lit(k).alias("kind"), "pubkey", "author")
               for k in PAPER_KINDS]
    dated_tables(spark, out_dir).create({
        "article": shred_articles(records, keep=["mdate"]),
        "inproceedings": shred_inproceedings(records, keep=["mdate"]),
        "authorship": authors[0].unionByName(authors[1]),
    }, buckets or buckets_for(records.count()))


def _date(column: str) -> Column:
    """Dates compare as text; a missing one is the earliest."""
    return F.coalesce(F.col(column), F.lit(""))


def changed_papers(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The papers of ``batch`` that are new, or newer than the stored ones.

    ``stored`` has (kind, pubkey, mdate), and ``batch`` parsed dump records with ``idx`` and
    ``mdate``. Of several batch records of a paper, the one modified last counts, then the one
    further down. Returns (table_name, pubkey, action, title, venue, year, authors, mdate), where
    action is 'added' or 'replaced'.
    """
    latest = (batch.groupBy(F.col("kind").alias("table_name"), F.col("rec_key").alias("pubkey"))
              .agg(F.max_by(F.struct("title", "venue", "year", "authors", "mdate"),
                            F.struct(_date("mdate"), "start_line", "idx")).alias("p"))
              .select("table_name", "pubkey", "p.*"))
    old = stored.select(F.col("kind").alias("table_name"), "pubkey", _date("mdate").alias("_old"))
    action = (F.when(F.col("_old").isNull(), "added")
              .when(_date("mdate") > F.col("_old"), "replaced"))
    names = F.array_sort(F.array_distinct(F.filter("authors", lambda a: a != "")))
    return (latest.join(old, ["table_name", "pubkey"], "left").withColumn("action", action)
            .where(F.col("action").isNotNull())
            .select("table_name", "pubkey", "action", "title", "venue", "year", names.alias("authors"), "mdate"))


def refresh_bibliography(spark: SparkSession, out_dir: str, batch: DataFrame) -> DataFrame:
    """Apply a newer dump's records to the tables under ``out_dir``; return the changed papers.

    Changed papers replace the stored row and its authors as a whole. Dates are looked up only in
    the buckets of the dump's papers, and only buckets with a changed paper are written again, all
    three tables at the same moment. A repeated refresh finds nothing newer and writes nothing.
    """
    tables = dated_tables(spark, out_dir)
    batch = reliable_checkpoint(batch)
    near = tables.touched(batch.select(F.col("rec_key").alias("pubkey")))
    stored = [tables.read(k, near).select(F.lit(k).alias("kind"), "pubkey", "mdate") for k in VENUES]
    changed = reliable_checkpoint(changed_papers(stored[0].unionByName(stored[1]), batch))
    touched = tables.touched(changed)
    if touched:
        new = {}
        for kind, venue in VENUES.items():
            rows = changed.where(F.col("table_name") == kind)
            new[kind] = tables.read(kind, touched).join(rows.select("pubkey"), "pubkey", "left_anti").unionByName(
                rows.select("pubkey", "title", F.col("venue").alias(venue), "year", "mdate"))
        keys = changed.select(F.col("table_name").alias("kind"), "pubkey")
        new["authorship"] = tables.read("authorship", touched).join(keys, ["kind", "pubkey"], "left_anti").unionByName(
            changed.select(F.col("table_name").alias("kind"), "pubkey", F.explode("authors").alias("author")))
        tables.replace(new, touched)
    return changed.drop("mdate")
