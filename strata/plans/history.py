"""The known versions of each paper, with the time for which each was valid.

Every record of a paper is an observation of it on the record's modification date. All observations
are stored, also those that repeat the one before: a later dump may bring one that
belongs between them. The history is made of the observations that changed something. Both tables are
kept in buckets of paper keys, so another dump rewrites only the buckets of its papers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import clean_xml_text, last_element, whole_number
from strata.operators.dedup import first_per_key
from strata.operators.lineage import reliable_checkpoint
from strata.sinks.buckets import BucketedTables, buckets_for
from strata.sources.bibliography import PAPER_KINDS

PAPER = "title string, venue string, year int, authors array<string>"
TABLES = {
    "observations": f"table_name string, pubkey string, mdate string, {PAPER}",
    "history": f"table_name string, pubkey string, valid_from string, valid_to string, {PAPER}",
}


def _author_list(names):
    return F.coalesce(F.array_sort(F.array_distinct(F.filter(names, lambda a: a.isNotNull() & (a != "")))),
                      F.array().cast("array<string>"))


def stored_observations(records: DataFrame) -> DataFrame:
    """One observation per kind, key and date of bibliography records; the first record of several counts."""
    raw = records.where(F.col("kind").isin(*PAPER_KINDS)).select(
        F.col("kind").alias("table_name"), F.col("rec_key").alias("pubkey"), "mdate", "rec_pos",
        last_element(F.col("title")).alias("title"),
        last_element(F.when(F.col("kind") == "article", F.col("journal")).otherwise(F.col("booktitle"))).alias("venue"),
        last_element(F.col("year")).alias("year"), "author")
    return first_per_key(raw, ["table_name", "pubkey", "mdate"], "rec_pos").select(
        "table_name", "pubkey", "mdate", clean_xml_text(F.col("title")).alias("title"),
        clean_xml_text(F.col("venue")).alias("venue"), whole_number(clean_xml_text(F.col("year"))).alias("year"),
        _author_list(F.transform("author", clean_xml_text)).alias("authors"))


def dump_observations(papers: DataFrame) -> DataFrame:
    """The same for parsed dump records with ``idx`` and ``mdate``."""
    return (papers.groupBy(F.col("kind").alias("table_name"), F.col("rec_key").alias("pubkey"), "mdate")
            .agg(F.min_by(F.struct("title", "venue", "year", _author_list(F.col("authors")).alias("authors")),
                          F.struct("start_line", "idx")).alias("p"))
            .select("table_name", "pubkey", "mdate", "p.*"))


def versions(observations: DataFrame) -> DataFrame:
    """The history that the observations tell.

    Both windows share one shuffle, and hold the observations of one paper at a time.
    """
    order = Window.partitionBy("table_name", "pubkey").orderBy(F.asc_nulls_first("mdate"))
    state = F.struct("title", "venue", "year", "authors")
    changed = F.row_number().over(order).eqNullSafe(1) | ~state.eqNullSafe(F.lag(state).over(order))
    return (observations.withColumn("_changed", changed).where("_changed")
            .select("table_name", "pubkey", F.col("mdate").alias("valid_from"),
                    F.lead("mdate").over(order).alias("valid_to"), "title", "venue", "year", "authors"))


def history_tables(spark: SparkSession, out_dir: str) -> BucketedTables:
    """The stored tables under ``out_dir``."""
    return BucketedTables(spark, out_dir, TABLES, key="pubkey")


def start_history(spark: SparkSession, observations: DataFrame, out_dir: str, buckets: int | None = None) -> None:
    """Store the history of these observations."""
    observations = reliable_checkpoint(observations)
    history_tables(spark, out_dir).create(
        {"observations": observations, "history": versions(observations)}, buckets or buckets_for(observations.count()))


def extend_history(spark: SparkSession, observations: DataFrame, out_dir: str) -> list[int]:
    """Add observations to a stored history; return the buckets that were written again.

    A stored observation of the same kind, key and date stays as it is. Later ones go where their date
    belongs, also before or between stored ones. Repeating a call changes nothing.
    """
    tables = history_tables(spark, out_dir)
    observations = reliable_checkpoint(observations)
    stored = tables.read("observations", tables.touched(observations))
    same = [observations[c].eqNullSafe(stored[c]) for c in ("table_name", "pubkey", "mdate")]
    new = reliable_checkpoint(observations.join(stored, same, "left_anti"))
    touched = tables.touched(new)
    if touched:
        together = reliable_checkpoint(tables.read("observations", touched).unionByName(new))
        tables.replace({"observations": together, "history": versions(together)}, touched)
    return touched
