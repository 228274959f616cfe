"""Load a newer dump batch into existing bibliography tables, adding only what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.append import rows_to_insert
from strata.operators.dedup import first_per_key
from strata.operators.lineage import reliable_checkpoint
from strata.sinks.tables import current_folder

ADDED_COLUMNS = ["table_name", "pubkey", "title", "venue", "year", "author"]


def rows_added_by_batch(article: DataFrame, inproceedings: DataFrame, authorship: DataFrame,
                        batch: DataFrame) -> DataFrame:
    """Rows a batch of parsed dump records adds to the three tables.

    Within the batch the first record per (kind, key) by ``start_line``
    wins. A paper is added only if its key is absent from its table;
    existing rows never change. Every batch record contributes its
    (key, author) pairs, and a pair is added only if absent. Output columns:
    table_name, pubkey, title, venue, year (NULL for authorship rows) and
    author (NULL for paper rows).
    """
    first = first_per_key(batch.select("kind", "rec_key", "start_line", "title", "venue", "year"),
                          ["kind", "rec_key"], "start_line")

    def papers(kind: str, target: DataFrame, venue: str) -> DataFrame:
        candidates = (first.where(F.col("kind") == kind)
                      .select(F.col("rec_key").alias("pubkey"), "title",
                              F.col("venue").alias(venue), "year"))
        return (rows_to_insert(target, candidates, ["pubkey"])
                .select(F.lit(kind).alias("table_name"), "pubkey", "title",
                        F.col(venue).alias("venue"), F.col("year").cast("int").alias("year"),
                        F.lit(None).cast("string").alias("author")))

    pairs = (batch.select(F.col("rec_key").alias("pubkey"), F.explode("authors").alias("author"))
             .where(F.col("author").isNotNull() & (F.col("author") != "")).distinct())
    new_pairs = (rows_to_insert(authorship, pairs, ["pubkey", "author"])
                 .select(F.lit("authorship").alias("table_name"), "pubkey",
                         F.lit(None).cast("string").alias("title"),
                         F.lit(None).cast("string").alias("venue"),
                         F.lit(None).cast("int").alias("year"), "author"))
    return (papers("article", article, "journal")
            .unionByName(papers("inproceedings", inproceedings, "booktitle"))
            .unionByName(new_pairs))


def append_batch(spark: SparkSession, out_dir: str, batch: DataFrame) -> DataFrame:
    """Append a batch's new rows to the tables last published under ``out_dir``.

    The added rows are computed against the stored tables and checkpointed
    before anything is appended, so the returned rows stay the rows this
    call added. Applying the same batch again adds nothing.
    """
    tables_dir = current_folder(spark, out_dir)
    article = spark.read.parquet(f"{tables_dir}/article")
    inproc = spark.read.parquet(f"{tables_dir}/inproceedings")
    authorship = spark.read.parquet(f"{tables_dir}/authorship")
    added = reliable_checkpoint(rows_added_by_batch(article, inproc, authorship, batch))
    (added.where(F.col("table_name") == "article")
     .select("pubkey", "title", F.col("venue").alias("journal"), "year")
     .write.mode("append").parquet(f"{tables_dir}/article"))
    (added.where(F.col("table_name") == "inproceedings")
     .select("pubkey", "title", F.col("venue").alias("booktitle"), "year")
     .write.mode("append").parquet(f"{tables_dir}/inproceedings"))
    (added.where(F.col("table_name") == "authorship")
     .select("pubkey", "author")
     .write.mode("append").parquet(f"{tables_dir}/authorship"))
    return added
