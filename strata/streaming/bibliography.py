"""Stream bibliography records into the article, inproceedings and authorship tables.

Each micro-batch is shredded like a batch load. Papers keep their record
position so that a record arriving later with a smaller position replaces
the stored one; authorship pairs are a set. The tables are read through
:mod:`strata.streaming.log` views, so a replayed batch adds nothing, and the
query's checkpoint lets it stop and resume from its saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.bibliography import (
    PAPER_KINDS,
    RECORD_COLUMNS,
    shred_articles,
    shred_authorship,
    shred_inproceedings,
)
from strata.sources.schemas import PUB_RECORDS
from strata.streaming.log import append_to_log, create_log, first_wins, read_log

ARTICLE = T.StructType([T.StructField("pubkey", T.StringType()), T.StructField("rec_pos", T.LongType()),
                        T.StructField("title", T.StringType()), T.StructField("journal", T.StringType()),
                        T.StructField("year", T.IntegerType())])
INPROCEEDINGS = T.StructType([T.StructField("pubkey", T.StringType()),
                              T.StructField("rec_pos", T.LongType()),
                              T.StructField("title", T.StringType()),
                              T.StructField("booktitle", T.StringType()),
                              T.StructField("year", T.IntegerType())])
AUTHORSHIP = T.StructType([T.StructField("pubkey", T.StringType()),
                           T.StructField("author", T.StringType())])

LOGS = {"article": ARTICLE, "inproceedings": INPROCEEDINGS, "authorship": AUTHORSHIP}


def start_bibliography_stream(spark: SparkSession, source: str, tables_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming load of the Parquet records under ``source``.

    Returns the running query. With ``available_now`` the query processes
    what is there and stops; otherwise it keeps running.
    """
    for name, schema in LOGS.items():
        create_log(spark, f"{tables_dir}/{name}", schema)
    reader = spark.readStream.schema(PUB_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        papers = batch.select(*RECORD_COLUMNS).where(F.col("kind").isin(*PAPER_KINDS))
        append_to_log(shred_articles(papers, keep_position=True), f"{tables_dir}/article", batch_id)
        append_to_log(shred_inproceedings(papers, keep_position=True),
                      f"{tables_dir}/inproceedings", batch_id)
        append_to_log(shred_authorship(papers), f"{tables_dir}/authorship", batch_id)

    writer = records.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streamed_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The current article, inproceedings and authorship tables of a streaming load."""
    article = first_wins(read_log(spark, f"{tables_dir}/article", ARTICLE), ["pubkey"], "rec_pos")
    inproc = first_wins(read_log(spark, f"{tables_dir}/inproceedings", INPROCEEDINGS),
                        ["pubkey"], "rec_pos")
    authorship = read_log(spark, f"{tables_dir}/authorship", AUTHORSHIP).drop("batch_id").distinct()
    return {"article": article.select("pubkey", "title", "journal", "year"),
            "inproceedings": inproc.select("pubkey", "title", "booktitle", "year"),
            "authorship": authorship}
