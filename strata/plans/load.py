"""The bibliography load: records in, three deduplicated tables out."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sinks.tables import current_table, publish_tables
from strata.sources.bibliography import (
    PAPER_KINDS,
    RECORD_COLUMNS,
    shred_articles,
    shred_authorship,
    shred_inproceedings,
)

TABLE_NAMES = ("article", "inproceedings", "authorship")


def load_bibliography(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Shred ``records`` once into the three tables under ``out_dir`` and count them.

    The records are scanned once: the pruned paper records are persisted
    (memory, spilling to disk; lost blocks are recomputed from the scan) and
    all three tables are shredded from that copy. A rerun into the same folder
    replaces the tables (see :func:`publish_tables`) and never appends a second
    copy. Returns (table_name, cnt) of the written tables.
    """
    papers = (records.select(*RECORD_COLUMNS)
              .where(F.col("kind").isin(*PAPER_KINDS))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        publish_tables(spark, out_dir, {
            "article": shred_articles(papers),
            "inproceedings": shred_inproceedings(papers),
            "authorship": shred_authorship(papers),
        })
    finally:
        papers.unpersist()
    counts = None
    for name in TABLE_NAMES:
        c = (current_table(spark, out_dir, name)
             .agg(F.count(F.lit(1)).alias("cnt"))
             .select(F.lit(name).alias("table_name"), "cnt"))
        counts = c if counts is None else counts.unionByName(c)
    return counts
