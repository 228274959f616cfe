"""Streaming jobs: ``job(spark, data_dir)`` that stream a stored table to the end.

Each job reads its table as a file stream, runs until everything available
has been processed (``availableNow``), and returns the resulting table.
Results and progress go to the folder ``run``, by default a fresh one under
the checkpoint root. A later call with the same folder continues after the rows
already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_run_dir
from strata.sources.tables import table_path
from strata.streaming.bibliography import start_bibliography_stream, streamed_tables
from strata.streaming.counts import (
    label_counts_table,
    link_counts_table,
    start_label_count_stream,
    start_link_count_stream,
)


def stream_source(data_dir: str, name: str) -> str:
    """The stored table as a file-stream source path.

    The file source lists a folder; written as a one-character glob, the
    path also accepts a table stored as a single Parquet file.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_bibliography_load(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    run = run or new_run_dir(spark, "stream-bibliography")
    q = start_bibliography_stream(spark, stream_source(data_dir, "pub_records"), f"{run}/tables",
                                  f"{run}/checkpoint")
    q.awaitTermination()
    return streamed_tables(spark, f"{run}/tables")["article"]


def stream_link_counts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    run = run or new_run_dir(spark, "stream-links")
    for q in start_link_count_stream(spark, stream_source(data_dir, "link_lines"), f"{run}/out",
                                     f"{run}/checkpoint"):
        q.awaitTermination()
    return link_counts_table(spark, f"{run}/out")


def stream_doc_label_counts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    run = run or new_run_dir(spark, "stream-labels")
    q = start_label_count_stream(spark, stream_source(data_dir, "rating_docs"), f"{run}/out",
                                 f"{run}/checkpoint")
    q.awaitTermination()
    return label_counts_table(spark, f"{run}/out")
