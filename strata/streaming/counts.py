"""Running counts kept current by Structured Streaming: link counts and label counts.

The totals live in the streaming state store (exactly once per input row,
restored from the checkpoint after a restart). Each micro-batch appends the
updated totals, tagged with the batch id, to a log; the counts table is the
latest total per key. Lines that do not parse go to a quarantine file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.documents import doc_label_ratings
from strata.sources.adjacency import adjacency_edges, rejected_lines
from strata.sources.schemas import LINK_LINES, RATING_DOCS
from strata.streaming.log import append_to_log, create_log, latest, read_log

LINK_COUNTS = T.StructType([T.StructField("id", T.LongType()),
                            T.StructField("in_links", T.LongType()),
                            T.StructField("out_links", T.LongType())])
LABEL_COUNTS = T.StructType([T.StructField("summary", T.StringType()),
                             T.StructField("count", T.LongType())])


def _reader(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _start(df: DataFrame, log_path: str, checkpoint: str, available_now: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_to_log(batch, log_path, batch_id)

    writer = (df.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_link_count_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start counting in- and out-links of adjacency lines under ``source``.

    Returns the counting query and the quarantine query.
    """
    create_log(spark, f"{out_dir}/link_counts", LINK_COUNTS)
    lines = _reader(spark, LINK_LINES, max_files_per_trigger).parquet(source)
    edges = adjacency_edges(lines)
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
    totals = (ends.groupBy(F.col("e.id").alias("id"))
              .agg(F.sum("e.i").cast("bigint").alias("in_links"),
                   F.sum("e.o").cast("bigint").alias("out_links")))
    counting = _start(totals, f"{out_dir}/link_counts", f"{checkpoint}/counts", available_now)
    quarantine = (rejected_lines(lines).writeStream.format("parquet")
                  .option("path", f"{out_dir}/rejected_lines")
                  .option("checkpointLocation", f"{checkpoint}/rejected"))
    quarantine = quarantine.trigger(availableNow=True) if available_now else quarantine
    return counting, quarantine.start()


def link_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest(read_log(spark, f"{out_dir}/link_counts", LINK_COUNTS), ["id"])


def start_label_count_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start counting rating documents per summary label as they arrive under ``source``."""
    create_log(spark, f"{out_dir}/label_counts", LABEL_COUNTS)
    docs = _reader(spark, RATING_DOCS, max_files_per_trigger).parquet(source)
    totals = (doc_label_ratings(docs).groupBy("summary")
              .agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    return _start(totals, f"{out_dir}/label_counts", checkpoint, available_now)


def label_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = latest(read_log(spark, f"{out_dir}/label_counts", LABEL_COUNTS), ["summary"])
    return counts.orderBy(F.col("count").asc(), F.col("summary").asc_nulls_first())
