"""Change logs written by streaming jobs, and the tables read from them.

Without a transactional table format, a micro-batch cannot update rows in
place. Each batch instead appends its rows, tagged with the batch id, to a
Parquet log, and the table is a view that resolves the log per key. Both
resolutions are idempotent, so a batch that is replayed after a failure (same
id, same rows) changes nothing:

- first-wins: the row with the smallest position per key (an upsert where
  an earlier position replaces a later one);
- latest: the row of the highest batch id per key (for running totals kept
  in Structured Streaming state).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.operators.dedup import first_per_key


def create_log(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty log at ``path`` unless one exists there already."""
    spark.createDataFrame([], log_schema(schema)).write.mode("ignore").parquet(path)


def log_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType())])


def append_to_log(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(log_schema(schema)).parquet(path)


def first_wins(log: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the smallest ``order`` (ties resolved deterministically)."""
    return first_per_key(log.drop("batch_id"), keys, order)


def latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the values written by the highest batch id."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("_v")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
