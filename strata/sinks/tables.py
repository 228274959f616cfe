"""Writing tables as Parquet folders."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table at ``path``; an existing table is an error."""
    df.write.mode("errorifexists").parquet(path)


def publish_tables(spark: SparkSession, out_dir: str, tables: Mapping[str, DataFrame]) -> None:
    """Replace the tables of ``out_dir`` by new ones, all at the same moment.

    The tables go to a folder of their own. Only when all are complete does a row in
    ``published`` name that folder as the current one, so readers never see half a load, and
    a load that fails changes nothing. Earlier versions stay until their owner deletes them.
    """
    version = time.time_ns()
    for name, table in tables.items():
        write_table(table, f"{out_dir}/versions/{version}/{name}")
    (spark.range(1).select(F.lit(version).cast("bigint").alias("version"))
     .write.mode("append").parquet(f"{out_dir}/published"))


def current_folder(spark: SparkSession, out_dir: str) -> str:
    """The folder of the tables last published under ``out_dir``."""
    version = spark.read.parquet(f"{out_dir}/published").agg(F.max("version")).first()[0]
    return f"{out_dir}/versions/{version}"


def current_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The table ``name`` as last published under ``out_dir``."""
    return spark.read.parquet(f"{current_folder(spark, out_dir)}/{name}")
