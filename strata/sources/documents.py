"""Reading a document collection with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.schemas import RATING_DOCS


def read_documents(spark: SparkSession, path: str, schema: T.StructType = RATING_DOCS,
                   fmt: str = "json") -> DataFrame:
    """Read nested documents (JSON lines by default, or Parquet) with an explicit schema.

    A field missing from a document reads as NULL, and the nested ``genre``
    struct keeps only the flags the schema names, so queries can prune
    down to single nested fields.
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)
