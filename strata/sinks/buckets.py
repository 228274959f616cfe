"""Stored tables in buckets of keys, so that a change rewrites only the buckets it touches.

A folder holds several tables that share a key column. Rows are dealt to buckets by a hash
of the key, and every write puts its buckets into new files. One row per written bucket then names
its latest version, and all these rows appear at once. Readers therefore see a change to all
tables at the same moment or not at all, a failed change leaves no trace, and a bucket can also
lose its last row, which an overwrite of partitions in place would not notice. Files
of earlier versions stay until their owner deletes them.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Written buckets: the version that replaced them, and the number of buckets of the folder.
PUBLISHED = "version bigint, bucket int, buckets int"


def buckets_for(rows: int, rows_per_bucket: int = 500_000) -> int:
    """The number of buckets to create for a table of this size."""
    return max(1, math.ceil(rows / rows_per_bucket))


class BucketedTables:
    """The tables of one folder: for each name, the columns as DDL. ``key`` is one of them in each."""

    def __init__(self, spark: SparkSession, folder: str, tables: Mapping[str, str], key: str):
        self.spark, self.folder, self.tables, self.key = spark, folder, dict(tables), key

    def create(self, contents: Mapping[str, DataFrame], buckets: int) -> None:
        """Write all tables anew, in this number of buckets."""
        self._publish(contents, range(buckets), buckets)

    def versions(self) -> tuple[dict[int, int], int]:
        """The current version of each bucket, and the number of buckets: at most one row each."""
        rows = (self.spark.read.schema(PUBLISHED).parquet(f"{self.folder}/published")
                .groupBy("bucket").agg(F.max(F.struct("version", "buckets")).alias("last"))
                .select("bucket", "last.*").collect())
        count = max(rows, key=lambda r: r.version).buckets
        return {r.bucket: r.version for r in rows if r.bucket < count}, count

    def bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets of the keys of ``rows``."""
        return [r.b for r in rows.select(self.bucket(self.versions()[1]).alias("b")).distinct().collect()]

    def read(self, name: str, only: Iterable[int] | None = None) -> DataFrame:
        """A table as last written, or only these buckets of it. Other files are never opened."""
        current = self.versions()[0]
        places = [f"{current[b]}/{b}" for b in (current if only is None else only)]
        return (self.spark.read.schema(f"{self.tables[name]}, version bigint, bucket int")
                .parquet(f"{self.folder}/{name}")
                .where(F.concat_ws("/", F.col("version").cast("string"), F.col("bucket").cast("string")).isin(places))
                .drop("version", "bucket"))

    def replace(self, contents: Mapping[str, DataFrame], only: Iterable[int]) -> None:
        """Replace these buckets of all tables; ``contents`` holds all their rows, and no others."""
        self._publish(contents, only, self.versions()[1])

    def _publish(self, contents: Mapping[str, DataFrame], written: Iterable[int], buckets: int) -> None:
        version = time.time_ns()
        for name, rows in contents.items():
            (rows.select(*self.spark.createDataFrame([], self.tables[name]).columns, self.bucket(buckets).alias("bucket"))
             .repartition("bucket").write.partitionBy("bucket").parquet(f"{self.folder}/{name}/version={version}"))
        rows = self.spark.createDataFrame([(version, b, buckets) for b in written], PUBLISHED)
        rows.coalesce(1).write.mode("append").parquet(f"{self.folder}/published")
