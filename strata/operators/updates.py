"""Schema changes and bulk updates, expressed as new DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def add_column(df: DataFrame, name: str, data_type: DataType | str) -> DataFrame:
    """Add a column that is NULL in every existing row (``ALTER TABLE ADD``)."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(data_type))


def update_where(df: DataFrame, condition: Column | None,
                 assignments: Mapping[str, Column]) -> DataFrame:
    """Set fields on rows matching ``condition``; other rows keep their values.

    A field that does not exist yet is created, NULL on rows that do not
    match (a document-store ``$set``). ``condition=None`` updates every row.
    """
    out = df
    for name, value in assignments.items():
        old = F.col(name) if name in out.columns else F.lit(None)
        new = value if condition is None else F.when(condition, value).otherwise(old)
        out = out.withColumn(name, new)
    return out
