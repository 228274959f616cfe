"""Writing tables to a relational database in batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
               mode: str = "append", properties: Mapping[str, str] | None = None,
               max_connections: int | None = None) -> None:
    """Insert ``df`` into ``table`` at ``url``, ``batch_size`` rows per round trip.

    Each partition opens one connection and commits its own rows, so
    ``max_connections`` (a coalesce before the write) bounds the load on the
    database. The driver never sees the rows.
    """
    out = df.coalesce(max_connections) if max_connections else df
    writer = (out.write.mode(mode).format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def export_bibliography(tables: Mapping[str, DataFrame], url: str, batch_size: int = 10_000,
                        properties: Mapping[str, str] | None = None,
                        max_connections: int | None = None) -> None:
    """Write the article, inproceedings and authorship tables to the database at ``url``."""
    for name in ("article", "inproceedings", "authorship"):
        write_jdbc(tables[name], url, name, batch_size, "append", properties, max_connections)
