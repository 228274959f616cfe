"""Cutting lineage safely."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from strata.session import ensure_checkpoint_dir, new_run_dir


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The rows are cached while the checkpoint is written, so the plan runs
    once rather than twice. Unlike a local checkpoint, the written copy
    survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder beside the checkpoints, and return what was written.

    Columns are compressed and read apart, so a table with long or repeated texts takes a fraction of the
    disk that a checkpoint takes. How its rows were dealt is forgotten.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
