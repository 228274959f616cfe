"""Append only what is new: an idempotent load step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def rows_to_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose ``keys`` are absent from ``target``.

    One anti-join replaces a lookup per row. Appending the result and
    running the same batch again yields nothing, so a repeated load changes
    nothing. ``batch`` should already hold one row per key.

    The stored table is first narrowed to the keys the batch carries (a
    semi-join whose small side adaptive execution can broadcast, or turn
    into a runtime filter on the scan), so a small batch against a huge
    table never shuffles the whole table's keys.
    """
    keys = list(keys)
    batch_keys = batch.select(*keys).distinct()
    present = target.select(*keys).join(batch_keys, keys, "left_semi").distinct()
    return batch.join(present, keys, "left_anti")
