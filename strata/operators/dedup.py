"""Keep one row per key: the first one in a stated order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per distinct ``keys``: the row with the smallest ``order`` value.

    Written as ``min(struct(order, ...))`` per key, which Spark aggregates
    partially on each map task before the shuffle, so a key repeated a billion
    times costs one row per task, not one group in one task. Ties on
    ``order`` are broken by the remaining columns, so the result is
    deterministic. Unlike ``dropDuplicates``, the winner does not depend on
    the order in which rows arrive.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    best = F.min(F.struct(*[F.col(order)] + [F.col(c) for c in rest])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order] + rest]))
