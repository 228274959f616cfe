"""Least-squares slope, global or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares_slope(points: DataFrame, x: str, y: str, by: Sequence[str] = (),
                        name: str = "slope") -> DataFrame:
    """Slope of the unweighted least-squares line of ``y`` on ``x``.

    One row per group of ``by`` (one row in all when ``by`` is empty). The
    slope is NULL when a group has a single distinct ``x``, where the line is
    undefined. Computed with ``regr_slope``, a mergeable aggregate, so groups
    of any size need no single task.
    """
    agg = F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias(name)
    if by:
        return points.groupBy(*by).agg(agg)
    return points.agg(agg)
