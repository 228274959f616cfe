"""Labels derived from values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rating_label(rating: Column, low: float = 2.0, high: float = 4.0) -> Column:
    """'bad' below ``low``, 'ok' from ``low`` to below ``high``, 'great' from ``high``.

    A NULL rating gets no label (NULL). Each branch states its own condition,
    so a NULL rating never falls through to a default.
    """
    return (F.when(rating < low, F.lit("bad"))
            .when((rating >= low) & (rating < high), F.lit("ok"))
            .when(rating >= high, F.lit("great")))
