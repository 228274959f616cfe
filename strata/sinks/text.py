"""Text reports: one ``(a,b,c)`` line per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tuple_line(columns: Sequence[str]) -> Column:
    """``(v1,v2,...)`` with each value as text; a NULL prints as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("value")


def write_tuple_lines(df: DataFrame, path: str, columns: Sequence[str] | None = None,
                      single_file: bool = True) -> None:
    """Write ``df`` as tuple lines, keeping its row order.

    ``single_file`` merges partitions in order into one file, which suits a
    short report such as a top-k. For a large result, leave it off: the part
    files then hold the rows in order of their numbers.
    """
    out = df.select(tuple_line(columns or df.columns))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)
