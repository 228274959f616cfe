"""Text files whose line order carries meaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.ordering import number_in_file_order, with_file_order


def numbered_lines(spark: SparkSession, path: str, start: int = 1, name: str = "id",
                   column: str = "line", line_sep: str | None = None) -> DataFrame:
    """(id, line): each line of the text file(s) at ``path`` with its number in file order.

    Numbers start at ``start`` and run across every split of every file
    (files in path order), so a titles file read in many tasks still gives
    each title its line number as the page id. Lines end at any line break, or
    only at ``line_sep``.
    """
    raw = with_file_order(spark.read.text(path, lineSep=line_sep)).withColumnRenamed("value", column)
    return number_in_file_order(raw, name, start).select(name, column)
