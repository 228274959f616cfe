"""Adjacency lines (``src: dst dst ...``) to edge rows.

A line's source is the text before its first colon; its targets are the
white-space separated tokens after it. Repeated targets and self-links are
kept: each token is one edge. A line with no targets gives no edge. A line
without a colon, or with a source or target that is not an integer, gives no
edge at all and is reported instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import trim_space

_INTEGER = r"^[+-]?[0-9]+$"


def _parsed(lines: DataFrame, column: str) -> DataFrame:
    line = F.col(column)
    colon = F.instr(line, ":")
    src_text = trim_space(F.substring_index(line, ":", 1))
    rest = F.expr(f"substring(`{column}`, instr(`{column}`, ':') + 1)")
    tokens = F.filter(F.split(rest, r"\s+"), lambda t: t != "")
    src = F.when(src_text.rlike(_INTEGER), src_text.try_cast("bigint"))
    dsts = F.transform(tokens, lambda t: F.when(t.rlike(_INTEGER), t.try_cast("bigint")))

    def problem() -> Column:
        return (F.when(line.isNull(), F.lit("null line"))
                .when(colon == 0, F.lit("no colon"))
                .when(src.isNull(), F.lit("source is not an integer"))
                .when(F.exists(dsts, lambda d: d.isNull()), F.lit("target is not an integer")))

    return lines.select(line.alias("line"), src.alias("src"), dsts.alias("dsts"),
                        problem().alias("problem"))


def adjacency_edges(lines: DataFrame, column: str = "line") -> DataFrame:
    """(src, dst): one row per target token of every well-formed line."""
    p = _parsed(lines, column)
    return (p.where(F.col("problem").isNull())
            .select("src", F.explode("dsts").alias("dst")))


def rejected_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """(line, problem): lines that give no edges because they do not parse."""
    p = _parsed(lines, column)
    return p.where(F.col("problem").isNotNull()).select("line", "problem")
