"""Validation of bibliography records before their tables are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_whole_number, last_element

# Record kinds that carry no authors of their own.
AUTHORLESS_KINDS = ("proceedings", "www")


def _missing(values: Column) -> Column:
    return values.isNull() | (F.size(values) == 0)


def record_defects(records: DataFrame) -> DataFrame:
    """Records with at least one defect: (rec_pos, rec_key, kind, defects).

    Defects: repeated_key (the key occurs in an earlier record of any kind),
    no_title, no_venue (journal of an article, booktitle of a conference
    paper), no_year, bad_year (the last year is not a whole number),
    many_values (several titles or years) and no_author (kinds other than
    proceedings and www). The earliest position per key is an aggregate
    joined back, so a key repeated many times needs no single task.
    """
    first = records.groupBy("rec_key").agg(F.min("rec_pos").alias("_first"))
    r = records.join(first, "rec_key")
    checks = {
        "repeated_key": F.col("rec_pos") > F.col("_first"),
        "no_title": _missing(F.col("title")),
        "no_venue": ((F.col("kind") == "article") & _missing(F.col("journal")))
        | ((F.col("kind") == "inproceedings") & _missing(F.col("booktitle"))),
        "no_year": _missing(F.col("year")),
        "bad_year": ~_missing(F.col("year")) & ~is_whole_number(last_element(F.col("year"))),
        "many_values": (F.size(F.coalesce(F.col("title"), F.array())) > 1)
        | (F.size(F.coalesce(F.col("year"), F.array())) > 1),
        "no_author": ~F.col("kind").isin(*AUTHORLESS_KINDS) & _missing(F.col("author")),
    }
    flagged = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]),
                       lambda d: d.isNotNull())
    return (r.select("rec_pos", "rec_key", "kind", flagged.alias("defects"))
            .where(F.size("defects") > 0))


def quality_report(defects: DataFrame) -> DataFrame:
    """(kind, defect, records): how many records of each kind have each defect."""
    return (defects.select("kind", F.explode("defects").alias("defect"))
            .groupBy("kind", "defect").agg(F.count(F.lit(1)).alias("records")))
