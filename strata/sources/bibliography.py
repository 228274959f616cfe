"""Shred bibliography records into the article, inproceedings and authorship tables.

Input rows are records as an XML reader gives them: one row per record, the
record's position in the dump (``rec_pos``), its key and kind, and every
repeatable element as an array of raw text. Text still holds character
references and inline markup; the shredders decode it.

File order is carried by ``rec_pos``, so the tables do not depend on how the
records were split or in which order tasks read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import clean_xml_text, last_element, whole_number
from strata.operators.dedup import first_per_key

PAPER_KINDS = ("article", "inproceedings")

# Columns the shredders read; anything else in the records is pruned at the scan.
RECORD_COLUMNS = ["rec_pos", "rec_key", "kind", "author", "title", "journal", "booktitle", "year"]


def _papers(records: DataFrame, kind: str, venue: str, keep_position: bool = False,
            fields: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """First record per key of one kind, with decoded last title, venue and year.

    Only the last element of each wanted list travels through the shuffle,
    and only the winning record of each key is decoded. ``fields`` limits
    the output to some of title, venue and year (a question that needs only
    years then never shuffles titles). ``keep_position`` keeps the winner's
    ``rec_pos``, for merging with records that arrive later; ``keep`` names
    further record columns to hand on as they are.
    """
    fields = list(fields) if fields is not None else ["title", venue, "year"]
    raw = (records.where(F.col("kind") == kind)
           .select(F.col("rec_key").alias("pubkey"), "rec_pos",
                   *[last_element(F.col(f)).alias(f) for f in fields], *keep))
    first = first_per_key(raw, ["pubkey"], "rec_pos")
    cleaned = {f: clean_xml_text(F.col(f)).alias(f) for f in fields}
    if "year" in cleaned:
        cleaned["year"] = whole_number(clean_xml_text(F.col("year"))).alias("year")
    return first.select("pubkey", *(["rec_pos"] if keep_position else []),
                        *[cleaned[f] for f in fields], *keep)


def shred_articles(records: DataFrame, keep_position: bool = False,
                   fields: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """article(pubkey, title, journal, year): the first record of each article key."""
    return _papers(records, "article", "journal", keep_position, fields, keep)


def shred_inproceedings(records: DataFrame, keep_position: bool = False,
                        fields: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """inproceedings(pubkey, title, booktitle, year): the first record of each key."""
    return _papers(records, "inproceedings", "booktitle", keep_position, fields, keep)


def shred_authorship(records: DataFrame) -> DataFrame:
    """authorship(pubkey, author): distinct decoded authors of articles and papers.

    Every record of a repeated key contributes its authors. Editors are not
    authors. Empty names are dropped; names compare exactly after decoding.

    Whole author lists are dealt by key before they are unfolded, so a key travels once for each
    record, and joins by ``pubkey`` need no further shuffle.
    """
    return (records.where(F.col("kind").isin(*PAPER_KINDS))
            .select(F.col("rec_key").alias("pubkey"), "author").repartition("pubkey")
            .select("pubkey", F.explode("author").alias("author"))
            .select("pubkey", clean_xml_text(F.col("author")).alias("author"))
            .where(F.col("author").isNotNull() & (F.col("author") != ""))
            .distinct())
