"""Recover bibliography records from the raw lines of an XML dump.

The dump arrives as ``(line_no, raw)`` rows: raw ISO-8859-1 bytes of each
line, with no XML declaration or root element. A record opens with
``<kind key="..." ...>`` (attributes in any order, also over several lines) and closes with
``</kind>``; a record may open on the line where the previous one closes,
and a first field may share its opening line.

The parse runs in three distributed steps:

1. each line is decoded and cut at the record-opening tags it holds;
2. the text before a line's first opening tag belongs to the latest record
   opened on an earlier line (:func:`carry_last_marker`);
3. the pieces are grouped by record, put back in line order, and the
   fields are read with regular expressions.

No step needs the whole dump in one task: a group is one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import clean_xml_text, decode_references, whole_number
from strata.operators.ordering import carry_last_marker

# Elements that hold a record even if the key is missing.
RECORD_KINDS = ("article", "inproceedings", "proceedings", "book", "incollection", "phdthesis",
                "mastersthesis", "www")
KEY = r"""\bkey\s*=\s*(?:"[^"]*"|'[^']*')"""
# A tag that opens a record: any with a key attribute, and any of a record element. The
# latter may run on to the next line.
RECORD_OPEN = (rf"<[A-Za-z]+\s[^<>]*?{KEY}[^<>]*>"
               rf"|<(?:{'|'.join(RECORD_KINDS)})(?![\w-])[^<>]*(?:>|$)")
# A closing tag may hold white space, also a line break, after its name.
CLOSING_SPACE = r"(</[A-Za-z]+)\s+>"

PAPER_KINDS = ("article", "inproceedings")


def _element_texts(body: Column, element: str) -> Column:
    """The texts of all such elements in order; '' for one written as ``<element/>``."""
    return F.regexp_extract_all(
        body, F.lit(rf"(?s)<{element}(?:\s[^<>]*)?(?:/>|(?<!/)>(.*?)</{element}>)"), 1)


def _attribute(tag: Column, name: str) -> Column:
    """The decoded value of a tag's attribute, in double or single quotes; NULL without it."""
    double = F.regexp_extract(tag, rf"""\b{name}\s*=\s*"([^"]*)\"""", 1)
    single = F.regexp_extract(tag, rf"""\b{name}\s*=\s*'([^']*)'""", 1)
    present = tag.rlike(rf"""\b{name}\s*=\s*(?:"[^"]*"|'[^']*')""")
    return decode_references(F.when(present, F.when(double != "", double).otherwise(single)))


def dump_segments(lines: DataFrame, width: int | None = None) -> DataFrame:
    """(line_no, pos, record, text): pieces of each line with the record they belong to.

    ``record`` is a struct (start_line, idx); it is NULL for text that comes
    before the first record of the dump.
    """
    t = lines.select("line_no", F.decode(F.col("raw"), "ISO-8859-1").alias("text"))
    t = (t.withColumn("opens", F.regexp_extract_all("text", F.lit(RECORD_OPEN), 0))
         .withColumn("pieces", F.split("text", RECORD_OPEN, -1)))
    marker = F.when(F.size("opens") > 0,
                    F.struct(F.col("line_no").alias("start_line"), F.size("opens").alias("idx")))
    t = carry_last_marker(t, "line_no", marker, "carried", width)
    pieces = F.transform(
        "pieces",
        lambda p, i: F.struct(
            F.when(i == 0, F.col("carried"))
            .otherwise(F.struct(F.col("line_no").alias("start_line"), i.alias("idx")))
            .alias("record"),
            F.when(i == 0, p).otherwise(F.concat(F.get(F.col("opens"), i - 1), p)).alias("text")))
    return (t.select("line_no", F.posexplode(pieces).alias("pos", "seg"))
            .select("line_no", "pos", F.col("seg.record").alias("record"),
                    F.col("seg.text").alias("text")))


def records_from_segments(segments: DataFrame) -> DataFrame:
    """Every record of any kind: (start_line, idx, kind, rec_key, mdate, closed, body, rest).

    ``idx`` numbers the records opened on the same line; ``closed`` tells
    whether the record's closing tag was found; ``body`` is the text between
    the opening tag and the closing tag, ``rest`` the text from there to the next record.
    ``rec_key`` is NULL if the tag has no key or a blank one.
    """
    segments = segments.where(F.col("record").isNotNull())
    grouped = (segments.groupBy("record")
               .agg(F.array_sort(F.collect_list(F.struct("line_no", "pos", "text"))).alias("segs")))
    rec = grouped.select(F.col("record.start_line").alias("start_line"),
                         F.col("record.idx").alias("idx"),
                         F.regexp_replace(F.array_join(F.transform("segs", lambda s: s["text"]), "\n"),
                                          CLOSING_SPACE, "$1>").alias("text"))
    open_tag = F.regexp_extract("text", r"^(<[^<>]*>)", 1)
    key = _attribute(open_tag, "key")
    rec = (rec.withColumn("kind", F.regexp_extract("text", r"^<([A-Za-z]+)", 1))
           .withColumn("rec_key", F.when(F.trim(key) != "", key))
           .withColumn("mdate", _attribute(open_tag, "mdate"))
           .withColumn("_open_len", F.length(open_tag))
           .withColumn("_close", F.expr("locate(concat('</', kind, '>'), text)")))
    body = F.expr("substring(text, _open_len + 1, _close - _open_len - 1)")
    return (rec.withColumn("closed", F.col("_close") > 0)
            .withColumn("body", F.when(F.col("closed"), body))
            .withColumn("rest", F.when(F.col("closed"), F.expr("substring(text, _close + length(kind) + 3)")))
            .select("start_line", "idx", "kind", "rec_key", "mdate", "closed", "body", "rest"))


def dump_records(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Every record of any kind in the raw lines (see :func:`records_from_segments`)."""
    return records_from_segments(dump_segments(lines, width))


def papers_from_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Articles and conference papers with decoded fields, from :func:`dump_records` rows.

    ``keep`` names further record columns to hand on, such as ``idx`` and ``mdate``.
    """
    rec = records.where(F.col("kind").isin(*PAPER_KINDS) & F.col("closed") & F.col("rec_key").isNotNull())
    body = F.col("body")
    venue = F.when(F.col("kind") == "article", F.try_element_at(_element_texts(body, "journal"), F.lit(-1))) \
        .otherwise(F.try_element_at(_element_texts(body, "booktitle"), F.lit(-1)))
    return rec.select(
        "rec_key", "kind", F.col("start_line").cast("bigint").alias("start_line"),
        F.transform(_element_texts(body, "author"), lambda a: clean_xml_text(a)).alias("authors"),
        clean_xml_text(F.try_element_at(_element_texts(body, "title"), F.lit(-1))).alias("title"),
        clean_xml_text(venue).alias("venue"),
        whole_number(clean_xml_text(F.try_element_at(_element_texts(body, "year"), F.lit(-1))))
        .alias("year"), *keep)


def parse_dump_records(lines: DataFrame, width: int | None = None) -> DataFrame:
    """(rec_key, kind, start_line, authors, title, venue, year) of each article and paper.

    One row per record, repeats of a key included. Authors keep document
    order; title, venue (journal or booktitle) and year take the last such
    element. Texts are decoded and trimmed; a year that is not a whole number
    is NULL. Records of other kinds are skipped, and their authors never
    attach to other records. Records without a closing tag or a key are left
    out and reported by :func:`dump_problems`.
    """
    return papers_from_records(dump_records(lines, width))


def problems_from(records: DataFrame, segments: DataFrame) -> DataFrame:
    """(start_line, kind, rec_key, problem) from parsed records and their segments."""
    bad = records.select(
        "start_line", "kind", "rec_key",
        F.when(~F.col("closed"), F.lit("no closing tag"))
        .when(F.col("rec_key").isNull(), F.lit("no key")).alias("problem"))
    between = (records.where(F.col("rest").rlike(r"\S"))
               .select("start_line", "kind", "rec_key", F.lit("text after the record").alias("problem")))
    orphans = (segments.where(F.col("record").isNull() & (F.trim("text") != ""))
               .select(F.col("line_no").alias("start_line"), F.lit(None).cast("string").alias("kind"),
                       F.lit(None).cast("string").alias("rec_key"),
                       F.lit("text before the first record").alias("problem")))
    return bad.where(F.col("problem").isNotNull()).unionByName(between).unionByName(orphans)


def dump_problems(lines: DataFrame, width: int | None = None) -> DataFrame:
    """(start_line, kind, rec_key, problem) for records that cannot be parsed.

    Problems: a record whose closing tag is missing, a record without a key,
    and non-blank text before, between or after the records of the dump.
    """
    segments = dump_segments(lines, width)
    return problems_from(records_from_segments(segments), segments)
