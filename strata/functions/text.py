"""Column expressions that clean XML text: references, inline markup, padding.

All of them are built from Spark's own expressions (regular expressions and
higher-order array functions), so they run inside the JVM for a whole column
without a Python round trip.
"""

from __future__ import annotations

import html.entities
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character reference: decimal (&#233;), hexadecimal (&#xE9;) or named (&eacute;).
REFERENCE_PATTERN = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"

# An inline markup tag such as <i>, </sub> or <br/>; the text between tags is kept.
MARKUP_TAG_PATTERN = r"</?[A-Za-z][A-Za-z0-9]*(\s[^<>]*)?/?>"

# The five entities XML predefines.
XML_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}


def latin1_entities() -> dict[str, str]:
    """Named entities of the ISO Latin-1 range (U+00A0 to U+00FF) plus XML's five.

    Bibliography dumps declare the Latin-1 set in their DTD; the names and
    code points are the standard HTML ones, taken from ``html.entities``.
    """
    table = {name: chr(cp) for name, cp in html.entities.name2codepoint.items()
             if 0xA0 <= cp <= 0xFF}
    table.update(XML_ENTITIES)
    return table


def _entity_map(entities: Mapping[str, str]) -> Column:
    pairs = []
    for name, char in sorted(entities.items()):
        pairs += [F.lit(f"&{name};"), F.lit(char)]
    return F.create_map(*pairs)


def _numeric_reference(token: Column) -> Column:
    """The character of a numeric reference token, NULL for other tokens."""
    hex_digits = F.when(
        token.startswith("&#x") | token.startswith("&#X"),
        F.regexp_extract(token, r"^&#[xX]0*([0-9a-fA-F]+);$", 1),
    ).otherwise(F.hex(F.regexp_extract(token, r"^&#([0-9]+);$", 1).try_cast("bigint")))
    code_point = F.conv(hex_digits, 16, 10).try_cast("bigint")
    valid = token.startswith("&#") & (F.length(hex_digits) <= 6) & (code_point <= 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32"))


def decode_references(text: Column, entities: Mapping[str, str] | None = None) -> Column:
    """Replace character references by their characters in one pass.

    The text is split around the reference tokens and reassembled with each
    token decoded, so ``&amp;ouml;`` becomes ``&ouml;`` and not ``ö``.
    Unknown names are left as written.
    """
    emap = _entity_map(latin1_entities() if entities is None else entities)
    tokens = F.regexp_extract_all(text, F.lit(REFERENCE_PATTERN), 0)
    decoded = F.transform(tokens, lambda t: F.coalesce(F.try_element_at(emap, t),
                                                       _numeric_reference(t), t))
    pieces = F.split(text, REFERENCE_PATTERN, -1)
    joined = F.array_join(
        F.transform(pieces, lambda p, i: F.concat(p, F.coalesce(F.get(decoded, i), F.lit("")))),
        "")
    return F.when(text.contains("&"), joined).otherwise(text)


def strip_markup(text: Column) -> Column:
    """Delete inline markup tags, keeping the text they enclose."""
    return F.when(text.contains("<"), F.regexp_replace(text, MARKUP_TAG_PATTERN, "")).otherwise(text)


def trim_space(text: Column) -> Column:
    """Trim surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def clean_xml_text(text: Column) -> Column:
    """Decoded, markup-free, trimmed text of an XML element.

    Markup is removed before references are decoded, so an escaped ``&lt;i&gt;``
    stays as the literal text ``<i>``.
    """
    return trim_space(decode_references(strip_markup(text)))


def last_element(values: Column) -> Column:
    """Last element of an array; NULL for a NULL or empty array."""
    return F.try_element_at(values, F.lit(-1))


def is_whole_number(text: Column) -> Column:
    """True for a whole number of any length, with white space around it or not."""
    return F.coalesce(trim_space(text).rlike(r"^[+-]?[0-9]+$"), F.lit(False))


def whole_number(text: Column) -> Column:
    """Integer value of a text that is a whole number, else NULL ('199x' gives NULL)."""
    return F.when(is_whole_number(text), trim_space(text).try_cast("int"))


def decade(year: Column) -> Column:
    """First year of the decade: ``year - year % 10``."""
    return (year - year % 10).cast("int")
