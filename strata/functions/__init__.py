"""Column expressions shared by the jobs."""

from strata.functions.labels import rating_label
from strata.functions.text import (
    clean_xml_text,
    decade,
    decode_references,
    last_element,
    latin1_entities,
    strip_markup,
    trim_space,
    whole_number,
)

__all__ = [
    "clean_xml_text", "decade", "decode_references", "last_element", "latin1_entities",
    "rating_label", "strip_markup", "trim_space", "whole_number",
]
