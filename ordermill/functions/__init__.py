"""Column expressions shared by the operators: parsing, text limits, version ids."""

from ordermill.functions.parsing import (
    is_number_text,
    parse_number,
    parse_timestamp,
    parse_whole_number,
)
from ordermill.functions.text import cut_to_length, longer_than
from ordermill.functions.versions import timestamp_text, version_id

__all__ = [
    "cut_to_length",
    "is_number_text",
    "longer_than",
    "parse_number",
    "parse_timestamp",
    "parse_whole_number",
    "timestamp_text",
    "version_id",
]
