"""Lenient parsing of landed text into typed values.

Spark's own casts accept more forms than the landing format allows (a bare
date, seven fractional digits, a trailing ``d``, ``inf``), so each parser
first checks the text against the accepted shape and only then casts it.
Text that does not fit becomes NULL; nothing raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A zone-less time: date, a space or T, time of day, up to six fractional digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# A decimal number with optional sign, fraction and exponent, or NaN.
NUMBER_PATTERN = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn])$"

# A whole number with optional sign.
WHOLE_PATTERN = r"^[+-]?\d+$"


def _trimmed(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def parse_timestamp(col: Column | str) -> Column:
    """Text -> timestamp_ntz. Impossible dates and other shapes give NULL."""
    t = _trimmed(col)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def is_number_text(col: Column | str) -> Column:
    """True when the trimmed text is a number (NaN included); NULL stays NULL."""
    return _trimmed(col).rlike(NUMBER_PATTERN)


def parse_number(col: Column | str) -> Column:
    """Text -> double, NaN allowed; any other text gives NULL."""
    t = _trimmed(col)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_whole_number(col: Column | str) -> Column:
    """Text -> bigint for whole numbers; anything else, or overflow, gives NULL."""
    t = _trimmed(col)
    number = t.try_cast("bigint")
    # Most texts are just how the number is written; only others need the costlier match.
    return F.when((number.cast("string") == t) | t.rlike(WHOLE_PATTERN), number)
