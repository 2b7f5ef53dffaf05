"""Character-length rules for the warehouse text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_to_length(col: Column | str, limit: int) -> Column:
    """Keep the first ``limit`` characters (not bytes); NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, limit)


def longer_than(col: Column | str, limit: int) -> Column:
    """True when the text has more than ``limit`` characters; NULL is never too long."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.char_length(c) > limit, F.lit(False))
