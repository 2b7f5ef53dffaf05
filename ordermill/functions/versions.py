"""Version identifiers for history rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_text(col: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.`` and the fraction without trailing zeros
    when the fraction is not zero. Independent of the session time zone, since
    the value is zone-less."""
    c = F.col(col) if isinstance(col, str) else col
    # Casting a zone-less timestamp to text already drops a zero fraction and
    # trailing zeros, and applies no time zone.
    return c.cast("timestamp_ntz").cast("string")


def version_id(key: Column | str, updated_at: Column | str) -> Column:
    """Lower-case hex MD5 of ``key|updated_at`` with the time written as text."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat_ws("|", k.cast("string"), timestamp_text(updated_at)))
