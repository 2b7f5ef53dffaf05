"""Zone-less time literals.

``F.lit`` turns a Python datetime into a zoned timestamp using the Python
process's time zone, and a later cast to timestamp_ntz renders it in the
session's time zone; when the two differ the value shifts. Casting the text
form instead involves no time zone at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal with exactly this wall-clock value."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
