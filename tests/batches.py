"""Small hand-made order batches used by the tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal

from ordermill.schema import ORDER_COLUMNS, ORDER_SCHEMA

HEADER = ",".join(ORDER_COLUMNS)

# A dirty landing file: copies, superseded versions, invalid amounts,
# a wrong-case status, an unparseable time and a missing version time.
DIRTY = """\
1,1,2024-03-01 09:00:00,10,100,2,10.00,USD,US,completed,2024-03-01 10:00:00
1,1,2024-03-01 09:00:00,10,100,2,10.00,USD,US,completed,2024-03-01 10:00:00
1,2,2024-03-01 09:00:00,10,101,1,5.50,USD,US,completed,2024-03-01 10:00:00
2,1,2024-03-03 12:00:00,11,100,3,10.00,EUR,DE,pending,2024-03-03 12:00:00
2,1,2024-03-03 12:00:00,11,100,3,10.00,EUR,DE,completed,2024-03-04 08:00:00
3,1,2024-03-05 23:59:59,12,102,4,2.25,GBP,GB,completed,2024-03-06 00:00:00
3,1,2024-03-05 23:59:59,12,102,0,2.25,GBP,GB,completed,2024-03-06 01:00:00
4,1,2024-03-05 08:00:00,13,103,1,99.99,INR,IN,cancelled,2024-03-05 09:00:00
5,1,2024-03-05 08:00:00,13,103,1,1.00,INR,IN,Completed,2024-03-05 09:00:00
6,1,not-a-date,14,104,1,1.00,USD,US,completed,2024-03-05 09:00:00
7,1,2024-03-05 08:00:00,14,104,1,-1.00,USD,US,completed,2024-03-05 09:00:00
8,1,2024-03-05 08:00:00,14,104,1,1.00,USD,US,completed,
9,1,2024-03-05 08:00:00,14,104,1,NaN,USD,US,completed,2024-03-05 09:00:00
"""

# A later file: late lines, a replayed line and a pending line.
LATE = """\
20,1,2024-03-02 10:00:00,10,100,1,7.00,CAD,CA,completed,2024-03-07 00:00:00
21,1,2024-03-03 00:00:00,11,100,2,4.00,EUR,DE,completed,2024-03-07 00:00:00
22,1,2024-03-06 10:00:00,15,100,5,1.10,AUD,AU,completed,2024-03-07 00:00:00
3,1,2024-03-05 23:59:59,12,102,4,2.25,GBP,GB,completed,2024-03-06 00:00:00
23,1,2024-03-06 11:00:00,13,100,1,3.00,EUR,FR,pending,2024-03-04 00:00:00
"""


def feed_rows(batch_id: int, text: str, header: str = HEADER):
    """order_feed rows of one landing file: fields bound by header name,
    empty fields NULL."""
    names = header.split(",")
    rows = []
    for i, line in enumerate(text.strip("\n").split("\n")):
        fields = line.split(",")
        bound = dict(zip(names, fields))
        values = [bound.get(c) or None for c in ORDER_COLUMNS]
        rows.append((batch_id, i + 2, *values))
    return rows


FEED_DDL = "batch_id bigint, line_no int, " + ", ".join(f"{c} string" for c in ORDER_COLUMNS)
BATCHES_DDL = "batch_id bigint, file_name string, landed_at timestamp_ntz, header string"


def feed_frame(spark, files):
    """(order_feed, feed_batches) for ``files``: (batch_id, text, landed_at[, header])."""
    rows, manifest = [], []
    for f in files:
        batch_id, text, landed = f[:3]
        header = f[3] if len(f) > 3 else HEADER
        rows.extend(feed_rows(batch_id, text, header))
        manifest.append((batch_id, f"landing/{batch_id}.csv", landed, header))
    return spark.createDataFrame(rows, FEED_DDL), spark.createDataFrame(manifest, BATCHES_DDL)


def typed_lines(spark, text: str):
    """Stored order lines from CSV-like text of valid rows."""
    out = []
    for line in text.strip("\n").split("\n"):
        f = line.split(",")
        out.append(
            (
                int(f[0]), int(f[1]), dt.datetime.fromisoformat(f[2]), int(f[3]), int(f[4]), int(f[5]),
                decimal.Decimal(f[6]), f[7], f[8], f[9], dt.datetime.fromisoformat(f[10]),
            )
        )
    return spark.createDataFrame(out, ORDER_SCHEMA)
