"""File-ordered rules computed in one pass instead of one pass per file.

Landed files are applied in arrival order, and several rules depend on what
earlier files did. Each such rule is a running maximum over files, so it is
computed with per-file aggregates (one row per file) or a window over each
customer's files, never by re-reading the data once per file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.text import cut_to_length
from ordermill.functions.versions import version_id
from ordermill.operators.dedupe import keep_greatest
from ordermill.operators.models import daily_sales, is_completed, sales_day
from ordermill.schema import HISTORY_COLUMNS, LINE_KEY, ORDER_COLUMNS, TEXT_LIMITS, TIE_BREAK_COLUMNS


def keep_latest_across_files(
    rows: DataFrame, file_rank: Sequence[str] = ("landed_at", "batch_id"), carry: Sequence[str] = ()
) -> DataFrame:
    """One row per line key over rows of many files: greatest updated_at, then
    the tie-break columns (NULL lowest), then the later file. Combined
    map-side, so the result does not depend on how rows are grouped. Output:
    the eleven columns, the ``file_rank`` columns and ``carry``."""
    order = ["updated_at", *TIE_BREAK_COLUMNS, *file_rank]
    best = keep_greatest(rows, list(LINE_KEY), order, carry=list(carry))
    return best.select(*ORDER_COLUMNS, *file_rank, *[c for c in carry if c not in file_rank])


def counting_cutoffs(
    files: Sequence[tuple[int, dt.date | None]], latest_counted: dt.date | None = None, lag_days: int = 2
) -> dict[int, dt.date | None]:
    """Per file, the earliest order day still counted: the latest counted day of
    earlier files minus ``lag_days``, or None (everything counts) when nothing
    was counted before. ``files`` lists (batch_id, latest completed day) in
    arrival order; a file's latest counted day is its latest completed day,
    since no later day can be behind the cutoff."""
    out: dict[int, dt.date | None] = {}
    latest = latest_counted
    lag = dt.timedelta(days=lag_days)
    for batch_id, file_latest in files:
        out[batch_id] = None if latest is None else latest - lag
        if file_latest is not None and (latest is None or file_latest > latest):
            latest = file_latest
    return out


def counted_lines(rows: DataFrame, cutoffs: dict[int, dt.date | None]) -> DataFrame:
    """Completed rows of the files in ``cutoffs`` whose day is not behind their file's cutoff."""
    pairs = [x for b, c in cutoffs.items() for x in (F.lit(b).cast("bigint"), F.lit(c).cast("date"))]
    cutoff = F.create_map(*pairs)[F.col("batch_id")]
    return rows.where(F.col("batch_id").isin(list(cutoffs)) & is_completed() & (cutoff.isNull() | (sales_day() >= cutoff)))


def latest_completed_day_by_file(rows: DataFrame) -> dict[int, dt.date | None]:
    """Latest completed order day of each file (one row per file to the driver)."""
    agg = rows.groupBy("batch_id").agg(F.max(F.when(is_completed(), sales_day())).alias("d"))
    return {r["batch_id"]: r["d"] for r in agg.collect()}


def daily_sales_with_lag(rows: DataFrame, file_order: Sequence[int], lag_days: int = 2) -> DataFrame:
    """Daily sales of rows arriving file by file, dropping rows more than
    ``lag_days`` behind the latest day counted from earlier files."""
    latest = latest_completed_day_by_file(rows)
    cutoffs = counting_cutoffs([(b, latest.get(b)) for b in file_order], None, lag_days)
    return daily_sales(counted_lines(rows, cutoffs))


def history_file_by_file(history: DataFrame, rows: DataFrame, file_rank: Column) -> DataFrame:
    """The type-2 history after merging each file's latest customer attributes
    in file order, as repeated scd2_merge calls would.

    For a customer, file j opens a version when its attribute time is newer
    than every earlier time (the stored open versions' latest valid_from and
    the earlier files' times); each opened version closes when the next one
    opens, and the stored open versions close at the first one. A window over
    each customer's files (one row per file that mentions the customer) finds
    both."""
    history = history.select(*HISTORY_COLUMNS)
    per_file = attributes_by_file(rows.withColumn("_rank", file_rank))
    opened_from = history.where(F.col("valid_to").isNull()).groupBy("customer_id").agg(F.max("valid_from").alias("_m0"))
    w = Window.partitionBy("customer_id").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    judged = per_file.join(opened_from, "customer_id", "left").withColumn(
        "_before", F.greatest(F.max("updated_at").over(w), F.col("_m0"))
    )
    opened = judged.where(F.col("_before").isNull() | (F.col("updated_at") > F.col("_before")))
    w_next = Window.partitionBy("customer_id").orderBy("_rank")
    versions = opened.select(
        "customer_id",
        "country",
        "status",
        "updated_at",
        version_id("customer_id", "updated_at").alias("version_id"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w_next).alias("valid_to"),
    )
    first_open = opened.groupBy("customer_id").agg(F.min("updated_at").alias("_close_at"))
    closed = history.where(F.col("valid_to").isNotNull())
    stored_open = history.where(F.col("valid_to").isNull()).join(first_open, "customer_id", "left").select(
        *[F.coalesce(F.col("_close_at"), F.col("valid_to")).alias("valid_to") if c == "valid_to" else F.col(c) for c in HISTORY_COLUMNS]
    )
    return closed.unionByName(stored_open).unionByName(versions)


def attributes_by_file(rows: DataFrame) -> DataFrame:
    """Latest attributes per (file, customer) as customer_attributes defines
    them, over ``rows`` carrying the file's rank in ``_rank``."""
    staged = rows.select(
        "_rank",
        "customer_id",
        cut_to_length("country", TEXT_LIMITS["country"]).alias("country"),
        cut_to_length("status", TEXT_LIMITS["status"]).alias("status"),
        "updated_at",
    )
    best = keep_greatest(staged.where(F.col("customer_id").isNotNull()), ["_rank", "customer_id"], ["updated_at", "country", "status"])
    return best.select("customer_id", "_rank", "country", "status", "updated_at")
