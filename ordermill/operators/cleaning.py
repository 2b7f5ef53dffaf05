"""Row rules and the per-file cleaning of landed order lines.

Cleaning keeps rows with a known status and positive amounts, drops exact
copies and rows whose times do not parse, and keeps each line's latest
version. Filters come before deduplication, so an invalid newer row never
displaces a valid older one. Every step is keyed by ``batch_id`` too: files
are cleaned on their own, in one distributed pass over all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.dedupe import keep_greatest
from ordermill.schema import ALLOWED_STATUSES, LINE_KEY, ORDER_COLUMNS, TIE_BREAK_COLUMNS, TIME_COLUMNS


def allowed_status(col: str = "status", values: Sequence[str] = ALLOWED_STATUSES) -> Column:
    """Exact, case- and space-sensitive membership; NULL is not allowed."""
    return F.coalesce(F.col(col).isin(list(values)), F.lit(False))


def positive(cols: Sequence[str] = ("quantity", "unit_price")) -> Column:
    """Every column > 0; NULL and NaN fail (Spark orders NaN above all numbers)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce((F.col(c) > 0) & ~F.isnan(c), F.lit(False))
    return cond


def times_present(cols: Sequence[str] = TIME_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def filter_allowed_status(df: DataFrame, col: str = "status", values: Sequence[str] = ALLOWED_STATUSES) -> DataFrame:
    return df.where(allowed_status(col, values))


def filter_positive(df: DataFrame, cols: Sequence[str] = ("quantity", "unit_price")) -> DataFrame:
    return df.where(positive(cols))


def drop_null_timestamps(df: DataFrame, cols: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    return df.dropna(subset=list(cols))


def clean_orders(parsed: DataFrame, group: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Clean parsed feed rows file by file.

    Input: ``group`` columns, ``line_no`` and the eleven parsed fields.
    Output: the same columns, one row per (group, line key): the row with the
    greatest updated_at, ties to the greatest remaining fields in column
    order (NULL lowest), and among exact copies the lowest line_no.
    One shuffle, combined map-side.
    """
    # A filter right on the parsed columns would parse their texts once more for every use of
    # them. Unpacked from an array, a row is parsed before it is judged, and only once.
    rows = parsed.where(allowed_status()).select(F.inline(F.array(F.struct(*group, "line_no", *ORDER_COLUMNS))))
    kept = rows.where(positive() & times_present())
    order = ["updated_at", *TIE_BREAK_COLUMNS, (-F.col("line_no"))]
    # The key that tells most rows apart comes first, which makes sorting by the keys cheap.
    best = keep_greatest(kept, [*LINE_KEY, *group], order, carry=["line_no"])
    return best.select(*group, "line_no", *ORDER_COLUMNS)


def first_copies(parsed: DataFrame, group: Sequence[str] = ("batch_id",)) -> DataFrame:
    """(group, line_no) of the lowest line_no among rows equal in all eleven
    fields, over rows with a known status and positive amounts. Grouping is
    combined map-side, so one huge group of copies stays cheap."""
    kept = parsed.where(allowed_status() & positive())
    return kept.groupBy(*group, *ORDER_COLUMNS).agg(F.min("line_no").alias("line_no")).select(*group, "line_no")


def removal_reasons(parsed: DataFrame, group: Sequence[str] = ("batch_id",), clean: DataFrame | None = None) -> DataFrame:
    """(group, line_no, reason) for every parsed row that cleaning removes,
    naming the first step that removes it: 'status', 'amount', 'duplicate',
    'missing_time' or 'superseded'. Rows that survive give no output.

    Every join is on (group, line_no), which identifies a feed row, so no
    key skew reaches a join. ``clean`` may pass the already cleaned rows."""
    keys = [*group, "line_no"]
    survivors = (clean if clean is not None else clean_orders(parsed, group)).select(*keys)
    firsts = first_copies(parsed, group).withColumn("_first", F.lit(True))
    removed = parsed.join(survivors, keys, "left_anti")
    reason = (
        F.when(~allowed_status(), F.lit("status"))
        .when(~positive(), F.lit("amount"))
        .when(F.col("_first").isNull(), F.lit("duplicate"))
        .when(~times_present(), F.lit("missing_time"))
        .otherwise(F.lit("superseded"))
    )
    return removed.join(firsts, keys, "left").select(*keys, reason.alias("reason"))
