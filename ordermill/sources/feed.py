"""The landing feed: landed order files as text rows plus their manifest.

``order_feed`` holds one row per data line of a landed CSV file, already
bound to the file's header by column name, every field as text.
``feed_batches`` is the manifest: one row per file with its header line and
arrival time. Parsing here never raises: text that does not fit becomes NULL,
and the checks in ``ordermill.operators.contract`` decide what to reject.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.parsing import (
    is_number_text,
    parse_number,
    parse_timestamp,
    parse_whole_number,
)
from ordermill.schema import ID_COLUMNS, ORDER_COLUMNS, TIME_COLUMNS


def parse_feed(feed: DataFrame) -> DataFrame:
    """Type the eleven text fields: ids as whole numbers, amounts as doubles
    (NaN allowed), times as zone-less timestamps; text fields unchanged.
    Keeps batch_id and line_no in front."""
    cols = [F.col("batch_id"), F.col("line_no")]
    for c in ORDER_COLUMNS:
        if c in ID_COLUMNS:
            cols.append(parse_whole_number(c).alias(c))
        elif c in ("quantity", "unit_price"):
            cols.append(parse_number(c).alias(c))
        elif c in TIME_COLUMNS:
            cols.append(parse_timestamp(c).alias(c))
        else:
            cols.append(F.col(c))
    return feed.select(*cols)


def header_names(batches: DataFrame) -> DataFrame:
    """(batch_id, column_name) for each comma-separated name of each header."""
    return batches.select("batch_id", F.explode(F.split("header", ",", -1)).alias("column_name"))


def missing_columns(batches: DataFrame, required: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """(batch_id, missing_column) for each required name absent from a file's
    header. Names compare exactly; extra and reordered columns are fine."""
    wanted = F.array(*[F.lit(c) for c in required])
    return batches.select(
        "batch_id",
        F.explode(F.array_except(wanted, F.split("header", ",", -1))).alias("missing_column"),
    )


def bad_number(cols=("quantity", "unit_price")):
    """True for a feed row with a non-empty amount text that is not a number."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | (F.col(c).isNotNull() & (F.col(c) != "") & ~F.coalesce(is_number_text(c), F.lit(False)))
    return bad


def bad_number_files(feed: DataFrame) -> DataFrame:
    """batch_id of files holding a non-empty quantity or unit_price text that
    is not a number. One row per such file."""
    return feed.where(bad_number()).select("batch_id").distinct()


# Largest per-file table that is broadcast; one row per landed file is tiny.
MAX_BROADCAST_FILES = 200_000


def join_per_file(rows: DataFrame, per_file: DataFrame, how: str = "inner", files: int | None = None, on="batch_id") -> DataFrame:
    """Join rows to a table with at most one row per landed file.

    A landed file may hold a large share of all rows, so a shuffle join on
    batch_id would send it whole to one task. The per-file side is therefore
    broadcast when the manifest has at most ``MAX_BROADCAST_FILES`` files
    (``files``, or one count of ``per_file``); beyond that the join shuffles
    and adaptive execution splits skewed files."""
    n = files if files is not None else per_file.count()
    side = F.broadcast(per_file) if n <= MAX_BROADCAST_FILES else per_file
    return rows.join(side, on, how)
