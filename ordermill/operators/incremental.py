"""Incremental maintenance of the daily sales fact.

The fact keeps one row per day. A run recomputes every day on or after the
stored high-water mark minus a look-back, and keeps older stored days as they
are. The cutoff is a single date from a small table, so it is fetched once
and applied as a literal: the filter on order_ts then reaches the Parquet
scan and skips row groups and files outside the look-back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.times import ntz
from ordermill.operators.models import daily_sales, filter_completed
from ordermill.schema import FACT_SCHEMA

# High-water mark of an empty fact.
FLOOR_DATE = dt.date(1900, 1, 1)


def high_water_mark(fact: DataFrame, col: str = "sales_date") -> DataFrame:
    """One row: the greatest non-NULL date, or 1900-01-01 when there is none."""
    return fact.agg(F.coalesce(F.max(col), F.lit(FLOOR_DATE)).alias("high_water_mark"))


def high_water_mark_value(fact: DataFrame, col: str = "sales_date") -> dt.date:
    return high_water_mark(fact, col).first()["high_water_mark"]


def cutoff_date(fact: DataFrame, late_arriving_days: int = 2) -> dt.date:
    """First day an incremental run recomputes; the first of all days if the fact has none."""
    latest = fact.agg(F.max("sales_date").alias("d")).first()["d"]
    return latest - dt.timedelta(days=late_arriving_days) if latest else dt.date.min


def on_or_after_day(day: dt.date, col: str = "order_ts"):
    """Calendar day of a zone-less time is >= ``day``, written as a plain
    comparison so that Parquet can use it."""
    return F.col(col) >= ntz(day)


def before_day(day: dt.date, col: str = "order_ts"):
    return F.col(col) < ntz(day)


def lookback_filter(lines: DataFrame, fact: DataFrame, late_arriving_days: int = 2) -> DataFrame:
    """Lines whose day is on or after the cutoff, future days included."""
    return lines.where(on_or_after_day(cutoff_date(fact, late_arriving_days)))


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Make ``df`` match ``schema``: missing columns become typed NULLs, extra
    columns are dropped, types are cast."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def delete_insert(target: DataFrame, delta: DataFrame, keys: Sequence[str] = ("sales_date",)) -> DataFrame:
    """Every delta row, plus target rows whose key the delta lacks. A target row
    with a NULL key is always kept; stored and delta values never merge. The
    target is aligned to the delta's columns first."""
    kept = align_to_schema(target, delta.schema).join(delta.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(delta)


def incremental_daily_sales(enriched: DataFrame, fact: DataFrame, late_arriving_days: int = 2) -> DataFrame:
    """The next fact: days from the cutoff on recomputed from every completed
    line, older stored days unchanged. An empty fact gives the full refresh."""
    delta = daily_sales(lookback_filter(filter_completed(enriched), fact, late_arriving_days))
    return delete_insert(align_to_schema(fact, FACT_SCHEMA), delta)


def full_refresh(enriched: DataFrame) -> DataFrame:
    """The fact rebuilt from every completed line."""
    return daily_sales(filter_completed(enriched))


def backfill_days(enriched: DataFrame, fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Stored rows outside [start, end] (or with a NULL day) unchanged, plus the
    recomputed days of the range. Stored rows inside the range are dropped
    even when the day no longer has completed lines."""
    in_range = on_or_after_day(start) & before_day(end + dt.timedelta(days=1))
    recomputed = daily_sales(filter_completed(enriched).where(in_range))
    day = F.col("sales_date")
    kept = align_to_schema(fact, FACT_SCHEMA).where(day.isNull() | (day < F.lit(start)) | (day > F.lit(end)))
    return kept.unionByName(recomputed)


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to ``last``, inclusive."""
    out, m = [], first.replace(day=1)
    while m <= last:
        out.append(m)
        m = (m + dt.timedelta(days=32)).replace(day=1)
    return out


def too_late_lines(lines: DataFrame, fact: DataFrame, late_arriving_days: int = 2) -> DataFrame:
    """Completed lines dated before the cutoff: only a full refresh counts them."""
    cutoff = cutoff_date(fact, late_arriving_days)
    return filter_completed(lines).where(before_day(cutoff)).withColumn("sales_date", F.col("order_ts").cast("date"))
