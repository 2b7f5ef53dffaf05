"""Reports and rebuilds over the stored order lines and the daily fact.

Functions take the session and a folder of Parquet tables. The ones that
replace a stored table write into a fresh run warehouse seeded from that
folder and return the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import dedupe, incremental, reports
from ordermill.operators.models import approx_daily_orders, daily_sales, filter_completed, orders_enriched, src_orders
from ordermill.plans.tables import read_table, run_date, seeded_warehouse
from ordermill.schema import FACT_SCHEMA


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_orders")


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.align_to_schema(read_table(spark, tables_dir, "fct_daily_sales"), FACT_SCHEMA)


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.dedupe_exact(_raw(spark, tables_dir))


def latest_line_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.dedupe_keep_latest(_raw(spark, tables_dir))


def staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src_orders(_raw(spark, tables_dir))


def completed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_completed(_raw(spark, tables_dir))


def enriched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the orders_enriched table of a run warehouse and returns it."""
    wh = seeded_warehouse(spark, tables_dir)
    return wh.replace("orders_enriched", orders_enriched(src_orders(_raw(spark, tables_dir))))


def daily_sales_of_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales counting each line once, in its latest version."""
    latest = src_orders(dedupe.dedupe_keep_latest(_raw(spark, tables_dir)))
    return daily_sales(filter_completed(latest))


def fact_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.high_water_mark(_fact(spark, tables_dir))


def lines_in_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = orders_enriched(src_orders(_raw(spark, tables_dir)))
    return incremental.lookback_filter(enriched, _fact(spark, tables_dir))


def fact_with_rebuilt_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact with every day of a full recomputation replaced."""
    delta = incremental.full_refresh(src_orders(_raw(spark, tables_dir)))
    return incremental.delete_insert(_fact(spark, tables_dir), delta)


def next_incremental_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates the fact of a run warehouse incrementally and returns it."""
    wh = seeded_warehouse(spark, tables_dir)
    enriched = orders_enriched(src_orders(_raw(spark, tables_dir)))
    stored = _fact(spark, tables_dir)
    cutoff = incremental.cutoff_date(stored)
    return wh.replace(
        "fct_daily_sales",
        incremental.incremental_daily_sales(enriched, stored),
        rewrite_only=F.col("sales_date") >= F.lit(cutoff.replace(day=1).isoformat()).cast("date"),
    )


def fully_refreshed_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the fact of a run warehouse with a rebuild from every line."""
    wh = seeded_warehouse(spark, tables_dir)
    return wh.replace("fct_daily_sales", incremental.full_refresh(src_orders(_raw(spark, tables_dir))))


def backfilled_fact(spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Recomputes a date range of the fact of a run warehouse from every stored
    line, rewriting only the month folders the range touches. The default
    range is the two weeks up to the stored high-water mark."""
    stored = _fact(spark, tables_dir)
    if end is None:
        end = incremental.high_water_mark_value(stored)
    if start is None:
        start = end - dt.timedelta(days=13)
    wh = seeded_warehouse(spark, tables_dir)
    # The run warehouse takes over the stored fact, laid out by month.
    wh.replace("fct_daily_sales", stored)
    new = incremental.backfill_days(src_orders(_raw(spark, tables_dir)), wh.read("fct_daily_sales"), start, end)
    first, last = start.replace(day=1), end.replace(day=1)
    after_last = (last + dt.timedelta(days=32)).replace(day=1)
    touched = (F.col("sales_date") >= F.lit(first)) & (F.col("sales_date") < F.lit(after_last))
    # A month left with no row would keep its old folder; rewrite all then.
    months_in_range = incremental.months_between(first, last)
    filled = {r["m"] for r in new.where(touched).select(F.trunc("sales_date", "month").alias("m")).distinct().collect()}
    return wh.replace("fct_daily_sales", new, rewrite_only=touched if set(months_in_range) <= filled else None)


def latest_fact_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_days(_fact(spark, tables_dir))


def revenue_mismatches(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or run_date(spark, tables_dir)
    enriched = orders_enriched(src_orders(_raw(spark, tables_dir)))
    return reports.reconcile_revenue(_fact(spark, tables_dir), enriched, as_of)


def future_dated_lines(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or run_date(spark, tables_dir)
    return reports.future_dated_orders(_raw(spark, tables_dir), as_of)


def approx_orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_orders(_raw(spark, tables_dir))




def sales_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per currency over every stored completed line."""
    return reports.daily_sales_by_currency(src_orders(_raw(spark, tables_dir)))
