"""Reports over the fact and the order lines: top days, reconciliation,
future-dated lines and drift between two facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.incremental import on_or_after_day
from ordermill.schema import REVENUE_TYPE


def latest_days(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows first in descending sales_date, NULL dates first. Planned
    as a map-side top-k (TakeOrderedAndProject)."""
    return fact.orderBy(F.col("sales_date").desc_nulls_first()).limit(n)


def future_dated_orders(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Lines whose calendar day of order_ts is after ``as_of``, any status."""
    return lines.where(on_or_after_day(as_of + dt.timedelta(days=1)))


def reconcile_revenue(fact: DataFrame, enriched: DataFrame, as_of: dt.date, days: int = 7, eps: float = 0.01) -> DataFrame:
    """Days from ``as_of - days`` on where stored and recomputed revenue differ
    by more than ``eps``, or only one side has the day."""
    start = as_of - dt.timedelta(days=days)
    stored = (
        fact.where(F.col("sales_date") >= F.lit(start))
        .groupBy("sales_date")
        .agg(F.sum("gross_revenue").cast(REVENUE_TYPE).alias("fact_revenue"), F.lit(True).alias("_in_fact"))
    )
    lines = (
        enriched.where(on_or_after_day(start))
        .groupBy(F.col("order_ts").cast("date").alias("sales_date"))
        .agg(F.sum("line_amount").cast(REVENUE_TYPE).alias("line_revenue"), F.lit(True).alias("_in_lines"))
    )
    both = stored.join(lines, "sales_date", "full")
    difference = (F.col("fact_revenue") - F.col("line_revenue")).cast(REVENUE_TYPE)
    one_side = F.col("_in_fact").isNull() | F.col("_in_lines").isNull()
    differs = F.coalesce(F.abs(difference) > F.lit(eps), F.lit(False))
    return both.where(one_side | differs).select(
        "sales_date",
        "fact_revenue",
        "line_revenue",
        F.when(one_side, F.lit(None)).otherwise(difference).cast(REVENUE_TYPE).alias("difference"),
    )


def fact_drift(a: DataFrame, b: DataFrame) -> DataFrame:
    """Days whose (orders, units_sold, gross_revenue) differ between two facts,
    or that only one fact has; a_ and b_ columns give each side."""
    measures = ("orders", "units_sold", "gross_revenue")
    left = a.select("sales_date", *[F.col(m).alias(f"a_{m}") for m in measures], F.lit(True).alias("_a"))
    right = b.select("sales_date", *[F.col(m).alias(f"b_{m}") for m in measures], F.lit(True).alias("_b"))
    both = left.join(right, "sales_date", "full")
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"a_{m}").eqNullSafe(F.col(f"b_{m}"))
    one_side = F.col("_a").isNull() | F.col("_b").isNull()
    return both.where(one_side | ~same).select(
        "sales_date", *[f"a_{m}" for m in measures], *[f"b_{m}" for m in measures]
    )


def daily_sales_by_currency(lines: DataFrame) -> DataFrame:
    """Daily sales of completed lines split by currency, so revenue is never
    added across currencies. A NULL currency is its own group."""
    completed = lines.where(F.col("status") == "completed")
    revenue = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(12,2)")
    return completed.groupBy(F.col("order_ts").cast("date").alias("sales_date"), "currency").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum(revenue).cast(REVENUE_TYPE).alias("gross_revenue"),
    )


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Per landed file and number of days between a completed line's order day
    and the file's landing day, the count of such lines. ``lines`` carries
    batch_id and landed_at; negative days are lines dated after landing."""
    completed = lines.where(F.col("status") == "completed")
    days = F.datediff(F.col("landed_at").cast("date"), F.col("order_ts").cast("date"))
    return completed.groupBy("batch_id", days.alias("days_late")).agg(F.count("*").cast("bigint").alias("lines"))
