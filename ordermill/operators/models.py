"""Staging, enrichment and the daily sales aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import cut_to_length
from ordermill.schema import LINE_AMOUNT_TYPE, ORDER_COLUMNS, ORDER_TYPES, REVENUE_TYPE, TEXT_LIMITS

# Largest magnitude a decimal(14,2) line amount holds, exclusive.
LINE_AMOUNT_BOUND = 10**12


def src_orders(raw: DataFrame, *more: str) -> DataFrame:
    """The eleven columns in their declared types, text cut to its declared
    length in characters, and ``more`` columns as they are. Repeats are kept."""
    cols = []
    for c in ORDER_COLUMNS:
        col = F.col(c).cast(ORDER_TYPES[c])
        if c in TEXT_LIMITS:
            col = cut_to_length(col, TEXT_LIMITS[c])
        cols.append(col.alias(c))
    return raw.select(*cols, *more)


def staging_expressions() -> list[str]:
    """``src_orders`` as SQL expressions, for a view of stored lines."""
    cut = lambda c: f"substring({c}, 1, {TEXT_LIMITS[c]})" if c in TEXT_LIMITS else c
    return [f"CAST({cut(c)} AS {ORDER_TYPES[c].simpleString()}) AS {c}" for c in ORDER_COLUMNS]


def is_completed(col: str = "status") -> Column:
    return F.col(col) == F.lit("completed")


def filter_completed(df: DataFrame) -> DataFrame:
    """Lines whose status is exactly 'completed'; every copy and version stays."""
    return df.where(is_completed())


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity x unit_price, exact, as decimal(14,2). A product that does not
    fit raises instead of becoming NULL, whatever the session's ANSI setting."""
    exact = F.col(quantity).cast("decimal(10,0)") * F.col(unit_price).cast("decimal(12,2)")
    return (
        F.when(exact.isNull(), F.lit(None).cast(LINE_AMOUNT_TYPE))
        .when(F.abs(exact) < LINE_AMOUNT_BOUND, exact.cast(LINE_AMOUNT_TYPE))
        .otherwise(F.raise_error(F.concat(F.lit("line_amount does not fit decimal(14,2): "), exact.cast("string"))).cast(LINE_AMOUNT_TYPE))
    )


def orders_enriched(src: DataFrame) -> DataFrame:
    """Completed lines with their line amount."""
    return filter_completed(src).withColumn("line_amount", line_amount())


def sales_day(col: str = "order_ts") -> Column:
    """Calendar day of a zone-less time."""
    return F.col(col).cast("date")


def daily_sales(lines: DataFrame) -> DataFrame:
    """Per calendar day of order_ts: distinct non-NULL orders, summed units and
    summed quantity x unit_price, currencies added unconverted. Days without
    lines get no row. The distinct count is planned as a two-level aggregate
    on (day, order_id), then day, both combined map-side."""
    revenue = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(12,2)")
    return lines.groupBy(sales_day().alias("sales_date")).agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum(revenue).cast(REVENUE_TYPE).alias("gross_revenue"),
    )


def approx_daily_orders(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar day of completed lines, a HyperLogLog++ estimate of distinct
    orders: one pass, fixed-size state per day, no shuffle of order ids."""
    return filter_completed(lines).groupBy(sales_day().alias("sales_date")).agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate")
    )
