"""Quality checks over the stored tables of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import quality
from ordermill.operators.models import is_completed, line_amount, src_orders
from ordermill.plans.tables import read_table, run_date, table_path
from ordermill.schema import FACT_SCHEMA
from ordermill.sources.warehouse import read_parquet_or_none


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fct_daily_sales")


def not_null_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine not-null tests. Staging and intermediate columns come from one
    fused scan of the order lines."""
    raw = read_table(spark, tables_dir, "raw_orders")
    staged = src_orders(raw)
    lines = staged.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ("order_id", "order_line_id", "order_ts", "quantity")],
        F.count_if(is_completed() & line_amount().isNull()).alias("line_amount"),
    )
    parts = [
        quality.check_rows(lines, "not_null", "src_orders", ("order_id", "order_line_id", "order_ts", "quantity")),
        quality.check_rows(lines, "not_null", "orders_enriched", ("line_amount",)),
        quality.check_not_null(_fact(spark, tables_dir), "fct_daily_sales", ("sales_date", "orders", "gross_revenue")),
        quality.check_not_null(read_table(spark, tables_dir, "customer_snapshot"), "dim_customer", ("customer_id",)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_fact(spark, tables_dir))


def fact_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    exists = read_parquet_or_none(spark, table_path(tables_dir, "fct_daily_sales"), FACT_SCHEMA) is not None
    return quality.check_exists(spark, exists)


def fact_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_non_empty(_fact(spark, tables_dir))


def distinct_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_distinct_count(_fact(spark, tables_dir))


def fact_freshness(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or run_date(spark, tables_dir)
    return quality.check_freshness(_fact(spark, tables_dir), as_of)


def fact_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_non_negative(_fact(spark, tables_dir))


def fact_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_null_counts(_fact(spark, tables_dir))


def fact_quality_report(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or run_date(spark, tables_dir)
    fact = read_parquet_or_none(spark, table_path(tables_dir, "fct_daily_sales"), FACT_SCHEMA)
    return quality.quality_report(fact, as_of, spark)


def accepted_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(read_table(spark, tables_dir, "raw_orders"))
