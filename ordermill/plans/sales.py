"""Sales reports over a folder of Parquet tables: by customer history, currency, product and week of first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import sales
from ordermill.operators.dedupe import dedupe_keep_latest
from ordermill.operators.incremental import align_to_schema
from ordermill.operators.models import filter_completed, orders_enriched, src_orders
from ordermill.plans.tables import read_table, run_date
from ordermill.schema import FACT_SCHEMA


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every completed line, copies and versions included."""
    return orders_enriched(src_orders(read_table(spark, tables_dir, "raw_orders")))


def _sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line once, if it is completed in its latest version."""
    return filter_completed(src_orders(dedupe_keep_latest(read_table(spark, tables_dir, "raw_orders"))))


def sales_by_buyer_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales by the country that the stored history held for the buyer at order time."""
    return sales.sales_by_customer_history(_enriched(spark, tables_dir), read_table(spark, tables_dir, "customer_snapshot"))


def revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's revenue per currency and in US dollars, reconciled with the stored fact."""
    fact = align_to_schema(read_table(spark, tables_dir, "fct_daily_sales"), FACT_SCHEMA)
    return sales.currency_revenue_reconcile(_enriched(spark, tables_dir), fact, read_table(spark, tables_dir, "exchange_rates"))


def product_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each product sold per month and country, in US dollars."""
    return sales.monthly_product_sales(_sold(spark, tables_dir), read_table(spark, tables_dir, "exchange_rates"))


def returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each week's new customers buy again in later weeks."""
    return sales.customer_retention(_sold(spark, tables_dir))


def scored_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest order, orders and revenue, scored, on the day the latest file landed."""
    return sales.customer_value(_sold(spark, tables_dir), read_table(spark, tables_dir, "exchange_rates"), run_date(spark, tables_dir))


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than by chance."""
    return sales.products_bought_together(_sold(spark, tables_dir))


def forecast_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's daily orders around the day the latest file landed: a test on two known weeks, then two new ones."""
    return sales.orders_forecast(read_table(spark, tables_dir, "raw_orders"), run_date(spark, tables_dir))
