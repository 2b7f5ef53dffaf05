"""Customer history jobs: attributes, snapshots, the dimension and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import history
from ordermill.operators.models import src_orders
from ordermill.plans.marts import DIM_CUSTOMER_COLUMNS, DIM_CUSTOMER_DESCRIPTION
from ordermill.plans.tables import read_table, seeded_warehouse


def _attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_attributes(src_orders(read_table(spark, tables_dir, "raw_orders")))


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_snapshot")


def latest_customer_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _attributes(spark, tables_dir)


def initial_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.scd2_initial(_attributes(spark, tables_dir))


def merged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the customer history of a run warehouse with the merge of the
    stored history and the latest attributes, and returns it."""
    wh = seeded_warehouse(spark, tables_dir)
    merged = history.scd2_merge(wh.read("customer_snapshot"), _attributes(spark, tables_dir))
    return wh.replace("customer_snapshot", merged)


def rebuilt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the customer history of a run warehouse with one built from every stored line, and returns it."""
    lines = src_orders(read_table(spark, tables_dir, "raw_orders"))
    return seeded_warehouse(spark, tables_dir).replace("customer_snapshot", history.rebuild_history(lines))


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the dim_customer table of a run warehouse, with descriptions."""
    wh = seeded_warehouse(spark, tables_dir)
    dim = wh.replace("dim_customer", history.dim_customer(_snapshot(spark, tables_dir)))
    wh.describe("dim_customer", DIM_CUSTOMER_DESCRIPTION, DIM_CUSTOMER_COLUMNS)
    return dim


def customer_dimension_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.ordered_history(history.dim_customer(_snapshot(spark, tables_dir)))


def current_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.current_customers(_snapshot(spark, tables_dir))


def history_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_integrity(_snapshot(spark, tables_dir))
