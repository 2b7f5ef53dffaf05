"""Reading the input tables of a run from a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.warehouse import Warehouse, ensure_checkpoint_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(table_path(tables_dir, name))


# Tables a warehouse run starts from.
WAREHOUSE_SEEDS = ("raw_orders", "load_log", "customer_snapshot", "fct_daily_sales")


def run_root(spark: SparkSession) -> str:
    """A fresh folder for one run's tables, under the session's shared
    checkpoint folder (``spark.checkpoint.dir``)."""
    base = ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir"))
    return f"{base.rstrip('/')}/ordermill-run-{uuid.uuid4().hex[:12]}"


def seeded_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> Warehouse:
    """A warehouse whose tables start as the stored tables in ``tables_dir``."""
    seeds = {name: table_path(tables_dir, name) for name in WAREHOUSE_SEEDS}
    return Warehouse(spark, root or run_root(spark), seeds)


def run_date(spark: SparkSession, tables_dir: str) -> dt.date:
    """The run date of a nightly run: the day the latest file landed."""
    row = read_table(spark, tables_dir, "feed_batches").agg(F.max("landed_at").cast("date").alias("d")).first()
    return row["d"]
