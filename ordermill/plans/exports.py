"""Exports, layouts and generated batches over a folder of Parquet tables.

Writers put their files in a fresh folder under the session's checkpoint
folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.tables import read_table, run_root, table_path
from ordermill.sources.csv import read_csv, write_csv
from ordermill.sources.layout import clustered_write, read_clustered
from ordermill.sources.synthetic import file_positions, inject_duplicates, synthetic_orders


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the stored order lines as a folder of headered CSV files and
    reads them back in their declared types."""
    path = f"{run_root(spark)}/raw_orders_csv"
    write_csv(read_table(spark, tables_dir, "raw_orders"), path)
    return read_csv(spark, path)


def clustered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites the stored order lines by version day and time and reads them back."""
    path = f"{run_root(spark)}/raw_orders_by_updated_day"
    clustered_write(read_table(spark, tables_dir, "raw_orders"), path)
    return read_clustered(spark, path)


def lines_with_copies(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """The stored lines with exact copies of about ``fraction`` of them added."""
    raw = spark.read.parquet(table_path(tables_dir, "raw_orders"))
    return inject_duplicates(file_positions(raw), fraction, seed)


def generated_lines(
    spark: SparkSession, tables_dir: str, n_rows: int = 5000, days: int = 60, seed: int = 42, end: dt.datetime | None = None
) -> DataFrame:
    """Generated lines with the stored country and currency list; they end at the start of today unless ``end`` is given."""
    end = end or dt.datetime.combine(dt.date.today(), dt.time())
    return synthetic_orders(spark, read_table(spark, tables_dir, "country_currency"), n_rows, days, seed, end)
