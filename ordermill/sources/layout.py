"""A layout of the order lines that makes range reads on updated_at cheap.

Rows are range-partitioned on updated_at, sorted within each task and written
in one folder per calendar day of updated_at. A time range then prunes whole
day folders, and Parquet row-group statistics skip most of each file. Range
partitioning splits a busy day over several tasks, so no day is written by a
single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import ntz

DAY_COLUMN = "updated_day"


def clustered_write(df: DataFrame, path: str, sort_by: str = "updated_at", partitions: int | None = None) -> None:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sorted by folder first, so that the write keeps the order instead of sorting by folder anew.
    laid_out = df.withColumn(DAY_COLUMN, F.col(sort_by).cast("date")).repartitionByRange(n, sort_by)
    laid_out.sortWithinPartitions(DAY_COLUMN, sort_by).write.partitionBy(DAY_COLUMN).mode("overwrite").parquet(path)


def read_clustered(
    spark: SparkSession, path: str, start: dt.datetime | None = None, end: dt.datetime | None = None, sort_by: str = "updated_at"
) -> DataFrame:
    """Rows of a clustered table, optionally only those with ``start <= sort_by < end``;
    the range also selects the day folders to read."""
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where((F.col(DAY_COLUMN) >= F.lit(start.date())) & (F.col(sort_by) >= ntz(start)))
    if end is not None:
        df = df.where((F.col(DAY_COLUMN) <= F.lit(end.date())) & (F.col(sort_by) < ntz(end)))
    return df.drop(DAY_COLUMN)
