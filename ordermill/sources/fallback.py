"""Choosing the input: landed CSV files when their folder exists, otherwise a
seeded synthetic batch with injected copies, in the same shape."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schema import ID_COLUMNS, ORDER_COLUMNS
from ordermill.sources.csv import read_landing_folder, read_order_csv
from ordermill.sources.synthetic import inject_duplicates, synthetic_orders

# The batch that stands in for a missing folder.
GENERATED_BATCH = 0


def _is_missing(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def generated_feed(spark: SparkSession, country_currency: DataFrame, rows: int = 5000, end: dt.datetime | None = None, seed: int = 42) -> DataFrame:
    """``rows`` synthetic lines plus exact copies of about 1% of them, as rows of
    a landed file: all fields text."""
    generated = synthetic_orders(spark, country_currency, rows, seed=seed, end=end, keep_id=True)
    text = generated.select(F.col("id").alias("_position"), (F.col("id") + 2).cast("int").alias("line_no"), *[F.col(c).cast("string").alias(c) for c in ORDER_COLUMNS])
    # The generator's row id places each row independently of partitioning.
    copies = inject_duplicates(text, fraction=0.01, seed=7)
    return copies.select(F.lit(GENERATED_BATCH).cast("bigint").alias("batch_id"), "line_no", *ORDER_COLUMNS)


def landed_or_generated(
    spark: SparkSession, path: str, country_currency: DataFrame, rows: int = 5000, end: dt.datetime | None = None, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """The feed and manifest of the CSV files under ``path`` or, only when it does
    not exist, of one generated batch. Any other read error is raised."""
    try:
        return read_landing_folder(spark, path)
    except AnalysisException as e:
        if not _is_missing(e):
            raise
    manifest = [(GENERATED_BATCH, "generated", end or dt.datetime.now(), ",".join(ORDER_COLUMNS))]
    return generated_feed(spark, country_currency, rows, end, seed), spark.createDataFrame(manifest, "batch_id bigint, file_name string, landed_at timestamp_ntz, header string")


def read_source(
    spark: SparkSession, path: str, country_currency: DataFrame, rows: int = 5000, end: dt.datetime | None = None, seed: int = 42
) -> DataFrame:
    """Order lines from the CSV files under ``path`` (see read_order_csv), or the
    generated batch in the same columns and types when the path does not exist."""
    try:
        return read_order_csv(spark, path)
    except AnalysisException as e:
        if not _is_missing(e):
            raise
    types = {**dict.fromkeys(ID_COLUMNS, "bigint"), "quantity": "double", "unit_price": "double"}
    return generated_feed(spark, country_currency, rows, end, seed).select("batch_id", "line_no", *[F.col(c).cast(types.get(c, "string")).alias(c) for c in ORDER_COLUMNS])
