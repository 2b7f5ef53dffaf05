"""Reports over the landing feed: parsing, cleaning and per-file checks.

Each function takes the session and a folder of Parquet tables and returns a
DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import cleaning, contract
from ordermill.plans import ingest as ingest_job
from ordermill.plans.tables import read_table
from ordermill.sources.feed import missing_columns, parse_feed


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_feed")


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_batches")


def cleaned_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's rows cleaned on their own."""
    return cleaning.clean_orders(parse_feed(_feed(spark, tables_dir)))


def files_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_columns(_batches(spark, tables_dir))


def feed_allowed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_allowed_status(_feed(spark, tables_dir)).select("batch_id", "line_no", "status")


def feed_parsed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_feed(_feed(spark, tables_dir)).select("batch_id", "line_no", "order_ts", "updated_at")


def feed_positive_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_feed(_feed(spark, tables_dir))
    return cleaning.filter_positive(parsed).select("batch_id", "line_no", "quantity", "unit_price")


def feed_parsed_time_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_feed(_feed(spark, tables_dir))
    return cleaning.drop_null_timestamps(parsed).select("batch_id", "line_no", "order_ts", "updated_at")


def sampled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the 200 cleaned rows the row contract inspects."""
    return contract.oldest_rows(cleaned_feed(spark, tables_dir), 200)


def sampled_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract.row_contract(sampled_rows(spark, tables_dir))


def cleaned_text_too_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract.varchar_lengths(cleaned_feed(spark, tables_dir))


def file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows read, rows surviving cleaning, rows loaded and the outcome."""
    feed = _feed(spark, tables_dir)
    batches = _batches(spark, tables_dir)
    return contract.file_outcomes(feed, batches, cleaning.clean_orders(parse_feed(feed)))


def held_back_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row an ingest would not append, with its reason."""
    return ingest_job.rejected_rows(_feed(spark, tables_dir), _batches(spark, tables_dir))
