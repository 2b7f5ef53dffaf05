"""Recovery of rejected files: load their sound rows, set only the faulty ones aside.

Ingest rejects a file whole when its check finds a fault. Here every row of such a file
is judged by itself. Faulty rows leave before the file is cleaned, so a faulty newer
version of a line never displaces a sound older one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.text import longer_than
from ordermill.operators.cleaning import clean_orders
from ordermill.operators.contract import INT_MAX, PRICE_LIMIT, to_stored_types, whole_quantity
from ordermill.plans.ingest import STAGED_SCHEMA, STAGING, checked_files
from ordermill.schema import ORDER_COLUMNS, ORDER_SCHEMA, TEXT_LIMITS
from ordermill.sources.feed import join_per_file, missing_columns
from ordermill.sources.warehouse import Warehouse

RECOVERED_DDL = "batch_id bigint, recovered_at timestamp_ntz"


def row_fault() -> Column:
    """What keeps a parsed row from being stored, the first fault in column order; NULL for a sound row."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c}_missing")) for c in ORDER_COLUMNS]
    too_long = [F.when(longer_than(c, limit), F.lit(f"{c}_too_long")) for c, limit in TEXT_LIMITS.items()]
    return F.coalesce(
        *missing,
        F.when(~whole_quantity(), F.lit("quantity_not_whole")),
        F.when(F.col("quantity") > INT_MAX, F.lit("quantity_too_large")),
        F.when(F.col("unit_price") >= PRICE_LIMIT, F.lit("unit_price_too_large")),
        *too_long,
    )


def recover_rejected(spark: SparkSession, feed: DataFrame, batches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the sound rows of rejected files to ``raw_orders`` and return them.

    Faulty rows go to ``faulty_rows`` with their ``fault``. Files are committed one by one, each in a
    folder of its own, and recorded in ``recovered_files``; recorded ones are skipped, so a repeated or
    resumed run adds no row twice. A file that lacks a column has no sound row."""
    parsed, _, outcomes = checked_files(feed, batches, materialize=True)
    rejected = outcomes.where("outcome <> 'loaded'").select("batch_id")
    done = warehouse.read("recovered_files")
    if done is not None:
        rejected = rejected.join(done, "batch_id", "left_anti")
    arrived = rejected.join(batches, "batch_id").orderBy("landed_at", "batch_id").select("batch_id").collect()
    files = [r["batch_id"] for r in arrived]
    absent = missing_columns(batches).groupBy("batch_id").agg(F.min("missing_column").alias("_absent"))
    pending = batches.where(F.col("batch_id").isin(files)).select("batch_id").join(absent, "batch_id", "left")
    of_header = F.when(F.col("_absent").isNotNull(), F.concat("_absent", F.lit("_missing")))
    judged = join_per_file(parsed, pending, "inner", len(files)).withColumn("fault", F.coalesce(of_header, row_fault())).drop("_absent")
    staging = f"{warehouse.root}/{STAGING}-recovery/{uuid.uuid4().hex}"
    judged.where("fault IS NOT NULL").write.partitionBy("batch_id").parquet(f"{staging}/faulty")
    clean_orders(judged.where("fault IS NULL").drop("fault")).write.partitionBy("batch_id").parquet(f"{staging}/sound")
    sound = spark.read.schema(STAGED_SCHEMA).parquet(f"{staging}/sound")
    faulty = spark.read.schema(judged.schema).parquet(f"{staging}/faulty")
    warehouse.create_if_absent("raw_orders", ORDER_SCHEMA)
    for file in files:
        of_file = F.col("batch_id") == file
        warehouse.write_load("faulty_rows", str(file), faulty.where(of_file))
        warehouse.write_load("raw_orders", f"recovered-{file}", to_stored_types(sound.where(of_file)).select(*ORDER_COLUMNS))
        warehouse.append("recovered_files", spark.createDataFrame([(file, dt.datetime.now())], RECOVERED_DDL))
    return to_stored_types(sound).select("batch_id", "line_no", *ORDER_COLUMNS)
