"""Ingest: check, clean and type landed files, then append accepted files.

All files of a run are checked and cleaned in one distributed pass keyed by
batch_id, and the accepted rows are staged once, in a folder per file. The
folders that accepted files get in ``raw_orders`` are written in one job too,
outside the table, and so are their ``load_log`` records. Files are then committed
one at a time in arrival order: each commit moves the file's folder into the
table by one rename and its record into ``load_log`` by another before the next
file starts, so a run that stops part way can be resumed without loading a file
twice, and a commit takes no job. A file written
but not yet recorded is written again to the same folder on restart,
replacing its earlier copy. Only the manifest (one row per file)
reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.cleaning import clean_orders, removal_reasons
from ordermill.operators.contract import file_outcomes, to_stored_types
from ordermill.schema import ORDER_COLUMNS, ORDER_SCHEMA, PARSED_SCHEMA
from ordermill.sources.fallback import landed_or_generated
from ordermill.sources.feed import join_per_file, missing_columns, parse_feed
from ordermill.sources.warehouse import LOAD_FOLDER, LOAD_LOG_SCHEMA, Warehouse

log = logging.getLogger(__name__)

STAGING = "_staging"

# Cleaned rows as staged: parsed types, one folder per file.
STAGED_SCHEMA = T.StructType(
    [T.StructField("line_no", T.IntegerType(), True), *PARSED_SCHEMA.fields, T.StructField("batch_id", T.LongType(), True)]
)

OUTCOME_DDL = "batch_id bigint, source_rows bigint, validated_rows bigint, loaded_rows bigint, outcome string"

REJECTION_REASONS = {
    "missing_columns": "file_missing_columns",
    "bad_number": "file_bad_number",
    "contract": "file_contract",
    "not_storable": "file_not_storable",
}


@dataclass(frozen=True)
class FileResult:
    batch_id: int
    landed_at: dt.datetime
    source_rows: int
    validated_rows: int | None
    loaded_rows: int
    outcome: str


def checked_files(feed: DataFrame, batches: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(parsed rows, cleaned rows, per-file outcomes) for every file in
    ``batches``. With ``materialize`` the cleaned rows are checkpointed once,
    for callers that read them in several stages."""
    parsed = parse_feed(feed)
    clean = clean_orders(parsed)
    if materialize:
        clean = clean.checkpoint(eager=True)
    outcomes = file_outcomes(feed, batches, clean)
    return parsed, clean, outcomes


def accepted_rows(clean: DataFrame, outcomes: DataFrame, files: int | None = None) -> DataFrame:
    """Cleaned rows of files whose outcome is 'loaded', in the stored types,
    with batch_id in front. The outcome table has one row per file; ``files``
    is the number of files when the caller knows it."""
    loaded = outcomes.where(F.col("outcome") == "loaded").select("batch_id")
    return to_stored_types(join_per_file(clean, loaded, "left_semi", files)).select("batch_id", *ORDER_COLUMNS)


def rejected_rows(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Every landed row that is not appended, with the first reason: the
    file's rejection ('file_...') or the cleaning step that removed it."""
    parsed, clean, outcomes = checked_files(feed, batches, materialize=True)
    files = batches.count()
    # One row per file, used twice below: materialise it once.
    outcomes = outcomes.checkpoint(eager=True)
    reasons = F.create_map(*[x for k, v in REJECTION_REASONS.items() for x in (F.lit(k), F.lit(v))])
    rejected_files = outcomes.where(F.col("outcome") != "loaded").select("batch_id", reasons[F.col("outcome")].alias("reason"))
    whole_files = join_per_file(feed.select("batch_id", "line_no"), rejected_files, "inner", files)
    loaded_files = outcomes.where(F.col("outcome") == "loaded").select("batch_id")
    removed = removal_reasons(
        join_per_file(parsed, loaded_files, "left_semi", files), clean=join_per_file(clean, loaded_files, "left_semi", files)
    )
    return whole_files.unionByName(removed)


def ingest(
    spark: SparkSession,
    feed: DataFrame,
    batches: DataFrame,
    warehouse: Warehouse,
    run_id: str | None = None,
    resume: bool = False,
    quarantine: bool = False,
    committed: Mapping[int, int] | None = None,
) -> DataFrame:
    """Load landed files into ``raw_orders`` and return the appended rows
    (batch_id and the eleven typed columns).

    With ``resume``, files already recorded in ``load_log`` are skipped and
    their counts are not logged again; rejected files are never recorded, so
    they are tried again on every run. With ``quarantine``, the rows of each
    rejected file are written with the file's reason to ``quarantined_files``,
    one folder per file, replaced when the file is rejected again.
    ``committed`` has the number of recorded loads per file, for callers that
    know it; otherwise it is read from ``load_log``."""
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    loads = committed_loads(warehouse) if committed is None else committed
    files = batches.select("batch_id", "landed_at", "header")
    pending_ids = [r["batch_id"] for r in files.select("batch_id").collect()]
    if resume and loads:
        pending_ids = [b for b in pending_ids if b not in loads]
        files = files.where(F.col("batch_id").isin(pending_ids))
    # One id per pending file; the filter also prunes row groups by batch_id.
    todo = feed.where(F.col("batch_id").isin(pending_ids))
    staging = f"{warehouse.root}/{STAGING}/run_id={run_id}"
    # One pass over the new files: parse, clean and stage each file's rows.
    # Rows are brought together by file first, or every task would write a piece of every file.
    clean_orders(parse_feed(todo)).hint("rebalance", "batch_id").write.partitionBy("batch_id").mode("overwrite").parquet(staging)
    clean = spark.read.schema(STAGED_SCHEMA).parquet(staging)
    report = join_per_file(file_outcomes(todo, files, clean), files.select("batch_id", "landed_at"), "inner", len(pending_ids)).collect()
    report = sorted(report, key=lambda r: (r["landed_at"], r["batch_id"]))
    results = [FileResult(r["batch_id"], r["landed_at"], r["source_rows"], r["validated_rows"], r["loaded_rows"], r["outcome"]) for r in report]
    outcomes = spark.createDataFrame(
        [(r.batch_id, r.source_rows, r.validated_rows, r.loaded_rows, r.outcome) for r in results], OUTCOME_DDL
    )
    if quarantine and any(r.outcome != "loaded" for r in results):
        reasons = F.create_map(*[x for k, v in REJECTION_REASONS.items() for x in (F.lit(k), F.lit(v))])
        rejected = outcomes.where(F.col("outcome") != "loaded").select("batch_id", reasons[F.col("outcome")].alias("reason"))
        held = join_per_file(todo, rejected, "inner", len(results))
        held.write.partitionBy("batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            warehouse.path("quarantined_files")
        )
    absent: dict[int, list[str]] = {}
    if any(r.outcome == "missing_columns" for r in results):
        for r in missing_columns(files).collect():
            absent.setdefault(r["batch_id"], []).append(r["missing_column"])
    warehouse.create_if_absent("raw_orders", ORDER_SCHEMA)
    # A folder for each recorded load of a file, replaced if a lost commit
    # record makes a restart load the file again.
    loaded_ids = [r.batch_id for r in results if r.outcome == "loaded"]
    labels = {b: f"{b}-{loads[b]}" if loads.get(b) else str(b) for b in loaded_ids}
    appended = to_stored_types(clean.where(F.col("batch_id").isin(loaded_ids)))
    if loaded_ids:
        named = spark.createDataFrame(list(labels.items()), f"batch_id bigint, {LOAD_FOLDER} string")
        prepared = warehouse.prepare_loads("raw_orders", join_per_file(appended, named, "inner", len(labels)).select(*ORDER_COLUMNS, LOAD_FOLDER))
        records = warehouse.prepare_records("load_log", _load_records(spark, labels, run_id))
    for res in results:
        if res.outcome == "loaded":
            rows = partial(_rows_of, appended, res.batch_id)
            warehouse.commit_load("raw_orders", labels[res.batch_id], prepared, rows)
            warehouse.commit_record("load_log", labels[res.batch_id], records)
        log.info(
            "file %s: source %s, validated %s, loaded %s, %s%s",
            res.batch_id, res.source_rows, res.validated_rows, res.loaded_rows, res.outcome,
            f" ({', '.join(absent.get(res.batch_id, []))})" if res.outcome == "missing_columns" else "",
        )
    if results:
        warehouse.append("file_report", outcomes.withColumn("run_id", F.lit(run_id)).coalesce(1))
    return appended.select("batch_id", *ORDER_COLUMNS)


def committed_loads(warehouse: Warehouse) -> dict[int, int]:
    """How many loads of each file ``load_log`` records."""
    log_rows = warehouse.read("load_log")
    return {} if log_rows is None else {r["batch_id"]: r["count"] for r in log_rows.groupBy("batch_id").count().collect()}


def _rows_of(appended: DataFrame, batch_id: int) -> DataFrame:
    return appended.where(F.col("batch_id") == batch_id).select(*ORDER_COLUMNS)


def _load_records(spark: SparkSession, labels: Mapping[int, str], run_id: str) -> DataFrame:
    """The ``load_log`` rows of files about to be committed, with their load's label."""
    now = dt.datetime.now()
    schema = T.StructType([*LOAD_LOG_SCHEMA.fields, T.StructField(LOAD_FOLDER, T.StringType(), True)])
    return spark.createDataFrame([(b, run_id, now, label) for b, label in labels.items()], schema)


def appended_rows(warehouse: Warehouse) -> DataFrame:
    """Every row appended by this warehouse's ingest runs, with its batch_id:
    the staged rows of each (run, file) recorded in load_log. A file staged by
    a run that stopped before committing it is not included."""
    spark = warehouse.spark
    schema = T.StructType([*STAGED_SCHEMA.fields, T.StructField("run_id", T.StringType(), True)])
    staged = spark.read.schema(schema).parquet(f"{warehouse.root}/{STAGING}")
    log_rows = warehouse.read("load_log")
    if log_rows is None:
        return to_stored_types(staged.limit(0)).select("batch_id", *ORDER_COLUMNS)
    committed = log_rows.select("run_id", "batch_id").distinct()
    kept = join_per_file(staged, committed, "left_semi", on=["run_id", "batch_id"])
    return to_stored_types(kept).select("batch_id", *ORDER_COLUMNS)


def ingest_csv_folder(spark: SparkSession, path: str, warehouse: Warehouse, country_currency: DataFrame) -> DataFrame:
    """Load the headered CSV files under ``path`` into ``raw_orders`` and return
    the appended rows; a synthetic batch if the folder does not exist."""
    feed, batches = landed_or_generated(spark, path, country_currency)
    return ingest(spark, feed, batches, warehouse)
