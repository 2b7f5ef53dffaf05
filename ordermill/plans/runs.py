"""Whole runs over a folder of Parquet tables: ingest, restart, the nightly
transform and run, the file-by-file replay and its drift from a rebuild.

Runs that write use a fresh warehouse under the session's checkpoint folder,
seeded from the folder's stored tables; the seeds are only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import incremental, reports
from ordermill.operators.history import customer_attributes
from ordermill.operators.models import src_orders
from ordermill.plans import ingest as ingest_job
from ordermill.plans import marts
from ordermill.plans.enriched import append_enriched
from ordermill.operators.sequential import history_file_by_file
from ordermill.plans.recovery import recover_rejected
from ordermill.plans.replay import replay_incremental_runs
from ordermill.plans.tables import read_table, run_date, seeded_warehouse
from ordermill.sources.feed import join_per_file
from ordermill.schema import FACT_SCHEMA, ORDER_COLUMNS


def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "order_feed"), read_table(spark, tables_dir, "feed_batches")


def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every landed file (ignoring the commit log) and returns the appended rows."""
    feed, batches = _feed(spark, tables_dir)
    return ingest_job.ingest(spark, feed, batches, seeded_warehouse(spark, tables_dir))


def ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resumes from the commit log and returns the rows appended by this run."""
    feed, batches = _feed(spark, tables_dir)
    return ingest_job.ingest(spark, feed, batches, seeded_warehouse(spark, tables_dir), resume=True)


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every held-back landed row, with its reason, to the quarantine
    table of a run warehouse and returns the table."""
    feed, batches = _feed(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir)
    wh.append("quarantine", ingest_job.rejected_rows(feed, batches))
    return wh.read("quarantine")


def recovered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the sound rows of every landed file that ingest rejects, and returns them."""
    feed, batches = _feed(spark, tables_dir)
    return recover_rejected(spark, feed, batches, seeded_warehouse(spark, tables_dir))


def marts_report(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The nightly transform over the stored tables; returns the quality report."""
    as_of = as_of or run_date(spark, tables_dir)
    return marts.build_marts(spark, seeded_warehouse(spark, tables_dir), as_of, fail_on_check=False)


def nightly_latest_days(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The whole nightly run; returns the ten most recent fact days. How the run
    ended stands in its warehouse's ``run_status``."""
    as_of = as_of or run_date(spark, tables_dir)
    feed, batches = _feed(spark, tables_dir)
    return marts.nightly_run(spark, feed, batches, seeded_warehouse(spark, tables_dir), as_of, fail_on_check=False)


def nightly_refreshed_fact(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, full_refresh: bool = True, late_arriving_days: int = 2
) -> DataFrame:
    """The whole nightly run with the fact rebuilt from every stored line, or
    from ``late_arriving_days`` before its latest day on; returns the new fact."""
    as_of = as_of or run_date(spark, tables_dir)
    feed, batches = _feed(spark, tables_dir)
    warehouse = seeded_warehouse(spark, tables_dir)
    return marts.nightly_fact(spark, feed, batches, warehouse, as_of, late_arriving_days, full_refresh, fail_on_check=False)


def enriched_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests every landed file after the stored lines were enriched, then
    appends only the completed lines of the new loads."""
    feed, batches = _feed(spark, tables_dir)
    warehouse = seeded_warehouse(spark, tables_dir)
    append_enriched(warehouse)
    ingest_job.ingest(spark, feed, batches, warehouse)
    return append_enriched(warehouse)


def staging_view_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the staged lines as a lasting view, ingests every landed file,
    and reads the view by name from another session."""
    feed, batches = _feed(spark, tables_dir)
    warehouse = seeded_warehouse(spark, tables_dir)
    view = marts.publish_staging(warehouse)
    ingest_job.ingest(spark, feed, batches, warehouse)
    return spark.newSession().table(view)


def attributes_of_new_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest country and status per customer from the landed files' lines
    alone: the source of the next history merge, if the last one saw all stored lines."""
    appended, _ = _accepted(spark, tables_dir)
    return customer_attributes(src_orders(appended))


def refreshed_touched_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests every landed file, then recomputes exactly the fact days that new
    completed lines fall on, and rewrites only their months."""
    feed, batches = _feed(spark, tables_dir)
    warehouse = seeded_warehouse(spark, tables_dir)
    warehouse.replace("fct_daily_sales", incremental.align_to_schema(warehouse.read("fct_daily_sales"), FACT_SCHEMA))
    new = ingest_job.ingest(spark, feed, batches, warehouse)
    return marts.refresh_touched_days(warehouse, src_orders(new))


def released_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact, with the number of history rows, at three moments: after a run
    that stopped before it published its tables, after a whole run, and after going back."""
    warehouse = seeded_warehouse(spark, tables_dir)
    marts.next_marts(spark, warehouse)

    def moment(state: str) -> DataFrame:
        fact, history = warehouse.read("fct_daily_sales"), warehouse.read("customer_snapshot")
        return incremental.align_to_schema(fact, FACT_SCHEMA).select(F.lit(state).alias("state"), "*", F.lit(history.count()).cast("bigint").alias("history_rows"))

    moments = [moment("stopped")]
    warehouse.publish(marts.next_marts(spark, warehouse))
    moments.append(moment("published"))
    warehouse.restore()
    moments.append(moment("restored"))
    return moments[0].unionByName(moments[1]).unionByName(moments[2])


def _accepted(spark: SparkSession, tables_dir: str):
    """Rows the ingest would append per accepted file, and the accepted files
    in arrival order."""
    feed, batches = _feed(spark, tables_dir)
    _, clean, outcomes = ingest_job.checked_files(feed, batches, materialize=True)
    outcomes = outcomes.checkpoint(eager=True)
    order = (
        outcomes.where(F.col("outcome") == "loaded")
        .join(batches.select("batch_id", "landed_at"), "batch_id")
        .orderBy("landed_at", "batch_id")
        .select("batch_id")
        .collect()
    )
    # The accepted rows feed several aggregates; materialise them once.
    accepted = ingest_job.accepted_rows(clean, outcomes, batches.count()).checkpoint(eager=True)
    return accepted, [r["batch_id"] for r in order]


def replayed_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after replaying the nightly cycle file by file."""
    appended, order = _accepted(spark, tables_dir)
    raw = read_table(spark, tables_dir, "raw_orders")
    fact = read_table(spark, tables_dir, "fct_daily_sales")
    return replay_incremental_runs(raw, fact, appended, order)


def replay_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days where the replayed fact differs from a rebuild over the same lines."""
    appended, order = _accepted(spark, tables_dir)
    raw = read_table(spark, tables_dir, "raw_orders")
    fact = read_table(spark, tables_dir, "fct_daily_sales")
    replayed = replay_incremental_runs(raw, fact, appended, order)
    lines = raw.select(*ORDER_COLUMNS).unionByName(appended.select(*ORDER_COLUMNS))
    rebuilt = incremental.full_refresh(src_orders(lines))
    return reports.fact_drift(replayed, rebuilt)


def late_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly landed completed lines already behind the stored fact's look-back."""
    appended, _ = _accepted(spark, tables_dir)
    fact = incremental.align_to_schema(read_table(spark, tables_dir, "fct_daily_sales"), FACT_SCHEMA)
    late = incremental.too_late_lines(appended, fact)
    return late.select("batch_id", "order_id", "order_line_id", "order_ts", "sales_date")




def lateness_of_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days behind their order day the accepted completed lines land, per file."""
    appended, _ = _accepted(spark, tables_dir)
    landed = read_table(spark, tables_dir, "feed_batches").select("batch_id", "landed_at")
    return reports.late_arrival_profile(join_per_file(appended, landed))


def history_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored customer history advanced with each accepted landed file's
    latest attributes, file by file in arrival order, in one pass."""
    appended, _ = _accepted(spark, tables_dir)
    landed = read_table(spark, tables_dir, "feed_batches").select("batch_id", "landed_at")
    rows = join_per_file(appended, landed)
    history = read_table(spark, tables_dir, "customer_snapshot")
    return history_file_by_file(history, rows, F.struct("landed_at", "batch_id"))
