"""The nightly transform and the nightly run.

build_marts types the stored lines, rebuilds the completed lines, merges the
customer history, updates the daily fact incrementally, rebuilds the customer
dimension and runs the quality report on the new fact. Each stage reads the
previous stage's written version, so lineage never grows past one stage, and
all new tables are published together at the end.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.history import customer_attributes, dim_customer, scd2_initial, scd2_merge
from ordermill.operators.incremental import align_to_schema, before_day, cutoff_date, delete_insert, incremental_daily_sales, on_or_after_day
from ordermill.operators.incremental import full_refresh as full_refresh_fact
from ordermill.operators.models import filter_completed, orders_enriched, src_orders, staging_expressions
from ordermill.operators.quality import REPORT_ORDER, enforce, quality_report
from ordermill.operators.reports import latest_days
from ordermill.plans.ingest import ingest
from ordermill.schema import FACT_SCHEMA, ORDER_SCHEMA
from ordermill.sources.warehouse import Warehouse, read_parquet_or_none

log = logging.getLogger(__name__)

DIM_CUSTOMER_DESCRIPTION = "Customer versions with validity bounds; every version of the history, current or not."
DIM_CUSTOMER_COLUMNS = {
    "customer_id": "Customer id.",
    "country": "Country of the order line that made the version.",
    "status": "Status of the order line that made the version.",
    "valid_from": "Start of validity, inclusive: the source version time.",
    "valid_to": "End of validity, exclusive; NULL while the version is open.",
    "is_current": "True while the version is open.",
}
ENRICHED_DESCRIPTION = "Completed order lines with their line amount, every stored copy and version."
ENRICHED_COLUMNS = {"line_amount": "quantity x unit_price, exact, decimal(14,2)."}
FACT_DESCRIPTION = "Daily orders, units and revenue of completed lines; currencies are added unconverted."
STAGING_DESCRIPTION = "Stored order lines in their declared types, text cut to its declared length."

RUN_STATUS_SCHEMA = "job string, as_of date, status string, failed_check string, ended_at timestamp_ntz"


def empty_fact(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FACT_SCHEMA)


def publish_staging(warehouse: Warehouse) -> str:
    """Publish ``src_orders`` as a lasting view of the stored order lines and
    return its qualified name. It holds no rows of its own, so lines appended
    later show at the next read; publishing again replaces it."""
    # The view lists the folder of appended lines, which must exist.
    if read_parquet_or_none(warehouse.spark, warehouse.path("raw_orders")) is None:
        warehouse.write_load("raw_orders", "created", warehouse.spark.createDataFrame([], ORDER_SCHEMA))
    sources = [warehouse.path("raw_orders")]
    if "raw_orders" in warehouse.seeds:
        sources.insert(0, warehouse.seeds["raw_orders"])
    return warehouse.publish_view("src_orders", sources, staging_expressions(), STAGING_DESCRIPTION, {})


def record_status(warehouse: Warehouse, job: str, as_of: dt.date, report: DataFrame) -> str:
    """Store how a run ended, by its (small) quality report: 'succeeded', or
    'failed' with the first check that did. A run that returns its rows has failed all the same."""
    failed = next((r["check"] for r in report.collect() if not r["passed"]), None)
    status = "failed" if failed else "succeeded"
    row = warehouse.spark.createDataFrame([(job, as_of, status, failed, dt.datetime.now())], RUN_STATUS_SCHEMA)
    warehouse.append("run_status", row)
    if failed:
        log.error("%s of %s failed at check %s", job, as_of, failed)
    return status


def next_marts(spark: SparkSession, warehouse: Warehouse, late_arriving_days: int = 2, full_refresh: bool = False, completed: DataFrame | None = None) -> dict[str, list[str]]:
    """Write the next customer history, its dimension and the next daily fact,
    without publishing them. Returns their versions. A fact that is rebuilt whole is
    built from ``completed``, the enriched completed lines, if they are written already."""
    staged = src_orders(warehouse.read("raw_orders"))
    history = warehouse.read("customer_snapshot")
    source = customer_attributes(staged)
    versions = {"customer_snapshot": warehouse.write_version("customer_snapshot", scd2_initial(source) if history is None else scd2_merge(history, source))}
    versions["dim_customer"] = warehouse.write_version("dim_customer", dim_customer(warehouse.read_version("customer_snapshot", versions["customer_snapshot"])))

    # The fact's delta is planned over the stored lines, where files of recent loads carry tight order-time statistics.
    enriched = orders_enriched(staged)
    stored = warehouse.read("fct_daily_sales")
    if full_refresh or stored is None:
        versions["fct_daily_sales"] = warehouse.write_version("fct_daily_sales", full_refresh_fact(enriched if completed is None else completed))
    else:
        stored = align_to_schema(stored, FACT_SCHEMA)
        changed = F.col("sales_date") >= F.lit(cutoff_date(stored, late_arriving_days).replace(day=1).isoformat()).cast("date")
        versions["fct_daily_sales"] = warehouse.write_version("fct_daily_sales", incremental_daily_sales(enriched, stored, late_arriving_days), changed)
    return versions


def update_fact(warehouse: Warehouse, late_arriving_days: int = 2) -> DataFrame:
    """Bring the stored fact's columns up to date, then update it incrementally, and return it."""
    warehouse.sync_columns("fct_daily_sales", FACT_SCHEMA)
    stored = warehouse.read("fct_daily_sales")
    changed = F.col("sales_date") >= F.lit(cutoff_date(stored, late_arriving_days).replace(day=1).isoformat()).cast("date")
    enriched = orders_enriched(src_orders(warehouse.read("raw_orders")))
    return warehouse.replace("fct_daily_sales", incremental_daily_sales(enriched, stored, late_arriving_days), changed)


def refresh_touched_days(warehouse: Warehouse, new_lines: DataFrame) -> DataFrame:
    """Recompute the fact days that new completed lines fall on from every stored
    line, however old they are, and return the fact; other days stay as stored."""
    days = [r[0] for r in filter_completed(new_lines).select(F.col("order_ts").cast("date")).distinct().collect()]
    fact = align_to_schema(warehouse.read("fct_daily_sales"), FACT_SCHEMA)
    if not days:
        return fact
    # A list of days, not of lines; it prunes the scan of stored lines by order time.
    in_span = on_or_after_day(min(days)) & before_day(max(days) + dt.timedelta(days=1))
    lines = src_orders(warehouse.read("raw_orders")).where(in_span & F.col("order_ts").cast("date").isin(days))
    months = F.trunc("sales_date", "month").isin(sorted({d.replace(day=1) for d in days}))
    return warehouse.replace("fct_daily_sales", delete_insert(fact, full_refresh_fact(orders_enriched(lines))), rewrite_only=months)


def build_marts(
    spark: SparkSession,
    warehouse: Warehouse,
    as_of: dt.date,
    late_arriving_days: int = 2,
    full_refresh: bool = False,
    fail_on_check: bool = True,
    job: str = "build_marts",
) -> DataFrame:
    """Run the nightly transform over ``warehouse`` and return the quality
    report of the new fact. With ``full_refresh`` the fact is rebuilt from every
    stored line; otherwise ``late_arriving_days`` before its latest day are.

    All tables are published together. The run's status is stored in
    ``run_status``; with ``fail_on_check`` a failed check raises after that."""
    publish_staging(warehouse)
    changes = warehouse.sync_columns("fct_daily_sales", FACT_SCHEMA)
    if changes:
        log.info("columns of the stored fact: %s", ", ".join(changes))
    lines = warehouse.write_version("orders_enriched", orders_enriched(src_orders(warehouse.read("raw_orders"))))
    versions = next_marts(spark, warehouse, late_arriving_days, full_refresh, warehouse.read_version("orders_enriched", lines))
    versions["orders_enriched"] = lines
    fact = warehouse.read_version("fct_daily_sales", versions["fct_daily_sales"])
    versions["quality_report"] = warehouse.write_version("quality_report", quality_report(fact, as_of, spark))
    warehouse.publish(versions)
    warehouse.describe("orders_enriched", ENRICHED_DESCRIPTION, ENRICHED_COLUMNS)
    warehouse.describe("fct_daily_sales", FACT_DESCRIPTION, {})
    warehouse.describe("dim_customer", DIM_CUSTOMER_DESCRIPTION, DIM_CUSTOMER_COLUMNS)

    report = warehouse.read("quality_report")
    report = report.orderBy(F.array_position(F.array(*[F.lit(c) for c in REPORT_ORDER]), F.col("check")))
    record_status(warehouse, job, as_of, report)
    if fail_on_check:
        enforce(report)
    return report


def nightly_fact(
    spark: SparkSession,
    feed: DataFrame,
    batches: DataFrame,
    warehouse: Warehouse,
    as_of: dt.date,
    late_arriving_days: int = 2,
    full_refresh: bool = False,
    fail_on_check: bool = True,
) -> DataFrame:
    """Resume ingesting landed files, build the marts with the given options and
    return the new fact. Its rows are there even when a check fails: the failure
    is stored as the run's status and, with ``fail_on_check``, raised."""
    ingest(spark, feed, batches, warehouse, resume=True)
    build_marts(spark, warehouse, as_of, late_arriving_days, full_refresh, fail_on_check, job="nightly_run")
    return warehouse.read("fct_daily_sales")


def nightly_run(spark: SparkSession, feed: DataFrame, batches: DataFrame, warehouse: Warehouse, as_of: dt.date, **options: bool | int) -> DataFrame:
    """The ten most recent days of ``nightly_fact``, which takes the ``options``."""
    return latest_days(nightly_fact(spark, feed, batches, warehouse, as_of, **options))
