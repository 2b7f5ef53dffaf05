import datetime as dt

import pytest
from pyspark.sql import functions as F

from batches import DIRTY, HEADER, LATE, feed_frame
from ordermill.operators.models import orders_enriched, src_orders
from ordermill.operators.quality import QualityCheckFailed
from ordermill.plans.ingest import ingest
from ordermill.plans.marts import build_marts, next_marts, nightly_run
from ordermill.plans.recovery import recover_rejected
from ordermill.sources.warehouse import LOAD_LOG_SCHEMA, Warehouse

T = dt.datetime
FILES = [
    (1, DIRTY, T(2024, 3, 6, 1)),
    (2, LATE, T(2024, 3, 7, 1)),
    (3, DIRTY, T(2024, 3, 7, 2), HEADER.replace(",currency", "")),
]


def test_restart_skips_committed_files_and_retries_rejected(spark, scratch):
    feed, manifest = feed_frame(spark, FILES)
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.append("load_log", spark.createDataFrame([(1, "earlier", T(2024, 3, 6, 3))] * 2, LOAD_LOG_SCHEMA))
    first = ingest(spark, feed, manifest, wh, resume=True)
    assert {r.batch_id for r in first.select("batch_id").distinct().collect()} == {2}
    assert wh.read("raw_orders").count() == 5
    again = ingest(spark, feed, manifest, wh, resume=True)
    assert again.count() == 0 and wh.read("raw_orders").count() == 5
    logged = [r.batch_id for r in wh.read("load_log").collect()]
    assert sorted(logged) == [1, 1, 2]
    report = wh.read("file_report")
    assert report.where("batch_id = 3").select("outcome").distinct().first().outcome == "missing_columns"


def test_ingest_appends_resent_file_again(spark, scratch):
    feed, manifest = feed_frame(spark, [(1, DIRTY, T(2024, 3, 6, 1)), (2, DIRTY, T(2024, 3, 8, 1))])
    wh = Warehouse(spark, f"{scratch}/wh")
    out = ingest(spark, feed, manifest, wh)
    assert out.count() == 10 and wh.read("raw_orders").count() == 10


def test_nightly_run_builds_and_describes_marts(spark, scratch):
    feed, manifest = feed_frame(spark, FILES)
    wh = Warehouse(spark, f"{scratch}/wh")
    top = nightly_run(spark, feed, manifest, wh, dt.date(2024, 3, 8))
    assert [r.sales_date for r in top.collect()][:2] == [dt.date(2024, 3, 6), dt.date(2024, 3, 5)]
    for name in ("orders_enriched", "customer_snapshot", "fct_daily_sales", "dim_customer", "quality_report"):
        assert wh.exists(name)
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{wh.database}`.`dim_customer`").collect()
    comments = {r.col_name: r.comment for r in described}
    assert comments["is_current"] == "True while the version is open."
    assert spark.table(f"`{wh.database}`.`fct_daily_sales`").count() == wh.read("fct_daily_sales").count()
    # The second night recomputes from the stored high-water mark and changes nothing.
    report = build_marts(spark, wh, dt.date(2024, 3, 8))
    assert [r.check for r in report.collect()][-1] == "null_count"


def test_failed_check_fails_the_run_after_writing(spark, scratch):
    feed, manifest = feed_frame(spark, FILES[:1])
    wh = Warehouse(spark, f"{scratch}/wh")
    ingest(spark, feed, manifest, wh)
    with pytest.raises(QualityCheckFailed):
        build_marts(spark, wh, dt.date(2024, 4, 1))
    report = wh.read("quality_report").where(~F.col("passed"))
    assert [r.check for r in report.collect()] == ["freshness"]
    assert wh.exists("dim_customer")


def test_restart_after_lost_commit_record_stores_file_once(spark, scratch):
    from ordermill.operators.cleaning import clean_orders
    from ordermill.operators.contract import to_stored_types
    from ordermill.schema import ORDER_COLUMNS
    from ordermill.sources.feed import parse_feed

    feed, manifest = feed_frame(spark, FILES[:2])
    wh = Warehouse(spark, f"{scratch}/wh")
    # A run that wrote file 2's rows and stopped before recording the commit.
    rows = to_stored_types(clean_orders(parse_feed(feed.where("batch_id = 2")))).select(*ORDER_COLUMNS)
    wh.write_load("raw_orders", "2", rows)
    ingest(spark, feed, manifest, wh, resume=True)
    assert wh.read("raw_orders").count() == 5 + rows.count()
    assert sorted(r.batch_id for r in wh.read("load_log").collect()) == [1, 2]


def test_fact_rewrite_leaves_untouched_months_alone(spark, scratch):
    import decimal

    from ordermill.schema import FACT_SCHEMA

    wh = Warehouse(spark, f"{scratch}/wh")
    rows = [(dt.date(2024, m, d), 1, 1, decimal.Decimal("1.00")) for m in (1, 2) for d in (1, 15)]
    wh.replace("fct_daily_sales", spark.createDataFrame(rows, FACT_SCHEMA))
    january = sorted(f for f in wh.read("fct_daily_sales").inputFiles() if "sales_month=2024-01" in f)
    changed = wh.read("fct_daily_sales").withColumn(
        "orders", F.when(F.col("sales_date") >= F.lit(dt.date(2024, 2, 1)), F.lit(9)).otherwise(F.col("orders"))
    )
    after = wh.replace("fct_daily_sales", changed, rewrite_only=F.col("sales_date") >= F.lit(dt.date(2024, 2, 1)))
    assert sorted(f for f in after.inputFiles() if "sales_month=2024-01" in f) == january
    assert sorted((r.sales_date, r.orders) for r in after.collect()) == [
        (dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 15), 1), (dt.date(2024, 2, 1), 9), (dt.date(2024, 2, 15), 9)
    ]


# Made-up file with a fault in some rows: a newer version without country, a fractional quantity and a long currency.
FAULTY = """\
31,1,2024-03-05 08:00:00,14,104,1,1.00,USD,US,completed,2024-03-05 09:00:00
31,1,2024-03-05 08:00:00,14,104,2,1.00,USD,,completed,2024-03-05 10:00:00
32,1,2024-03-05 08:00:00,14,104,1.5,1.00,USD,US,completed,2024-03-05 09:00:00
33,1,2024-03-05 08:00:00,14,104,1,1.00,DOLLAR,US,completed,2024-03-05 09:00:00
34,1,2024-03-05 08:00:00,14,104,3,2.005,USD,US,pending,2024-03-05 09:00:00
34,1,2024-03-05 08:00:00,14,104,3,2.005,USD,US,pending,2024-03-05 09:00:00
35,1,2024-03-05 08:00:00,14,104,x,2.00,USD,US,pending,2024-03-05 09:00:00
"""


def test_sound_rows_of_rejected_files_are_recovered_once(spark, scratch):
    feed, manifest = feed_frame(spark, [*FILES[1:], (4, FAULTY, T(2024, 3, 8, 1))])
    wh = Warehouse(spark, f"{scratch}/wh")
    found = recover_rejected(spark, feed, manifest, wh)
    assert sorted((r.batch_id, r.line_no, r.order_id, r.quantity) for r in found.collect()) == [(4, 2, 31, 1), (4, 6, 34, 3)]
    faults = {(r.line_no, r.fault) for r in wh.read("faulty_rows").where("batch_id = 4").collect()}
    assert faults == {(3, "country_missing"), (4, "quantity_not_whole"), (5, "currency_too_long"), (8, "quantity_missing")}
    assert {r.fault for r in wh.read("faulty_rows").where("batch_id = 3").collect()} == {"currency_missing"}
    assert sorted(r.batch_id for r in wh.read("recovered_files").collect()) == [3, 4]
    assert recover_rejected(spark, feed, manifest, wh).count() == 0 and wh.read("raw_orders").count() == 2


def test_files_are_committed_without_a_write_job_each(spark, scratch, monkeypatch):
    feed, manifest = feed_frame(spark, FILES)
    wh = Warehouse(spark, f"{scratch}/wh")
    written = []
    write_load = Warehouse.write_load
    monkeypatch.setattr(Warehouse, "write_load", lambda self, name, label, df: (written.append(label), write_load(self, name, label, df)))
    rows = ingest(spark, feed, manifest, wh)
    assert written == ["created"] and wh.read("raw_orders").count() == rows.count() > 0
    assert {r[0] for r in wh.loads("raw_orders").select("load_batch").distinct().collect()} == {"1", "2"}


def test_a_commit_record_takes_no_write_job(spark, scratch, monkeypatch):
    feed, manifest = feed_frame(spark, FILES)
    wh = Warehouse(spark, f"{scratch}/wh")
    appended = []
    append = Warehouse.append
    monkeypatch.setattr(Warehouse, "append", lambda self, name, df: (appended.append(name), append(self, name, df)))
    ingest(spark, feed, manifest, wh, run_id="first")
    ingest(spark, feed, manifest, wh, run_id="second")
    assert "load_log" not in appended
    logged = sorted((r.run_id, r.batch_id) for r in wh.read("load_log").collect())
    assert logged == [("first", 1), ("first", 2), ("second", 1), ("second", 2)]
    assert {r[0] for r in wh.loads("raw_orders").select("load_batch").distinct().collect()} == {"1", "2", "1-1", "2-1"}


def test_loads_are_written_where_their_rows_lie(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = spark.range(0, 8, 1, 2).selectExpr("id AS order_id", "'7' AS load_batch")
    written = spark.read.parquet(wh.prepare_loads("raw_orders", rows))
    assert written.count() == 8 and len(written.inputFiles()) == 2


def test_a_full_refresh_reads_the_written_completed_lines(spark, scratch):
    feed, manifest = feed_frame(spark, FILES)
    wh = Warehouse(spark, f"{scratch}/wh")
    ingest(spark, feed, manifest, wh)
    completed = orders_enriched(src_orders(wh.read("raw_orders"))).where("order_id = 3")
    versions = next_marts(spark, wh, full_refresh=True, completed=completed)
    fact = wh.read_version("fct_daily_sales", versions["fct_daily_sales"]).collect()
    assert [(r.sales_date, r.orders) for r in fact] == [(dt.date(2024, 3, 5), 1)]
