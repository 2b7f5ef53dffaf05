"""Replaced tables wherever a run stops, and the jobs that build on that."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from batches import DIRTY, LATE, feed_frame
from ordermill.operators.history import customer_attributes, history_integrity, rebuild_history, scd2_initial, scd2_merge
from ordermill.plans import marts
from ordermill.plans.enriched import append_enriched
from ordermill.plans.ingest import ingest
from ordermill.schema import FACT_SCHEMA, HISTORY_SCHEMA, ORDER_SCHEMA
from ordermill.sources.warehouse import Warehouse, bulk_append

T = dt.datetime
FILES = [(1, DIRTY, T(2024, 3, 6, 1)), (2, LATE, T(2024, 3, 7, 1))]


def fact(spark, *orders):
    """A fact with one day per number of orders, over three months."""
    return spark.createDataFrame([(dt.date(2024, 1 + i % 3, 1 + i), n, n, Decimal(n)) for i, n in enumerate(orders)], FACT_SCHEMA)


def totals(df):
    return sorted(r["orders"] for r in df.collect())


@pytest.mark.parametrize("step", ["write_version", "_add_state"])
@pytest.mark.parametrize("has_seed", [True, False])
def test_a_stop_at_any_point_leaves_the_old_state_or_the_new(spark, scratch, monkeypatch, step, has_seed):
    fact(spark, 1, 2).write.parquet(f"{scratch}/seed")
    wh = Warehouse(spark, f"{scratch}/wh", {"fct_daily_sales": f"{scratch}/seed"} if has_seed else {})
    whole = getattr(Warehouse, step)

    def stop_before(*args, **kwargs):
        raise InterruptedError

    def stop_after(*args, **kwargs):
        whole(*args, **kwargs)
        raise InterruptedError

    before = [1, 2] if has_seed else None
    for orders in ([3], [4, 5]):
        for stop in (stop_before, stop_after):
            with monkeypatch.context() as m:
                m.setattr(Warehouse, step, stop)
                with pytest.raises(InterruptedError):
                    wh.replace("fct_daily_sales", fact(spark, *orders))
            found = Warehouse(spark, f"{scratch}/wh", wh.seeds).read("fct_daily_sales")
            published = step == "_add_state" and stop is stop_after
            assert (totals(found) if found else None) == (orders if published else before)
        assert totals(wh.replace("fct_daily_sales", fact(spark, *orders))) == orders
        before = orders


def test_tables_are_published_and_taken_back_together(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    for n in (1, 2, 3):
        versions = {name: wh.write_version(name, spark.range(n)) for name in ("a", "b")}
        assert not wh.exists("a") or wh.read("a").count() == wh.read("b").count() == n - 1
        wh.publish(versions)
    assert len(os.listdir(f"{scratch}/wh/a")) == 2  # the current version and the one before
    wh.restore()
    assert wh.read("a").count() == wh.read("b").count() == 2


def test_months_without_rows_vanish_and_others_stay(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.replace("fct_daily_sales", fact(spark, 1, 2, 3).union(spark.createDataFrame([(None, 9, 9, None)], FACT_SCHEMA)))
    kept = [f for f in wh.read("fct_daily_sales").inputFiles() if "2024-02" not in f]
    changed = F.col("sales_date").between(dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    after = wh.replace("fct_daily_sales", wh.read("fct_daily_sales").where(~F.coalesce(changed, F.lit(False))), rewrite_only=changed)
    assert totals(after) == [1, 3, 9] and sorted(after.inputFiles()) == sorted(kept)


def test_columns_of_a_stored_table_are_brought_up_to_date(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    older = fact(spark, 1, 2).select("sales_date", F.col("orders").cast("string").alias("orders"), "gross_revenue", F.lit("x").alias("note"))
    older.write.parquet(f"{scratch}/older")
    wh.seeds["fct_daily_sales"] = f"{scratch}/older"
    assert wh.sync_columns("fct_daily_sales", FACT_SCHEMA) == ["added units_sold", "dropped note", "changed orders from string to bigint"]
    rows = wh.read("fct_daily_sales")
    assert rows.schema == FACT_SCHEMA and totals(rows) == [1, 2] and rows.where("units_sold IS NULL").count() == 2
    assert wh.sync_columns("fct_daily_sales", FACT_SCHEMA) == []


def test_a_failed_run_returns_its_rows_and_stays_failed(spark, scratch):
    feed, manifest = feed_frame(spark, FILES)
    wh = Warehouse(spark, f"{scratch}/wh")
    late = marts.nightly_run(spark, feed, manifest, wh, dt.date(2024, 5, 1), fail_on_check=False)
    assert late.count() > 0
    marts.nightly_run(spark, feed, manifest, wh, dt.date(2024, 3, 7), full_refresh=True)
    statuses = wh.read("run_status").orderBy("ended_at").select("job", "status", "failed_check").collect()
    assert [tuple(s) for s in statuses] == [("nightly_run", "failed", "freshness"), ("nightly_run", "succeeded", None)]


def test_enriched_lines_grow_by_new_loads_only(spark, scratch):
    feed, manifest = feed_frame(spark, FILES)
    wh = Warehouse(spark, f"{scratch}/wh")
    ingest(spark, feed.where("batch_id = 1"), manifest.where("batch_id = 1"), wh)
    first = append_enriched(wh).inputFiles()
    ingest(spark, feed, manifest, wh, resume=True)
    both = append_enriched(wh)
    assert set(first) < set(both.inputFiles())
    rebuilt = marts.orders_enriched(marts.src_orders(wh.read("raw_orders")))
    assert sorted(both.select(rebuilt.columns).collect()) == sorted(rebuilt.collect())
    assert sorted(append_enriched(wh).inputFiles()) == sorted(both.inputFiles())
    # An amount that does not fit fails the run and adds nothing.
    huge = wh.read("raw_orders").limit(1).withColumn("quantity", F.lit(2_000_000_000)).withColumn("unit_price", F.lit(9_999_999).cast("decimal(12,2)")).withColumn("status", F.lit("completed"))
    bulk_append(wh, huge)
    with pytest.raises(Exception, match="does not fit"):
        append_enriched(wh)
    assert wh.read("enriched_lines").count() == both.count()


def test_each_warehouse_has_a_lasting_view_that_grows(spark, scratch):
    feed, manifest = feed_frame(spark, FILES)
    one, two = (Warehouse(spark, f"{scratch}/{n}") for n in ("one", "two"))
    views = [marts.publish_staging(wh) for wh in (one, two)]
    ingest(spark, feed, manifest, one)
    other = spark.newSession()
    assert other.table(views[0]).count() == one.read("raw_orders").count() > 0 == other.table(views[1]).count()
    assert marts.publish_staging(one) == views[0] and other.table(views[0]).dtypes == [(f.name, f.dataType.simpleString()) for f in ORDER_SCHEMA]


def test_rebuilt_history_equals_merging_one_time_after_another(spark):
    # Made-up lines: a busy customer over three days, ties, copies, and a line without a customer.
    lines = [(1 if i % 3 else 2, "DE" if i % 2 else None, f"s{i % 4}", T(2024, 3, 1 + i % 3, i % 5)) for i in range(40)] + [(None, "FR", "x", T(2024, 3, 1))]
    src = spark.createDataFrame(lines, "customer_id long, country string, status string, updated_at timestamp_ntz")
    rebuilt = rebuild_history(src)
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for at in sorted({r[3] for r in lines}):
        step = scd2_merge(history, customer_attributes(src.where(F.col("updated_at") == F.lit(at).cast("timestamp_ntz"))))
        history = spark.createDataFrame(step.collect(), HISTORY_SCHEMA)
    key = lambda r: (r["customer_id"], r["updated_at"])
    assert sorted(rebuilt.collect(), key=key) == sorted(history.collect(), key=key)
    assert history_integrity(rebuilt).count() == 0
    assert sorted(rebuilt.where("valid_to IS NULL").collect(), key=key) == sorted(scd2_initial(customer_attributes(src)).collect(), key=key)


def test_a_merge_reads_its_source_once(spark, scratch):
    src = spark.createDataFrame([(1, "DE", "x", T(2024, 3, 1))], "customer_id long, country string, status string, updated_at timestamp_ntz")
    src.write.parquet(f"{scratch}/lines")
    merged = scd2_merge(spark.createDataFrame([], HISTORY_SCHEMA), customer_attributes(spark.read.parquet(f"{scratch}/lines")))
    plan = merged._sc._jvm.PythonSQLUtils.explainString(merged._jdf.queryExecution(), "simple")
    assert plan.count("FileScan") == 1
