import datetime as dt
import decimal
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from batches import DIRTY, LATE, feed_frame
from ordermill.operators.cleaning import clean_orders
from ordermill.operators.contract import to_stored_types
from ordermill.operators.incremental import (
    backfill_days,
    delete_insert,
    full_refresh,
    high_water_mark,
    incremental_daily_sales,
)
from ordermill.operators.models import daily_sales, orders_enriched, src_orders
from ordermill.operators.reports import fact_drift, latest_days, reconcile_revenue
from ordermill.operators.sales import orders_forecast
from ordermill.plans.replay import replay_incremental_runs
from ordermill.schema import FACT_SCHEMA, ORDER_COLUMNS
from ordermill.sources.feed import parse_feed

D = dt.date
LANDED = dt.datetime(2024, 3, 6, 1, 0)


def _lines(spark, *files):
    feed, _ = feed_frame(spark, [(i + 1, text, LANDED) for i, text in enumerate(files)])
    return to_stored_types(clean_orders(parse_feed(feed)))


def _facts(df):
    return {r.sales_date: (r.orders, r.units_sold, float(r.gross_revenue)) for r in df.collect()}


def test_incremental_versus_full_refresh(spark):
    first = _lines(spark, DIRTY).drop("batch_id", "line_no")
    fact1 = full_refresh(src_orders(first))
    assert _facts(fact1) == {D(2024, 3, 1): (1, 3, 25.5), D(2024, 3, 3): (1, 3, 30.0), D(2024, 3, 5): (1, 4, 9.0)}
    both = first.unionByName(_lines(spark, LATE).drop("batch_id", "line_no"))
    enriched = orders_enriched(src_orders(both))
    inc = _facts(incremental_daily_sales(enriched, fact1))
    assert inc == {
        D(2024, 3, 1): (1, 3, 25.5),
        D(2024, 3, 3): (2, 5, 38.0),
        D(2024, 3, 5): (1, 8, 18.0),
        D(2024, 3, 6): (1, 5, 5.5),
    }
    full = _facts(full_refresh(enriched))
    assert full == {**inc, D(2024, 3, 2): (1, 1, 7.0)}
    recon = reconcile_revenue(incremental_daily_sales(enriched, fact1), enriched, D(2024, 3, 8))
    assert [(r.sales_date, r.fact_revenue, r.difference) for r in recon.collect()] == [(D(2024, 3, 2), None, None)]


def test_empty_fact_gives_full_refresh(spark):
    lines = _lines(spark, DIRTY, LATE).drop("batch_id", "line_no")
    empty = spark.createDataFrame([], FACT_SCHEMA)
    assert _facts(incremental_daily_sales(lines, empty)) == _facts(full_refresh(lines))
    assert high_water_mark(empty).first()[0] == D(1900, 1, 1)


def test_delete_insert_drops_all_copies_and_keeps_null_days(spark):
    target = spark.createDataFrame(
        [(D(2024, 1, 1), 1, 1, decimal.Decimal("1.00")), (D(2024, 1, 1), 2, 2, decimal.Decimal("2.00")),
         (None, 3, 3, decimal.Decimal("3.00")), (D(2024, 1, 2), 4, 4, decimal.Decimal("4.00"))],
        FACT_SCHEMA,
    )
    delta = spark.createDataFrame([(D(2024, 1, 1), 9, 9, decimal.Decimal("9.00"))], FACT_SCHEMA)
    got = sorted((str(r.sales_date), r.orders) for r in delete_insert(target, delta).collect())
    assert got == [("2024-01-01", 9), ("2024-01-02", 4), ("None", 3)]


def test_backfill_drops_emptied_days(spark):
    lines = _lines(spark, DIRTY).drop("batch_id", "line_no")
    stored = spark.createDataFrame(
        [(D(2024, 3, 2), 7, 7, decimal.Decimal("7.00")), (D(2024, 3, 9), 1, 1, decimal.Decimal("1.00"))], FACT_SCHEMA
    )
    got = _facts(backfill_days(lines, stored, D(2024, 3, 1), D(2024, 3, 4)))
    assert got == {D(2024, 3, 1): (1, 3, 25.5), D(2024, 3, 3): (1, 3, 30.0), D(2024, 3, 9): (1, 1, 1.0)}


def test_latest_days_puts_null_first(spark):
    fact = spark.createDataFrame(
        [(D(2024, 1, d), 1, 1, decimal.Decimal("1.00")) for d in range(1, 15)] + [(None, 1, 1, decimal.Decimal("1.00"))],
        FACT_SCHEMA,
    )
    days = [r.sales_date for r in latest_days(fact).collect()]
    assert days[0] is None and days[1] == D(2024, 1, 14) and len(days) == 10


def _brute_force_replay(spark, stored_lines, stored_fact, files):
    lines, fact = stored_lines, stored_fact
    for rows in files:
        lines = lines.unionByName(rows)
        fact = spark.createDataFrame(incremental_daily_sales(lines, fact).collect(), FACT_SCHEMA)
    return fact


def test_replay_equals_file_by_file_loop(spark):
    texts = [DIRTY, LATE,
             "30,1,2024-03-01 10:00:00,10,100,1,2.00,USD,US,completed,2024-03-08 00:00:00\n"
             "31,1,2024-03-09 10:00:00,10,100,1,2.00,USD,US,completed,2024-03-09 00:00:00",
             "32,1,2024-03-07 10:00:00,10,100,3,2.00,USD,US,completed,2024-03-10 00:00:00\n"
             "33,1,2024-03-12 10:00:00,10,100,1,2.00,USD,US,pending,2024-03-12 00:00:00"]
    appended = _lines(spark, *texts).select("batch_id", *ORDER_COLUMNS)
    stored_lines = appended.where("batch_id = 1").drop("batch_id")
    stored_fact = full_refresh(stored_lines).where(F.col("sales_date") < F.lit(D(2024, 3, 5)))
    later = appended.where("batch_id > 1")
    order = [2, 3, 4]
    got = replay_incremental_runs(stored_lines, stored_fact, later, order)
    files = [later.where(F.col("batch_id") == b).drop("batch_id") for b in order]
    want = _brute_force_replay(spark, stored_lines, stored_fact, files)
    assert _facts(got) == _facts(want)
    assert fact_drift(got, want).count() == 0


def test_replay_with_empty_fact_and_no_files(spark):
    lines = _lines(spark, DIRTY).drop("batch_id", "line_no")
    empty = spark.createDataFrame([], FACT_SCHEMA)
    assert replay_incremental_runs(lines, empty, lines.limit(0).withColumn("batch_id", F.lit(1)), []).count() == 0


def test_daily_sales_sums_exactly(spark):
    lines = _lines(spark, DIRTY).drop("batch_id", "line_no")
    row = daily_sales(lines.where("order_id = 1")).first()
    assert row.gross_revenue == decimal.Decimal("25.50") and row.units_sold == 3 and row.orders == 1


def test_replay_over_stored_tables_equals_loop(spark, data_root):
    import os

    from ordermill.plans.ingest import accepted_rows, checked_files
    from ordermill.plans.tables import read_table

    folder = os.path.join(data_root, "sf0.001")
    feed, batches = read_table(spark, folder, "order_feed"), read_table(spark, folder, "feed_batches")
    _, clean, outcomes = checked_files(feed, batches)
    appended = spark.createDataFrame(accepted_rows(clean, outcomes).collect(), accepted_rows(clean, outcomes).schema)
    loaded = {r.batch_id for r in outcomes.where("outcome = 'loaded'").collect()}
    order = [r.batch_id for r in batches.orderBy("landed_at", "batch_id").collect() if r.batch_id in loaded]
    raw = read_table(spark, folder, "raw_orders")
    fact = read_table(spark, folder, "fct_daily_sales")
    got = replay_incremental_runs(raw, fact, appended, order)
    files = [appended.where(F.col("batch_id") == b).select(*ORDER_COLUMNS) for b in order]
    want = _brute_force_replay(spark, raw.select(*ORDER_COLUMNS), spark.createDataFrame(fact.collect(), FACT_SCHEMA), files)
    assert fact_drift(got, want).count() == 0 and got.count() == want.count()


line = st.tuples(st.integers(1, 6), st.integers(1, 12), st.sampled_from(["completed", "completed", "pending"]), st.integers(1, 3))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(line, min_size=1, max_size=4), min_size=1, max_size=4), st.integers(0, 12))
def test_replay_equals_loop_on_random_files(spark, files, stored_days):
    def typed(rows, batch):
        return [
            (batch, oid, 1, dt.datetime(2024, 3, day, 10), 10, 100, qty, decimal.Decimal("2.50"), "USD", "US", status, dt.datetime(2024, 3, day, 11))
            for oid, day, status, qty in rows
        ]

    schema = "batch_id bigint, " + ", ".join(
        f"{c} {t}" for c, t in [
            ("order_id", "bigint"), ("order_line_id", "bigint"), ("order_ts", "timestamp_ntz"), ("customer_id", "bigint"),
            ("product_id", "bigint"), ("quantity", "int"), ("unit_price", "decimal(12,2)"), ("currency", "string"),
            ("country", "string"), ("status", "string"), ("updated_at", "timestamp_ntz"),
        ]
    )
    stored_lines = spark.createDataFrame(typed([(1, 2, "completed", 1), (2, 5, "completed", 2)], 0), schema).drop("batch_id")
    stored_fact = full_refresh(stored_lines).where(F.col("sales_date") <= F.lit(D(2024, 3, 1) + dt.timedelta(days=stored_days)))
    stored_fact = spark.createDataFrame(stored_fact.collect(), FACT_SCHEMA)
    appended = spark.createDataFrame([r for i, f in enumerate(files) for r in typed(f, i + 1)], schema)
    order = list(range(1, len(files) + 1))
    got = replay_incremental_runs(stored_lines, stored_fact, appended, order)
    want = _brute_force_replay(spark, stored_lines, stored_fact, [appended.where(F.col("batch_id") == b).drop("batch_id") for b in order])
    assert _facts(got) == _facts(want)


def test_forecast_beats_repeating_the_last_week(spark):
    # Made-up orders: more on two days of each week, with noise, for a country with gaps and one without a name.
    draw, start, number, rows = random.Random(3), dt.datetime(2026, 1, 1), 0, []
    for day in range(70):
        for country in ("NL", None):
            for _ in range((60 if day % 7 > 4 else 20) + draw.randint(-12, 12) if country or day % 3 else 0):
                number += 1
                rows.append((number, start + dt.timedelta(day), country))
    as_of = dt.date(2026, 3, 11)
    found = orders_forecast(spark.createDataFrame(rows, "order_id long, order_ts timestamp_ntz, country string"), as_of).collect()
    assert len(found) == 56 and all(r["forecast"] >= 0 and (r["actual"] is None) == (not r["is_test"]) for r in found)
    counts = Counter((c, t.date()) for _, t, c in rows)
    tested = [r for r in found if r["is_test"]]
    assert all(r["actual"] == counts[r["country"], r["sales_date"]] for r in tested)
    first = min(r["sales_date"] for r in tested)
    repeated = lambda r: counts[r["country"], first - dt.timedelta(7 - (r["sales_date"] - first).days % 7)]
    assert sum(abs(r["forecast"] - r["actual"]) for r in tested) < sum(abs(repeated(r) - r["actual"]) for r in tested)
