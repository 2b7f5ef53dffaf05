"""Empty tables, re-sent loads and odd values; all rows are made up for the tests."""

import datetime as dt
import glob
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ordermill.operators.contract import unstorable
from ordermill.operators.incremental import full_refresh, incremental_daily_sales
from ordermill.plans.replay import replay_incremental_runs
from ordermill.schema import FACT_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from ordermill.sources.csv import read_csv, write_csv
from ordermill.sources.feed import bad_number
from ordermill.sources.layout import clustered_write
from ordermill.sources.warehouse import Warehouse


def line(day, **changes):
    row = {"order_id": 1, "order_line_id": 1, "order_ts": day, "customer_id": 1, "product_id": 1, "quantity": 2, "unit_price": Decimal("3.50")}
    return tuple((row | {"currency": "EUR", "country": "DE", "status": "completed", "updated_at": day} | changes)[c] for c in ORDER_COLUMNS)


def test_an_emptied_fact_reads_back_empty(spark, scratch):
    seed = f"{scratch}/seed"
    spark.createDataFrame([(dt.date(2026, 3, 1), 1, 2, None)], FACT_SCHEMA).write.parquet(seed)
    warehouse = Warehouse(spark, f"{scratch}/warehouse", {"fct_daily_sales": seed})
    assert warehouse.replace("fct_daily_sales", spark.createDataFrame([], FACT_SCHEMA)).count() == 0
    assert warehouse.exists("fct_daily_sales")


def test_an_empty_fact_counts_every_line(spark):
    lines = spark.createDataFrame([line(dt.datetime(1899, 1, 1))], ORDER_SCHEMA)
    assert incremental_daily_sales(lines, spark.createDataFrame([], FACT_SCHEMA)).collect() == full_refresh(lines).collect() != []


def test_clustered_files_are_sorted(spark, scratch):
    times = [dt.datetime(2026, 3, 1 + i % 3, i * 7 % 24, i % 60) for i in range(500)]
    clustered_write(spark.createDataFrame([line(t) for t in times], ORDER_SCHEMA), f"{scratch}/lines", partitions=2)
    files = glob.glob(f"{scratch}/lines/*/*.parquet")
    assert files
    for path in files:
        read = pq.ParquetFile(path).read().column("updated_at").to_pylist()
        assert read == sorted(read)


def test_empty_amounts_are_no_bad_numbers_and_huge_prices_cannot_be_stored(spark):
    texts = spark.createDataFrame([("", "1"), ("x", "1"), (None, None)], "quantity string, unit_price string")
    assert [r[0] for r in texts.select(bad_number()).collect()] == [False, True, False]
    rows = spark.createDataFrame([(1.0, 9_999_999_999.99), (1.0, 1e10)], "quantity double, unit_price double")
    rows = rows.select("*", *[F.lit("x").alias(c) for c in ("currency", "country", "status")])
    assert [r[0] for r in rows.select(unstorable()).collect()] == [False, True]


def test_quotes_and_line_breaks_survive_csv(spark, scratch):
    rows = spark.createDataFrame([line(dt.datetime(2026, 3, 1), country='a "b"\nc')], ORDER_SCHEMA)
    write_csv(rows, f"{scratch}/csv")
    assert read_csv(spark, f"{scratch}/csv").collect() == rows.collect()


def test_a_replay_over_an_empty_fact_counts_every_line(spark):
    old, new = [spark.createDataFrame([line(dt.datetime(y, 1, 1))], ORDER_SCHEMA) for y in (1899, 2024)]
    fact = replay_incremental_runs(old, spark.createDataFrame([], FACT_SCHEMA), new.withColumn("batch_id", F.lit(1).cast("long")), [1])
    assert sorted(r["sales_date"].year for r in fact.collect()) == [1899, 2024]
