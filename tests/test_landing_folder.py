"""Ingest from a folder of CSV files; their rows are made up for the tests."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from batches import HEADER
from ordermill.plans.ingest import ingest_csv_folder
from ordermill.sources.fallback import read_source
from ordermill.sources.synthetic import synthetic_orders
from ordermill.sources.warehouse import Warehouse

LINE = "{0},1,2024-03-01 09:00:00,10,100,2,10.00,USD,{1},completed,2024-03-01 10:00:00"


def codes(spark):
    return spark.createDataFrame([("US", "USD"), ("DE", "EUR")], "country string, currency string")


def test_every_file_has_its_own_outcome(spark, scratch):
    os.makedirs(f"{scratch}/in")
    swapped = ",".join([*reversed(HEADER.split(",")), "extra"])
    files = {
        "orders_1.csv": [HEADER, LINE.format(1, '"two\nlines, ""quoted"""'), LINE.format(2, "NA"), LINE.format(3, " DE ")],
        "2.csv": [swapped, ",".join([*reversed(LINE.format(4, "FR").split(",")), "more"])],
        "3.csv": [HEADER.replace(",currency", ""), LINE.format(5, "FR").replace(",USD", "")],
        "4.csv": [HEADER, LINE.format(6, "FR").replace("10.00", '"12,50"')],
        "5.csv": [HEADER],
    }
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(("\r\n" if name == "2.csv" else "\n").join(lines) + "\n")
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = ingest_csv_folder(spark, f"{scratch}/in", wh, codes(spark)).collect()
    assert {(r["batch_id"], r["order_id"]): r["country"] for r in rows} == {(1, 1): 'two\nlines, "quoted"', (1, 2): "NA", (1, 3): " DE ", (2, 4): "FR"}
    outcomes = {r["batch_id"]: r["outcome"] for r in wh.read("file_report").collect()}
    assert {b: o for b, o in outcomes.items() if b != 5} == {1: "loaded", 2: "loaded", 3: "missing_columns", 4: "bad_number"}
    assert wh.read("raw_orders").count() == 4


def test_a_missing_folder_gives_a_synthetic_batch(spark, scratch):
    loaded = ingest_csv_folder(spark, f"{scratch}/none", Warehouse(spark, f"{scratch}/wh"), codes(spark))
    # Copies are dropped again by cleaning.
    assert 4990 <= loaded.count() <= 5000
    os.makedirs(f"{scratch}/in/batch_id=1")
    with open(f"{scratch}/in/batch_id=1/f.csv", "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + LINE.format(1, "DE") + "\n")
    assert read_source(spark, f"{scratch}/in", codes(spark)).dtypes == read_source(spark, f"{scratch}/none", codes(spark)).dtypes


def test_prices_keep_their_mean_and_deviation_at_any_size(spark):
    n = 3_000_000
    lines = synthetic_orders(spark, codes(spark), n, end=dt.datetime(2026, 5, 1))
    mean, deviation = lines.agg(F.avg("unit_price").cast("double"), F.stddev("unit_price")).first()
    assert abs(mean - 40) < 3 * 15 / math.sqrt(n) and abs(deviation - 15) < 3 * 15 / math.sqrt(2 * n)
