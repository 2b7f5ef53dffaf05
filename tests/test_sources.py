import contextlib
import datetime as dt
import io
import math
import os

from pyspark.sql import functions as F

from ordermill.schema import ORDER_COLUMNS, ORDER_SCHEMA
from ordermill.sources.csv import read_csv, read_order_csv, write_csv
from ordermill.sources.layout import clustered_write, read_clustered
from ordermill.sources.synthetic import file_positions, inject_duplicates, synthetic_orders
from ordermill.sources.warehouse import Warehouse, bulk_append

END = dt.datetime(2026, 5, 1, 12, 0, 0)


def _codes(spark):
    pairs = [("US", "USD"), ("CA", "CAD"), ("GB", "GBP"), ("DE", "EUR"), ("FR", "EUR"), ("IN", "INR"), ("AU", "AUD")]
    return spark.createDataFrame(pairs, "country string, currency string")


def test_synthetic_orders_bounds_and_frequencies(spark):
    n = 20000
    df = synthetic_orders(spark, _codes(spark), n_rows=n, end=END)
    s = df.agg(
        F.count("*").alias("n"), F.min("order_id").alias("a"), F.max("order_id").alias("b"),
        F.min("order_ts").alias("t0"), F.max("order_ts").alias("t1"), F.min("unit_price").alias("p0"),
        F.avg(F.col("unit_price").cast("double")).alias("mean"), F.stddev(F.col("unit_price").cast("double")).alias("sd"),
        F.avg((F.col("status") == "completed").cast("int")).alias("done"),
        F.min("quantity").alias("q0"), F.max("quantity").alias("q1"),
        F.count_distinct("updated_at").alias("versions"),
    ).first()
    assert s.n == n and 10_000_000 <= s.a and s.b <= 99_999_998
    assert END - dt.timedelta(days=60) <= s.t0 and s.t1 < END
    assert float(s.p0) >= 1.0 and s.q0 == 1 and s.q1 == 7 and s.versions == 1
    assert abs(s.mean - 40) < 3 * 15 / math.sqrt(n)
    assert abs(s.done - 0.85) < 3 * math.sqrt(0.85 * 0.15 / n)
    pairs = {(r.country, r.currency) for r in df.select("country", "currency").distinct().collect()}
    assert pairs == {(r.country, r.currency) for r in _codes(spark).collect()}


def test_synthetic_orders_independent_of_partitioning(spark):
    a = synthetic_orders(spark, _codes(spark), n_rows=500, end=END)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    b = synthetic_orders(spark, _codes(spark), n_rows=500, end=END)
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert sorted(a.collect()) == sorted(b.collect())


def test_inject_duplicates(spark, scratch):
    base = synthetic_orders(spark, _codes(spark), n_rows=20000, end=END)
    # Repeated rows, each of which may be drawn on its own.
    base.unionByName(base.limit(100)).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    out = inject_duplicates(file_positions(lines))
    n = lines.count()
    extra = out.count() - n
    assert abs(extra - 0.01 * n) < 3 * math.sqrt(n * 0.01 * 0.99)
    counts_in = {tuple(r[:-1]): r[-1] for r in lines.groupBy(*lines.columns).count().collect()}
    counts_out = {tuple(r[:-1]): r[-1] for r in out.groupBy(*lines.columns).count().collect()}
    assert all(counts_in[k] <= v <= 2 * counts_in[k] for k, v in counts_out.items())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    again = inject_duplicates(file_positions(spark.read.parquet(f"{scratch}/lines")))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(again.collect()) == sorted(out.collect())


def test_csv_round_trip_keeps_values(spark, scratch):
    # Made-up rows with text that needs quoting.
    rows = [
        (1, 1, dt.datetime(2026, 4, 1, 10, 0, 0, 123456), None, 5, 2, None, 'U"S', "Côte d'Ivoire, Abidjan", " completed ", dt.datetime(2026, 4, 1, 11)),
        (2, 1, dt.datetime(2026, 4, 1), 7, None, None, None, None, "", "pending", dt.datetime(2026, 4, 2, 0, 0, 0, 1)),
    ]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    write_csv(df, f"{scratch}/csv")
    assert sorted(read_csv(spark, f"{scratch}/csv").collect()) == sorted(df.collect())


def test_read_order_csv_binds_by_header_and_numbers_lines(spark, scratch):
    os.makedirs(f"{scratch}/in/batch_id=7")
    os.makedirs(f"{scratch}/in/batch_id=8")
    lines = ["unit_price,quantity,order_id,order_line_id,order_ts,customer_id,product_id,country,status,updated_at,extra"]
    for i in range(2000):
        lines.append(f'{i}.50,{i % 7},{i},1,2026-04-01 10:00:00,NA,x{i},"a, b",completed , 2026-04-01 11:00:00,z')
    with open(f"{scratch}/in/batch_id=7/f.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(f"{scratch}/in/batch_id=8/g.csv", "w", encoding="utf-8") as fh:
        fh.write("order_id,quantity\n5,NaN\n6,\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    got = read_order_csv(spark, f"{scratch}/in")
    rows = {(r.batch_id, r.line_no): r for r in got.collect()}
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 2002
    r = rows[(7, 1001)]
    assert (r.order_id, r.unit_price, r.quantity, r.customer_id, r.product_id) == (999, 999.5, 999 % 7, None, None)
    assert (r.country, r.status, r.updated_at, r.currency) == ("a, b", "completed ", " 2026-04-01 11:00:00", None)
    assert rows[(8, 2)].quantity != rows[(8, 2)].quantity and rows[(8, 3)].quantity is None


def test_clustered_layout_prunes_days(spark, scratch):
    df = synthetic_orders(spark, _codes(spark), n_rows=2000, end=END).withColumn(
        "updated_at", F.timestamp_add("SECOND", (F.col("order_id") % 864000).cast("int"), F.lit(dt.datetime(2026, 4, 1)).cast("timestamp_ntz"))
    )
    clustered_write(df, f"{scratch}/c")
    assert sorted(read_clustered(spark, f"{scratch}/c").collect()) == sorted(df.collect())
    start, end = dt.datetime(2026, 4, 3), dt.datetime(2026, 4, 5)
    part = read_clustered(spark, f"{scratch}/c", start, end)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        part.explain("formatted")
    assert "PartitionFilters: [isnotnull(updated_day" in plan.getvalue()
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan.getvalue()
    want = df.where((F.col("updated_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("updated_at") < F.lit(end).cast("timestamp_ntz")))
    assert sorted(part.collect()) == sorted(want.collect())


def test_bulk_append_is_all_or_nothing(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    batch = synthetic_orders(spark, _codes(spark), n_rows=100, end=END)
    assert bulk_append(wh, batch).count() == 100
    assert bulk_append(wh, batch).count() == 200
    bad = batch.withColumn("currency", F.when(F.col("order_id") % 2 == 0, F.lit("EURO")).otherwise(F.col("currency")))
    try:
        bulk_append(wh, bad)
        raised = False
    except Exception:
        raised = True
    assert raised and wh.read("raw_orders").count() == 200


def test_source_falls_back_to_generated_batch(spark, scratch):
    from ordermill.operators.contract import MissingColumns, require_columns
    from ordermill.sources.fallback import read_source

    df = read_source(spark, f"{scratch}/absent", _codes(spark), rows=3000, end=END)
    n = df.count()
    assert 3000 < n < 3000 + 3000 * 0.01 + 3 * math.sqrt(3000 * 0.01)
    assert require_columns(df) is df
    try:
        require_columns(df.drop("currency", "status"))
        raised = ""
    except MissingColumns as e:
        raised = str(e)
    assert raised == "missing expected columns: currency, status"


def test_written_csv_files_have_a_bounded_size(spark, scratch, monkeypatch):
    from ordermill.sources import csv

    monkeypatch.setattr(csv, "FILE_ROWS", 10)
    csv.write_csv(spark.range(0, 35, 1, 1), f"{scratch}/csv")
    back = spark.read.option("header", "true").csv(f"{scratch}/csv")
    assert len(back.inputFiles()) == 4 and sorted(int(r.id) for r in back.collect()) == list(range(35))


def test_read_order_csv_leaves_lines_where_they_are_read(spark, scratch):
    os.makedirs(f"{scratch}/in/batch_id=1")
    with open(f"{scratch}/in/batch_id=1/orders.csv", "w", encoding="utf-8") as f:
        f.write(",".join(ORDER_COLUMNS) + "\n1,1,,,,,,,,,\n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_order_csv(spark, f"{scratch}/in")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
