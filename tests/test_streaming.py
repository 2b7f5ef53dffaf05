import datetime as dt

from pyspark.sql import functions as F

from batches import DIRTY, HEADER, LATE, feed_frame
from ordermill.operators.history import scd2_initial, scd2_merge
from ordermill.operators.sequential import history_file_by_file
from ordermill.plans.ingest import accepted_rows, checked_files
from ordermill.operators.models import src_orders
from ordermill.operators.history import customer_attributes
from ordermill.schema import HISTORY_SCHEMA, ORDER_COLUMNS

T = dt.datetime
EXTRA = (
    "1,1,2024-03-01 09:00:00,10,100,2,10.00,USD,US,completed,2024-03-09 10:00:00\n"
    "40,1,2024-03-10 09:00:00,16,100,2,3.00,USD,US,completed,2024-03-10 10:00:00\n"
    "41,1,2024-03-02 09:00:00,16,100,2,3.00,USD,US,completed,2024-03-10 10:00:00"
)
FILES = [
    (1, DIRTY, T(2024, 3, 6, 1)),
    (2, LATE, T(2024, 3, 7, 1)),
    (3, DIRTY, T(2024, 3, 8, 1), HEADER.replace(",currency", "")),
    (4, EXTRA, T(2024, 3, 10, 11)),
]


def _land(spark, root, files):
    feed, manifest = feed_frame(spark, FILES)
    for f in files:
        feed.where(F.col("batch_id") == f).drop("batch_id").coalesce(1).write.mode("overwrite").parquet(f"{root}/landing/batch_id={f}")
    return manifest, feed


def test_file_by_file_history_equals_repeated_merges(spark):
    feed, manifest = feed_frame(spark, FILES)
    _, clean, outcomes = checked_files(feed, manifest)
    rows = accepted_rows(clean, outcomes).join(manifest.select("batch_id", "landed_at"), "batch_id")
    start = scd2_initial(customer_attributes(src_orders(rows.where("batch_id = 1").select(*ORDER_COLUMNS))))
    start = spark.createDataFrame(start.collect(), HISTORY_SCHEMA)
    later = rows.where("batch_id > 1")
    got = history_file_by_file(start, later, F.struct("landed_at", "batch_id"))
    want = start
    for b in (2, 4):
        source = customer_attributes(src_orders(later.where(F.col("batch_id") == b).select(*ORDER_COLUMNS)))
        want = spark.createDataFrame(scd2_merge(want, source).collect(), HISTORY_SCHEMA)
    assert sorted(got.collect()) == sorted(want.collect())
