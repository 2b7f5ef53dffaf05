"""Completed lines kept current load by load.

``enriched_lines`` holds every stored completed line with its amount, in one
folder per load like the order lines themselves. A run adds the folders of
loads that ``enriched_loads`` does not list yet and reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.models import orders_enriched, src_orders
from ordermill.sources.warehouse import LOAD_FOLDER, Warehouse, read_parquet_or_none

STORED = "stored"


def append_enriched(warehouse: Warehouse) -> DataFrame:
    """Append the completed lines of loads not added yet and return the table.

    All new folders come from one write job, so an amount that does not fit
    leaves the table as it was. A run that stops before its loads are listed
    writes the same folders again. Rows added earlier never change."""
    spark = warehouse.spark
    has_loads = read_parquet_or_none(spark, warehouse.path("raw_orders")) is not None
    # One label per landed file or append.
    labels = {r[0] for r in warehouse.loads("raw_orders").select(LOAD_FOLDER).distinct().collect()} if has_loads else set()
    if "raw_orders" in warehouse.seeds:
        labels.add(STORED)
    added = warehouse.read("enriched_loads")
    new = sorted(labels - {r[0] for r in added.collect()} if added is not None else labels)
    if new:
        rows = warehouse.loads("raw_orders").where(F.col(LOAD_FOLDER).isin(new)) if has_loads else None
        if STORED in new:
            stored = spark.read.parquet(warehouse.seeds["raw_orders"]).withColumn(LOAD_FOLDER, F.lit(STORED))
            rows = stored if rows is None else stored.unionByName(rows)
        enriched = orders_enriched(src_orders(rows, LOAD_FOLDER))
        enriched.write.partitionBy(LOAD_FOLDER).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(warehouse.path("enriched_lines"))
        warehouse.append("enriched_loads", spark.createDataFrame([(n,) for n in new], "load string"))
    return warehouse.read("enriched_lines")
