"""Copying order lines to and from an external SQL database over JDBC.

Writes go in batches from every task; reads are split on a numeric id range
so that each task fetches one slice. The database must be reachable from
every executor. Zone-less timestamps are read back as timestamp_ntz.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schema import ORDER_SCHEMA

# Column types of the external table.
ORDER_TABLE_TYPES = (
    "order_id BIGINT, order_line_id BIGINT, order_ts TIMESTAMP, customer_id BIGINT, product_id BIGINT, "
    "quantity INTEGER, unit_price DECIMAL(12,2), currency VARCHAR(3), country VARCHAR(64), status VARCHAR(16), "
    "updated_at TIMESTAMP"
)


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, mode: str = "append", batchsize: int = 10000
) -> None:
    (
        df.select(*ORDER_SCHEMA.fieldNames())
        .write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batchsize), createTableColumnTypes=ORDER_TABLE_TYPES, **dict(properties or {}))
        .mode(mode)
        .save()
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str = "order_id",
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table`` split on ``partition_column``: one small bounds query,
    then ``num_partitions`` parallel slice queries."""
    opts = dict(url=url, preferTimestampNTZ="true", **dict(properties or {}))
    bounds = (
        spark.read.format("jdbc")
        .options(query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}", **opts)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(dbtable=table, **opts)
    if bounds["lo"] is not None:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=str(bounds["lo"]),
            upperBound=str(int(bounds["hi"]) + 1),
            numPartitions=str(num_partitions),
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_SCHEMA.fields])
