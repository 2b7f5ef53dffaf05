"""Reading the landing folder as a stream and running a micro-batch function."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermill.schema import ORDER_COLUMNS

LANDED_SCHEMA = T.StructType(
    [T.StructField("line_no", T.IntegerType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in ORDER_COLUMNS]
    + [T.StructField("batch_id", T.LongType(), True)]
)


def landed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Feed rows of landed files as a stream, oldest files first, whole files
    per micro-batch."""
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
        .select("batch_id", "line_no", *ORDER_COLUMNS)
    )


def run_until_done(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None) -> None:
    """Process every file available now in micro-batches, then stop. A restart
    with the same checkpoint resumes after the last finished micro-batch."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
