"""Headered CSV files of order lines: export, and reading files whose headers
differ from file to file.

Spark's CSV reader binds columns by position, with one schema for all files.
Landing files may reorder or omit columns, so ``read_order_csv`` reads lines
as text, parses each with ``from_csv`` and binds the fields by the file's own
header line. Line numbers come from each line's place in its file split:
``monotonically_increasing_id`` counts rows within a task in file order, and
a small per-split count gives the lines of earlier splits of the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ordermill.functions.parsing import parse_number, parse_whole_number
from ordermill.sources.feed import join_per_file
from ordermill.schema import ID_COLUMNS, ORDER_COLUMNS, ORDER_SCHEMA

# Zone-less times are written and read with all six fractional digits.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # A quote inside a field is doubled.
    "escape": '"',
}


# Rows of a written file at most. A file whose text may hold line breaks is read by one task.
FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A folder of headered CSV files: NULL as an empty field, empty text as
    ``""``, times with microseconds, decimals with their scale."""
    df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", FILE_ROWS).mode(mode).csv(path)


# Stands for a quoted empty field while reading, so that empty text is not
# taken for NULL (an unquoted empty field).
EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema=ORDER_SCHEMA) -> DataFrame:
    """Read files written by ``write_csv`` back in their declared types; empty
    text stays empty and empty fields are NULL."""
    df = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARK).option("multiLine", "true").schema(schema).csv(path)
    cols = [
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string"
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def numbered_lines(spark: SparkSession, path: str, files: int | None = None) -> DataFrame:
    """Lines of text files with ``file`` and ``line_no`` (1-based, in file
    order). Partition folders under ``path`` become columns, as usual. The lines
    stay where they are read; only counts per file split are sent to them.
    ``files`` is the number of files when the caller knows it."""
    lines = spark.read.text(path).select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    blocks = lines.groupBy("file", "block").agg(F.min("_seq").alias("_first"), F.count("*").alias("_n"))
    w = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        join_per_file(lines, blocks, "inner", files, on=["file", "block"])
        .withColumn("line_no", (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int"))
        .drop("block", "_seq", "_first", "_n", "_before")
    )


def read_order_csv(spark: SparkSession, path: str, batch_col: str = "batch_id") -> DataFrame:
    """Order lines from headered CSV files under ``path``, bound to each file's
    header by name; a column missing from a header is NULL. Ids are parsed as
    whole numbers and amounts as numbers (NaN allowed), otherwise NULL; times
    and text are kept as written. ``batch_col`` is a partition folder
    (``batch_id=<id>``) naming each file's batch."""
    first = F.when(F.col("_metadata.file_block_start") == 0, F.struct(F.monotonically_increasing_id().alias("nth"), "value"))
    headers = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), first.alias("line")).groupBy("file").agg(F.min("line")["value"].alias("header"))
    names = F.split("header", ",", -1)
    # Where each column stands in a file; 0 if its header lacks it. One row per file.
    places = [F.array_position(names, F.lit(c)).cast("int") for c in ORDER_COLUMNS]
    headers = headers.select("file", F.size(names).alias("_width"), F.array(*places).alias("_places"))
    shape = headers.agg(F.max("_width").alias("width"), F.count("*").alias("files")).first()
    width = shape["width"] or len(ORDER_COLUMNS)
    generic = ", ".join(f"c{i} string" for i in range(width))
    fields = F.from_csv(F.col("value"), generic, {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'})
    lines = numbered_lines(spark, path, shape["files"]).where(F.col("line_no") > 1)
    data = join_per_file(lines, headers, "inner", shape["files"], on="file").withColumn("_f", fields)
    data = data.withColumn("_values", F.array(*[F.col(f"_f.c{i}") for i in range(width)]))
    cols = []
    for i, c in enumerate(ORDER_COLUMNS):
        raw = F.get("_values", F.col("_places")[i] - 1)
        if c in ID_COLUMNS:
            raw = parse_whole_number(raw)
        elif c in ("quantity", "unit_price"):
            raw = parse_number(raw)
        cols.append(raw.alias(c))
    return data.select(F.col(batch_col).cast("bigint").alias("batch_id"), "line_no", *cols)


def read_landing_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A folder of headered CSV files as the landing feed and its manifest.

    A batch is named by the last number in its file's name, or in that of the
    folder that holds a file written by Spark. Columns bind by header name, others are
    ignored, and a required column that a header lacks is NULL. An empty field is
    NULL; all other text stays as written, line breaks within quotes too. Such
    files can't be split, so each is read by one task. A file without a header line
    is no batch. Files are taken to arrive when they were last changed."""
    files = {"recursiveFileLookup": "true", "pathGlobFilter": "*"}
    named = F.regexp_extract(F.regexp_replace("file", r"/part-[^/]*$", ""), r"([0-9]+)[^0-9/]*$", 1).cast("bigint")
    at_start = F.when(F.col("_metadata.file_block_start") == 0, F.struct(F.monotonically_increasing_id().alias("nth"), F.col("value").alias("header")))
    lines = spark.read.options(**files).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("landed_at"), at_start.alias("line"))
    batches = lines.groupBy("file").agg(F.min("line")["header"].alias("header"), F.max("landed_at").cast("timestamp_ntz").alias("landed_at"))
    # One row per file. It is kept, as both the feed and its checks use it.
    batches = batches.select(named.alias("batch_id"), F.col("file").alias("file_name"), "landed_at", F.rtrim("header", F.lit("\r")).alias("header"), "file").checkpoint()
    shape = batches.agg(F.max(F.size(F.split("header", ",", -1))).alias("width"), F.count("*").alias("files")).first()

    fields = [f"c{i}" for i in range(shape["width"] or 1)]
    options = {**files, "header": "true", "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    records = spark.read.options(**options).schema(", ".join(f"{f} string" for f in fields)).csv(path)
    # Records of a file stand in one partition, in order, below the partition's own number.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 2
    records = records.select(F.array(*[F.nullif(F.col(f), F.lit("")) for f in fields]).alias("values"), F.col("_metadata.file_path").alias("file"), place.cast("int").alias("line_no"))
    bound = join_per_file(records, batches.select("file", "batch_id", F.split("header", ",", -1).alias("names")), "inner", shape["files"], on="file")
    columns = [F.get("values", F.array_position("names", F.lit(c)).cast("int") - 1).alias(c) for c in ORDER_COLUMNS]
    return bound.select("batch_id", "line_no", *columns), batches.drop("file")
