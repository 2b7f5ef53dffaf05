"""Per-file checks that decide whether a landed file may be loaded.

A file is rejected whole, in this order of precedence, when its header lacks
an order column ('missing_columns'), when a quantity or unit_price text is
not a number ('bad_number'), when its sampled cleaned rows break the row
contract ('contract'), or when a cleaned row cannot be stored: a fractional
quantity or text over a column's declared length ('not_storable'). All checks
are aggregates keyed by batch_id, combined map-side; only one row per file
comes out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.text import longer_than
from ordermill.schema import LINE_KEY, ORDER_COLUMNS, TEXT_LIMITS
from ordermill.sources.feed import bad_number, missing_columns

OUTCOMES = ("missing_columns", "bad_number", "contract", "not_storable", "loaded")

# Largest quantity an int column holds.
INT_MAX = 2147483647


class MissingColumns(ValueError):
    """A batch lacks required columns; the message names them."""


def require_columns(df: DataFrame, names=ORDER_COLUMNS) -> DataFrame:
    """The batch unchanged when it has every required column (extra columns
    pass); otherwise raise naming each missing one."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise MissingColumns("missing expected columns: " + ", ".join(missing))
    return df


def oldest_rows(clean: DataFrame, n: int = 200, group: str = "batch_id") -> DataFrame:
    """Per file, the ``n`` cleaned rows with the earliest updated_at, ties by
    the line key ascending. Spark limits each group map-side before the
    shuffle, so a very large file moves only ``n`` rows per task."""
    w = Window.partitionBy(group).orderBy(
        F.col("updated_at").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in LINE_KEY]
    )
    return clean.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


# Prices from here on round to more than decimal(12,2) holds.
PRICE_LIMIT = 9_999_999_999.995


def whole_quantity(col: str = "quantity"):
    q = F.col(col)
    return q.isNull() | (q == F.floor(q))


def row_contract(sample: DataFrame) -> DataFrame:
    """(batch_id, line_no, field, rule) per violated rule of each sampled row:
    'missing' for a NULL field, 'not_whole' for a fractional quantity."""
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("field"), F.lit("missing").alias("rule"))) for c in ORDER_COLUMNS]
    checks.append(F.when(~whole_quantity(), F.struct(F.lit("quantity").alias("field"), F.lit("not_whole").alias("rule"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return sample.select("batch_id", "line_no", F.explode(found).alias("_v")).select(
        "batch_id", "line_no", F.col("_v.field").alias("field"), F.col("_v.rule").alias("rule")
    )


def unstorable():
    """True for a cleaned row that cannot be stored: fractional quantity, a
    quantity or price beyond its column, or text over its declared length."""
    cond = ~whole_quantity() | (F.col("quantity") > INT_MAX) | (F.col("unit_price") >= PRICE_LIMIT)
    for c, limit in TEXT_LIMITS.items():
        cond = cond | longer_than(c, limit)
    return cond


def varchar_lengths(clean: DataFrame) -> DataFrame:
    """(batch_id, column_name, too_long) for each file and text column with
    values longer than the column's limit, counted in characters."""
    counts = clean.groupBy("batch_id").agg(
        *[F.count_if(longer_than(c, limit)).alias(c) for c, limit in TEXT_LIMITS.items()]
    )
    stacked = counts.select(
        "batch_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("too_long")) for c in TEXT_LIMITS])
        ).alias("_c"),
    )
    return stacked.select("batch_id", "_c.column_name", "_c.too_long").where(F.col("too_long") > 0)


def file_outcomes(feed: DataFrame, batches: DataFrame, clean: DataFrame, sample_rows: int = 200) -> DataFrame:
    """One row per manifest file: batch_id, source_rows, validated_rows,
    loaded_rows and outcome, the first rejection that applies or 'loaded'.

    validated_rows is NULL when cleaning cannot run (missing columns or a bad
    number); otherwise the count of cleaned rows, even if the file is
    rejected later."""
    # What each row tells of its file, summed up in a single aggregate.
    told = [
        feed.select("batch_id", F.lit(1).alias("_source"), bad_number().alias("_bad")),
        missing_columns(batches).select("batch_id", F.lit(True).alias("_missing")),
        clean.select("batch_id", F.lit(1).alias("_clean"), unstorable().alias("_unstorable")),
        row_contract(oldest_rows(clean, sample_rows)).select("batch_id", F.lit(True).alias("_broken")),
    ]
    flags = ("_bad", "_missing", "_unstorable", "_broken")
    per_file = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), told).groupBy("batch_id").agg(
        F.count("_source").alias("source_rows"), F.count("_clean").alias("_clean_rows"), *[F.max(c).alias(c) for c in flags]
    )
    joined = batches.select("batch_id").join(per_file, "batch_id", "left")
    outcome = (
        F.when(F.col("_missing"), F.lit("missing_columns"))
        .when(F.col("_bad"), F.lit("bad_number"))
        .when(F.col("_broken"), F.lit("contract"))
        .when(F.col("_unstorable"), F.lit("not_storable"))
        .otherwise(F.lit("loaded"))
    )
    cannot_clean = F.coalesce(F.col("_missing"), F.lit(False)) | F.coalesce(F.col("_bad"), F.lit(False))
    validated = F.when(cannot_clean, F.lit(None).cast("bigint")).otherwise(F.coalesce(F.col("_clean_rows"), F.lit(0)).cast("bigint"))
    return joined.select(
        "batch_id",
        F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint").alias("source_rows"),
        validated.alias("validated_rows"),
        F.when(outcome == "loaded", validated).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"),
        outcome.alias("outcome"),
    )


def to_stored_types(clean: DataFrame) -> DataFrame:
    """Cleaned rows in the warehouse types: quantity as int, unit_price
    rounded to cents half away from zero. Other columns unchanged."""
    price = F.round(F.col("unit_price").cast("decimal(38,12)"), 2).cast("decimal(12,2)")
    return clean.withColumn("quantity", F.col("quantity").cast("int")).withColumn("unit_price", price)
