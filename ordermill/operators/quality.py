"""Data-quality checks.

Every check returns rows of (check, table_name, column_name, failures,
passed) computed by Spark aggregates; checks over the same table are fused
into one ``agg`` so the table is scanned once. Only the small report ever
reaches the driver, when ``enforce`` decides whether the run fails.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.schema import ALLOWED_STATUSES, FACT_COLUMNS, TEXT_LIMITS

FACT_TABLE = "fct_daily_sales"
MEASURES = ("orders", "units_sold", "gross_revenue")
REPORT_ORDER = ("exists", "non_empty", "distinct_count", "freshness", "non_negative", "null_count")


class QualityCheckFailed(RuntimeError):
    """Raised when a quality report holds a failed check."""


def check_rows(counted: DataFrame, check: str, table: str, columns: Sequence[str]) -> DataFrame:
    """Unpivot one aggregate row whose columns are failure counts into one
    check row per column."""
    stacked = counted.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("failures")) for c in columns])
        ).alias("_r")
    )
    return stacked.select(
        F.lit(check).alias("check"),
        F.lit(table).alias("table_name"),
        F.col("_r.column_name").alias("column_name"),
        F.col("_r.failures").alias("failures"),
        (F.col("_r.failures") == 0).alias("passed"),
    )


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return check_rows(counted, "not_null", table, cols)


def check_null_counts(fact: DataFrame, cols: Sequence[str] = FACT_COLUMNS, table: str = FACT_TABLE) -> DataFrame:
    counted = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return check_rows(counted, "null_count", table, cols)


def check_non_negative(fact: DataFrame, cols: Sequence[str] = MEASURES, table: str = FACT_TABLE) -> DataFrame:
    counted = fact.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in cols])
    return check_rows(counted, "non_negative", table, cols)


def _single(check: str, table: str, column: str | None, failures: Column, passed: Column, *extra: Column):
    return [
        F.lit(check).alias("check"),
        F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        failures.cast("bigint").alias("failures"),
        passed.alias("passed"),
        *extra,
    ]


def check_unique(df: DataFrame, col: str = "sales_date", table: str = FACT_TABLE) -> DataFrame:
    """Distinct non-NULL values that occur more than once; NULL never fails."""
    repeated = df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
    n = F.count("*")
    return repeated.agg(*_single("unique", table, col, n, n == 0))


def check_exists(spark: SparkSession, exists: bool, table: str = FACT_TABLE) -> DataFrame:
    failures = 0 if exists else 1
    return spark.range(1).select(*_single("exists", table, None, F.lit(failures), F.lit(bool(exists))))


def check_non_empty(df: DataFrame, table: str = FACT_TABLE) -> DataFrame:
    n = F.count("*")
    return df.agg(*_single("non_empty", table, None, F.when(n == 0, 1).otherwise(0), n > 0, n.cast("bigint").alias("row_count")))


def check_distinct_count(df: DataFrame, col: str = "sales_date", table: str = FACT_TABLE) -> DataFrame:
    """All rows minus distinct non-NULL values: each NULL and each extra copy adds one."""
    failures = F.count("*") - F.count_distinct(col)
    return df.agg(*_single("distinct_count", table, col, failures, failures == 0))


def check_freshness(
    df: DataFrame, as_of: dt.date, recent_days: int = 2, col: str = "sales_date", table: str = FACT_TABLE
) -> DataFrame:
    """Latest day on or after ``as_of - recent_days``; future days pass, NULL fails."""
    threshold = as_of - dt.timedelta(days=recent_days)
    latest = F.max(col)
    passed = F.coalesce(latest >= F.lit(threshold), F.lit(False))
    return df.agg(
        *_single("freshness", table, col, F.when(passed, 0).otherwise(1), passed, latest.alias("max_date"), F.lit(threshold).alias("threshold"))
    )


def check_accepted_values(
    df: DataFrame, col: str = "status", values: Sequence[str] = ALLOWED_STATUSES, table: str = "src_orders", limit: int | None = None
) -> DataFrame:
    """Non-NULL values outside ``values``, after cutting to the column's length."""
    limit = limit or TEXT_LIMITS.get(col)
    c = F.substring(F.col(col), 1, limit) if limit else F.col(col)
    n = F.count_if(c.isNotNull() & ~c.isin(list(values)))
    return df.agg(*_single("accepted_values", table, col, n, n == 0))


def quality_report(fact: DataFrame | None, as_of: dt.date, spark: SparkSession, recent_days: int = 2) -> DataFrame:
    """The post-build checks in fixed order, stopping after the first failure.

    ``fact`` is None when the table does not exist. All five data checks come
    from one fused aggregate over the fact, so it is scanned once."""
    if fact is None:
        return spark.createDataFrame([("exists", False, 1)], "check string, passed boolean, failures bigint")
    threshold = as_of - dt.timedelta(days=recent_days)
    n = F.count("*")
    latest = F.max("sales_date")
    fresh = F.coalesce(latest >= F.lit(threshold), F.lit(False))
    negatives = sum((F.count_if(F.col(c) < 0) for c in MEASURES), F.lit(0))
    nulls = sum((F.count_if(F.col(c).isNull()) for c in FACT_COLUMNS), F.lit(0))
    distinct_failures = n - F.count_distinct("sales_date")
    results = [
        ("exists", F.lit(True), F.lit(0)),
        ("non_empty", n > 0, F.when(n == 0, 1).otherwise(0)),
        ("distinct_count", distinct_failures == 0, distinct_failures),
        ("freshness", fresh, F.when(fresh, 0).otherwise(1)),
        ("non_negative", negatives == 0, negatives),
        ("null_count", nulls == 0, nulls),
    ]
    stacked = fact.agg(
        F.array(
            *[
                F.struct(F.lit(i).alias("pos"), F.lit(name).alias("check"), ok.alias("passed"), bad.cast("bigint").alias("failures"))
                for i, (name, ok, bad) in enumerate(results)
            ]
        ).alias("_r")
    ).select(F.explode("_r").alias("_r")).select("_r.*")
    # Keep checks up to and including the first failure.
    w = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    earlier_failures = F.coalesce(F.sum(F.when(F.col("passed"), 0).otherwise(1)).over(w), F.lit(0))
    return stacked.withColumn("_before", earlier_failures).where(F.col("_before") == 0).orderBy("pos").select("check", "passed", "failures")


def enforce(report: DataFrame) -> list:
    """Collect a (small) report and raise at its first failed check."""
    rows = report.collect()
    for r in rows:
        if not r["passed"]:
            raise QualityCheckFailed(f"quality check '{r['check']}' failed with {r['failures']} failures")
    return rows
