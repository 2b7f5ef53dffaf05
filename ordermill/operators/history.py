"""Type-2 customer history: attributes, snapshots, merges and the dimension.

A version covers [valid_from, valid_to); valid_to is NULL while the version is
open. The source for a merge is one row per customer (its latest attributes),
so the joins here are customer-keyed on both sides with at most a handful of
rows per customer, and a customer with very many order lines is no heavier
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.versions import version_id
from ordermill.operators.dedupe import keep_greatest
from ordermill.schema import HISTORY_COLUMNS


def customer_attributes(src: DataFrame) -> DataFrame:
    """Latest (country, status) per non-NULL customer over lines of every
    status: greatest updated_at, ties to the greatest country, then status,
    NULL lowest. Combined map-side, so a reseller with a large share of all
    lines costs one row per task before the shuffle."""
    known = src.where(F.col("customer_id").isNotNull())
    best = keep_greatest(known, ["customer_id"], ["updated_at", "country", "status"])
    return best.select("customer_id", "country", "status", "updated_at")


def open_versions(source: DataFrame) -> DataFrame:
    """New open versions from attribute rows."""
    return source.select(
        "customer_id",
        "country",
        "status",
        "updated_at",
        version_id("customer_id", "updated_at").alias("version_id"),
        F.col("updated_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def scd2_initial(source: DataFrame) -> DataFrame:
    """A history from scratch: one open version per source row."""
    return open_versions(source)


def scd2_merge(history: DataFrame, source: DataFrame) -> DataFrame:
    """Advance ``history`` with ``source`` (one row per customer).

    Closed versions pass unchanged. For a customer with open versions, when the
    source time is strictly newer than the latest open valid_from, every open
    version closes at the source time and a new version opens, even if no
    attribute changed; otherwise nothing changes. A customer without an open
    version gets one. Customers missing from the source are left alone.
    Replaying the same source changes nothing.
    """
    history = history.select(*HISTORY_COLUMNS)
    stored = history.where(F.col("valid_to").isNull()).withColumn("_is_new", F.lit(False))
    rows = stored.unionByName(open_versions(source).withColumn("_is_new", F.lit(True)))
    # A customer's open versions and its one source row meet in a window, so the source is computed once.
    customer = Window.partitionBy("customer_id")
    open_from = F.max(F.when(~F.col("_is_new"), F.col("valid_from"))).over(customer)
    news_at = F.max(F.when(F.col("_is_new"), F.col("updated_at"))).over(customer)
    judged = rows.withColumn("_newer", F.coalesce(news_at > open_from, open_from.isNull())).withColumn("_news_at", news_at)
    kept = judged.where(~F.col("_is_new") | F.col("_newer"))
    closing = ~F.col("_is_new") & F.col("_newer")
    merged = kept.withColumn("valid_to", F.when(closing, F.col("_news_at"))).select(*HISTORY_COLUMNS)
    return history.where(F.col("valid_to").isNotNull()).unionByName(merged)


def rebuild_history(src: DataFrame) -> DataFrame:
    """The whole history from all order lines of every status: a version per
    customer and distinct updated_at, valid until the next one.

    Of lines that share both, the greatest country, then status, counts. A
    customer's versions are split by day, so one with very many is spread over
    as many tasks; the day's last version ends where the next day with any begins."""
    known = src.where(F.col("customer_id").isNotNull())
    versions = keep_greatest(known, ["customer_id", "updated_at"], ["country", "status"])
    day = F.col("updated_at").cast("date")
    days = versions.groupBy("customer_id", day.alias("_day")).agg(F.min("updated_at").alias("_first"))
    days = days.withColumn("_next_day", F.lead("_first").over(Window.partitionBy("customer_id").orderBy("_day"))).drop("_first")
    following = F.lead("updated_at").over(Window.partitionBy("customer_id", "_day").orderBy("updated_at"))
    dated = open_versions(versions).drop("valid_to").withColumn("_day", day).withColumn("_next", following)
    return dated.join(days, ["customer_id", "_day"]).withColumn("valid_to", F.coalesce("_next", "_next_day")).select(*HISTORY_COLUMNS)


def dim_customer(history: DataFrame) -> DataFrame:
    """Every stored version with its validity bounds and a current flag."""
    return history.select(
        "customer_id",
        "country",
        "status",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def ordered_history(dim: DataFrame) -> DataFrame:
    return dim.orderBy("customer_id", "valid_from")


def current_customers(history: DataFrame) -> DataFrame:
    """Newest open version per customer: greatest valid_from, then version_id."""
    current = history.where(F.col("valid_to").isNull())
    best = keep_greatest(current, ["customer_id"], ["valid_from", "version_id"], carry=["country", "status"])
    return best.select("customer_id", "country", "status", "valid_from")


def history_integrity(history: DataFrame) -> DataFrame:
    """Customers with more than one open version or overlapping versions.

    Overlapping pairs are counted without forming pairs. Sorting a customer's
    versions by start, version j overlaps each earlier-starting version still
    running at its start: starts before it minus ends at or before it (every
    such end belongs to an earlier start). Versions with equal starts all
    overlap each other, adding k choose 2. Empty periods (valid_to <=
    valid_from) hold no instant and overlap nothing. The sweep runs over
    per-instant counts, one small window per customer.
    """
    nonempty = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    starts = nonempty.select("customer_id", F.col("valid_from").alias("t"), F.lit(1).alias("s"), F.lit(0).alias("e"))
    ends = nonempty.where(F.col("valid_to").isNotNull()).select(
        "customer_id", F.col("valid_to").alias("t"), F.lit(0).alias("s"), F.lit(1).alias("e")
    )
    per_instant = starts.unionByName(ends).groupBy("customer_id", "t").agg(
        F.sum("s").cast("bigint").alias("n_start"), F.sum("e").cast("bigint").alias("n_end")
    )
    w = Window.partitionBy("customer_id").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = per_instant.select(
        "customer_id",
        "n_start",
        (F.sum("n_start").over(w) - F.col("n_start")).alias("starts_before"),
        F.sum("n_end").over(w).alias("ends_until"),
    )
    pairs = swept.groupBy("customer_id").agg(
        F.sum(
            F.col("n_start") * (F.col("starts_before") - F.col("ends_until"))
            + F.col("n_start") * (F.col("n_start") - 1) / 2
        )
        .cast("bigint")
        .alias("overlapping_pairs")
    )
    opens = history.groupBy("customer_id").agg(F.count_if(F.col("valid_to").isNull()).cast("bigint").alias("open_versions"))
    out = opens.join(pairs, "customer_id", "left").select(
        "customer_id", "open_versions", F.coalesce(F.col("overlapping_pairs"), F.lit(0)).cast("bigint").alias("overlapping_pairs")
    )
    return out.where((F.col("open_versions") > 1) | (F.col("overlapping_pairs") > 0))
