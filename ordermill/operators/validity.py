"""What held at a point in time: customer versions and exchange rates.

A line is matched to the version or rate that was valid when it was made. All
matches here sort lines and changes together and carry the latest change
forward, so a customer's lines never meet all of the customer's versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(points: DataFrame, changes: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``points`` with ``value``: that of the latest of ``changes`` with the same
    ``key`` at or before ``time``, or NULL if there is none.

    ``changes`` has one row per key and time; its value may be NULL. Keys are
    split by day, so one with very many points is spread over as many tasks as
    it has days; what a day starts with comes from one row per key and day."""
    day = F.col(time).cast("date")
    change = F.struct(F.col(time).alias("at"), F.col(value).alias("value"))
    nothing = F.lit(None).cast(changes.select(change.alias("c")).schema["c"].dataType)
    known = points.where(F.col(key).isNotNull())
    days = known.select(key, day.alias("_day"), nothing.alias("_change")).distinct().unionByName(changes.select(key, day.alias("_day"), change.alias("_change")))
    days = days.groupBy(key, "_day").agg(F.max("_change").alias("_change"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", F.last("_change", ignorenulls=True).over(earlier).alias("_change")).where("_change IS NOT NULL")

    # In a day's order, what was carried over comes first, and changes come before points of the same time.
    no_point = F.lit(None).cast(known.select(F.struct("*").alias("p")).schema["p"].dataType)
    rows = (
        known.select(key, day.alias("_day"), F.col(time).alias("_at"), F.lit(2).alias("_turn"), nothing.alias("_change"), F.struct("*").alias("_point"))
        .unionByName(changes.select(key, day.alias("_day"), F.col(time).alias("_at"), F.lit(1).alias("_turn"), change.alias("_change"), no_point.alias("_point")))
        .unionByName(carried.select(key, "_day", F.lit(None).cast("timestamp_ntz").alias("_at"), F.lit(0).alias("_turn"), "_change", no_point.alias("_point")))
    )
    so_far = Window.partitionBy(key, "_day").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = rows.withColumn("_change", F.last("_change", ignorenulls=True).over(so_far)).where("_turn = 2")
    matched = matched.select("_point.*", F.col("_change.value").alias(value))
    without_key = points.where(F.col(key).isNull()).withColumn(value, nothing["value"])
    return matched.unionByName(without_key)


def version_changes(history: DataFrame) -> DataFrame:
    """When the version that counts for a customer changes: ``customer_id``, the
    time as ``order_ts``, and ``version`` (its country), NULL where none is valid.

    Of several valid versions the one with the greatest valid_from counts, then
    version_id, then country. Only where a version ends while an older one goes
    on are the customer's versions searched for it."""
    versions = history.where("customer_id IS NOT NULL AND valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)")
    rank = F.struct("version_id", "country")
    starts = versions.select("customer_id", F.col("valid_from").alias("at"), F.lit(1).alias("open"), rank.alias("top"))
    ends = versions.where("valid_to IS NOT NULL").select("customer_id", F.col("valid_to").alias("at"), F.lit(-1).alias("open"))
    instants = starts.unionByName(ends, allowMissingColumns=True).groupBy("customer_id", "at").agg(F.sum("open").alias("open"), F.max("top").alias("top"))
    instants = instants.withColumn("open", F.sum("open").over(Window.partitionBy("customer_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    plain = instants.where("top IS NOT NULL OR open = 0").select("customer_id", "at", F.when(F.col("top").isNotNull(), F.struct(F.col("top.country").alias("country"))).alias("version"))
    goes_on = (F.col("valid_from") <= F.col("at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at")))
    older = instants.where("top IS NULL AND open > 0").select("customer_id", "at").join(versions, "customer_id").where(goes_on)
    older = older.groupBy("customer_id", "at").agg(F.max(F.struct("valid_from", "version_id", "country")).alias("top"))
    older = older.select("customer_id", "at", F.struct(F.col("top.country").alias("country")).alias("version"))
    return plain.unionByName(older).withColumnRenamed("at", "order_ts")


def with_valid_version(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Order lines with ``version``, a struct of the country that the history held
    for the customer at order time; NULL if no version was valid."""
    return latest_before(lines, version_changes(history), "customer_id", "order_ts", "version")


def rates_on(asked: DataFrame, rates: DataFrame) -> DataFrame:
    """``usd_rate`` of the latest day on or before, for each ``currency`` and
    ``day`` asked for. Pairs without such a rate get NULL."""
    wanted = asked.where("currency IS NOT NULL").select("currency", "day", F.lit(None).cast(rates.schema["usd_rate"].dataType).alias("usd_rate"), F.lit(True).alias("asked")).distinct()
    published = rates.select("currency", F.col("rate_date").alias("day"), "usd_rate", F.lit(False).alias("asked"))
    so_far = Window.partitionBy("currency").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = wanted.unionByName(published).withColumn("usd_rate", F.last("usd_rate", ignorenulls=True).over(so_far))
    return latest.where("asked").drop("asked")
