"""Sales reports that need more than the lines: the buyer's history, exchange rates, weeks of purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.models import sales_day
from ordermill.operators.validity import rates_on, with_valid_version
from ordermill.schema import REVENUE_TYPE


def _distinct_orders() -> Column:
    return F.count_distinct("order_id").cast("bigint").alias("orders")


def _units() -> Column:
    return F.sum("quantity").cast("bigint").alias("units_sold")


def sales_by_customer_history(enriched: DataFrame, history: DataFrame) -> DataFrame:
    """Daily sales by the country that the customer history held for the buyer at
    order time. ``has_version`` tells lines without a valid version, or without a
    customer, from those whose version has no country."""
    lines = enriched.select("customer_id", "order_ts", "order_id", "quantity", "line_amount")
    placed = with_valid_version(lines, history)
    groups = [sales_day().alias("sales_date"), F.col("version").isNotNull().alias("has_version"), F.col("version.country").alias("customer_country")]
    return placed.groupBy(*groups).agg(_distinct_orders(), _units(), F.sum("line_amount").cast(REVENUE_TYPE).alias("gross_revenue"))


def currency_revenue_reconcile(enriched: DataFrame, fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Each day's revenue per currency and in US dollars, beside the stored fact,
    which adds currencies unconverted. ``difference`` is the fact's revenue less that
    of all the day's currencies. Stored days without lines have a row of their own."""
    parts = enriched.groupBy(sales_day().alias("sales_date"), "currency").agg(F.sum("line_amount").alias("revenue"))
    # One row per day and currency from here on.
    rates = rates_on(parts.select("currency", F.col("sales_date").alias("day")), rates).withColumnRenamed("day", "sales_date")
    totals = parts.groupBy("sales_date").agg(F.sum("revenue").cast(REVENUE_TYPE).alias("total"))
    stored = fact.where("sales_date IS NOT NULL").groupBy("sales_date").agg(F.sum("gross_revenue").cast(REVENUE_TYPE).alias("fact_revenue"))
    days = totals.join(stored, "sales_date", "full")
    joined = days.join(parts.join(rates, ["sales_date", "currency"], "left"), "sales_date", "left")
    return joined.select(
        "sales_date",
        "currency",
        F.col("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.round(F.col("revenue") * F.col("usd_rate"), 2).cast(REVENUE_TYPE).alias("usd_revenue"),
        "fact_revenue",
        (F.col("fact_revenue") - F.col("total")).cast(REVENUE_TYPE).alias("difference"),
    )


def with_usd_amount(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines with ``usd_amount``, exact, at the latest rate on or before the order
    day; NULL without such a rate. The rates joined are one row per currency and order day."""
    dated = lines.withColumn("day", sales_day())
    amount = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(12,2)") * F.col("usd_rate")
    return dated.join(rates_on(dated.select("currency", "day"), rates), ["currency", "day"], "left").withColumn("usd_amount", amount)


def usd_total() -> Column:
    """Sum of ``usd_amount``, rounded once to cents; 0 if no line has a rate."""
    return F.coalesce(F.round(F.sum("usd_amount"), 2), F.lit(0)).cast(REVENUE_TYPE).alias("usd_revenue")


def monthly_product_sales(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """What each product sold per month and country. Lines that can't be
    converted count in orders and units, and in ``unconverted_lines``."""
    priced = with_usd_amount(lines, rates)
    unconverted = F.count_if(F.col("usd_rate").isNull()).cast("bigint").alias("unconverted_lines")
    return priced.groupBy(F.trunc("order_ts", "month").alias("sales_month"), "country", "product_id").agg(_distinct_orders(), _units(), usd_total(), unconverted)


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per week of first purchase and number of weeks since: how many of these
    customers bought. Each customer counts once a week."""
    weeks = lines.where("customer_id IS NOT NULL").select("customer_id", F.trunc("order_ts", "week").alias("week")).distinct()
    cohorts = weeks.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = weeks.join(cohorts, "customer_id").groupBy("cohort_week", later).agg(F.count("*").cast("bigint").alias("customers"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").cast("bigint").alias("cohort_size"))
    return active.join(sizes, "cohort_week").select("cohort_week", "weeks_later", "customers", "cohort_size")


def _fifth(customers: DataFrame, value: str, unit: float) -> Column:
    """1 to 5 by the share of customers whose ``value`` is smaller: 1 below a fifth, 5 from four fifths.

    Customers are counted per distinct value and these are put in order within ranges of ``unit``, so that
    no task sorts them all. The lowest values of the upper four classes are all that is brought back."""
    counted = customers.groupBy(F.col(value).alias("value")).agg(F.count("*").alias("n"))
    amount = F.unix_date("value") if dict(customers.dtypes)[value] == "date" else F.col("value")
    ranged = counted.withColumn("range", F.floor(amount / unit))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranged.groupBy("range").agg(F.sum("n").alias("n")).select("range", before(Window.orderBy("range")).alias("lower"), F.sum("n").over(Window.partitionBy()).alias("all"))
    placed = ranged.withColumn("within", before(Window.partitionBy("range").orderBy("value"))).join(ranges, "range")
    smaller = F.col("lower") + F.col("within")
    starts = placed.agg(*[F.min(F.when(smaller * 5 >= F.col("all") * k, F.col("value"))) for k in range(1, 5)]).first()
    return 1 + sum((F.when(F.col(value) >= F.lit(start), 1).otherwise(0) for start in starts if start is not None), F.lit(0))


def customer_value(lines: DataFrame, rates: DataFrame, as_of: dt.date) -> DataFrame:
    """How recently, how often and for how much each customer bought by the day ``as_of``, with a score
    from 1 to 5 for each. Equal values score alike; lines without an exchange rate add no revenue."""
    bought = with_usd_amount(lines.where(F.col("customer_id").isNotNull() & (sales_day() <= F.lit(as_of))), rates)
    # Read once for each score and once for the result.
    customers = bought.groupBy("customer_id").agg(F.max("day").alias("last_order"), _distinct_orders(), usd_total()).checkpoint()
    scores = {"recency_score": _fifth(customers, "last_order", 1000), "frequency_score": _fifth(customers, "orders", 10_000), "value_score": _fifth(customers, "usd_revenue", 1000)}
    return customers.select("*", *[score.cast("int").alias(name) for name, score in scores.items()])


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that an order holds, in how many orders they meet, and how much more often
    than if products were dealt to orders by chance (``lift``). A product counts once per order."""
    held = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    single = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    all_orders = held.agg(F.count_distinct("order_id")).first()[0]
    first, second = held.withColumnRenamed("product_id", "product_a"), held.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    with_a = pairs.join(single.toDF("product_a", "orders_a"), "product_a")
    met = with_a.join(single.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return met.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


FORECAST_DAYS = 14
_WEEKS = 4


def orders_forecast(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily orders per country: the two weeks up to ``as_of`` forecast from the days before them, beside
    what came, then the two weeks after it. The last known week's orders are dealt to the weekdays as in
    the last four weeks: the level follows recent changes, while a weekday's share rests on more days."""
    day = sales_day()
    orders = lines.where(day <= F.lit(as_of)).groupBy("country", day.alias("day")).agg(_distinct_orders())
    # One row per country: orders by days before the last one that each forecast knows.
    recent = lambda last: F.map_from_entries(F.collect_list(F.when(F.datediff(F.lit(last), "day").between(0, 7 * _WEEKS - 1), F.struct(F.datediff(F.lit(last), "day"), "orders"))))
    known = orders.groupBy("country").agg(recent(as_of - dt.timedelta(FORECAST_DAYS)).alias("before_test"), recent(as_of).alias("before_next"))
    rows = known.select("*", F.explode(F.sequence(F.lit(1 - FORECAST_DAYS), F.lit(FORECAST_DAYS))).alias("ahead")).withColumn("is_test", F.col("ahead") <= 0)
    dated = rows.withColumn("past", F.when(F.col("is_test"), F.col("before_test")).otherwise(F.col("before_next")))
    on = lambda days, back: F.coalesce(F.try_element_at(days, back), F.lit(0))
    total = lambda backs: sum((on("past", back) for back in backs), F.lit(0))
    weekday = F.pmod(-F.col("ahead"), F.lit(7))  # both forecasts start a whole number of weeks apart
    share = total(weekday + 7 * week for week in range(_WEEKS)) / F.nullif(total(map(F.lit, range(7 * _WEEKS))), F.lit(0))
    return dated.select(
        "country",
        F.date_add(F.lit(as_of), F.col("ahead")).alias("sales_date"),
        "is_test",
        F.when(F.col("is_test"), on("before_next", -F.col("ahead"))).cast("bigint").alias("actual"),
        F.coalesce(share * total(map(F.lit, range(7))), F.lit(0.0)).alias("forecast"),
    )
