"""Seeded synthetic order lines and duplicate injection, at any size.

Every random draw is a hash of (seed, column, row id), so a row's values do
not depend on how the rows are partitioned: ``spark.range(n)`` spreads the
ids over the cluster and each task draws its own rows with built-in column
functions, in whole-stage code, with no Python in the loop.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import ntz

TWO_53 = float(2**53)

# Status mix of generated lines, as cumulative shares: completed 85%,
# cancelled 5%, pending 10%.
STATUS_SHARES = (("completed", 0.85), ("cancelled", 0.90), ("pending", 1.0))


def uniform(seed: int, name: str, row_id: Column | str = "id") -> Column:
    """A uniform draw in [0, 1) from (seed, name, row id)."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    h = F.xxhash64(F.lit(seed), F.lit(name), rid)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(TWO_53)


def uniform_int(seed: int, name: str, low: int, high: int, row_id="id") -> Column:
    """A uniform integer in [low, high], both inclusive."""
    return (F.lit(low) + F.floor(uniform(seed, name, row_id) * F.lit(high - low + 1))).cast("bigint")


def normal(seed: int, name: str, row_id="id") -> Column:
    """A standard normal draw (Box-Muller over two uniform draws)."""
    # Shifted into (0, 1] so that the logarithm is finite.
    u1 = F.lit(1.0) - uniform(seed, name + "/1", row_id)
    u2 = uniform(seed, name + "/2", row_id)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


# Unit prices: mean, deviation and the lowest price.
PRICES = (40.0, 15.0, 1.0)


def unclipped_normal(mean: float, deviation: float, low: float) -> tuple[float, float]:
    """Mean and deviation of the normal distribution that has the given ones
    after all values below ``low`` are raised to it."""
    mu, sigma = mean, deviation
    for _ in range(50):
        a = (low - mu) / sigma
        below, density = (1 + math.erf(a / math.sqrt(2))) / 2, math.exp(-a * a / 2) / math.sqrt(2 * math.pi)
        first = low * below + mu * (1 - below) + sigma * density
        second = low**2 * below + (mu**2 + sigma**2) * (1 - below) + sigma * density * (mu + low)
        mu, sigma = mu + mean - first, sigma * deviation / math.sqrt(second - first**2)
    return mu, sigma


def synthetic_orders(
    spark: SparkSession,
    country_currency: DataFrame,
    n_rows: int = 5000,
    days: int = 60,
    seed: int = 42,
    end: dt.datetime | None = None,
    keep_id: bool = False,
) -> DataFrame:
    """``n_rows`` order lines with order_ts in [end - days, end) at whole
    seconds and updated_at = end. Countries are drawn uniformly from
    ``country_currency`` (a short code list, read once) with their currency.
    With ``keep_id`` the generator's row id is kept as ``id``."""
    if end is None:
        end = dt.datetime.now().replace(microsecond=0)
    pairs = sorted((r["country"], r["currency"]) for r in country_currency.select("country", "currency").collect())
    countries = F.array(*[F.lit(c) for c, _ in pairs])
    currencies = F.array(*[F.lit(c) for _, c in pairs])
    pick = uniform_int(seed, "country", 1, len(pairs)).cast("int")
    start = end - dt.timedelta(days=days)
    offset = F.floor(uniform(seed, "order_ts") * F.lit(days * 86400)).cast("int")
    u_status = uniform(seed, "status")
    status = F.when(u_status < STATUS_SHARES[0][1], STATUS_SHARES[0][0]).when(u_status < STATUS_SHARES[1][1], STATUS_SHARES[1][0]).otherwise(STATUS_SHARES[2][0])
    mu, sigma = unclipped_normal(*PRICES)
    price = F.greatest(F.lit(PRICES[2]), F.bround(F.lit(mu) + F.lit(sigma) * normal(seed, "unit_price"), 2))
    base = spark.range(n_rows)
    return base.select(
        *([F.col("id")] if keep_id else []),
        uniform_int(seed, "order_id", 10_000_000, 99_999_998).alias("order_id"),
        uniform_int(seed, "order_line_id", 1, 4).alias("order_line_id"),
        F.timestamp_add("SECOND", offset, ntz(start)).alias("order_ts"),
        uniform_int(seed, "customer_id", 1_000, 9_998).alias("customer_id"),
        uniform_int(seed, "product_id", 100, 998).alias("product_id"),
        uniform_int(seed, "quantity", 1, 7).cast("int").alias("quantity"),
        price.cast("decimal(12,2)").alias("unit_price"),
        F.element_at(currencies, pick).alias("currency"),
        F.element_at(countries, pick).alias("country"),
        status.alias("status"),
        ntz(end).alias("updated_at"),
    )


def file_positions(df: DataFrame) -> DataFrame:
    """Add ``_position``: the row's place in its Parquet file (file name and
    row index), which does not depend on how the files are split into tasks."""
    return df.withColumn("_position", F.concat_ws(":", F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string")))


def inject_duplicates(df: DataFrame, fraction: float = 0.01, seed: int = 7, position: str = "_position") -> DataFrame:
    """Every row once, plus one extra copy of each row in a seeded sample of
    about ``fraction`` of the rows, drawn without replacement. Rows are told
    apart by ``position`` (see ``file_positions``), so repeated rows may each
    be drawn. No shuffle: the sample is a filter and the result a union."""
    picked = df.where(uniform(seed, "duplicate", F.col(position)) < F.lit(fraction))
    cols = [c for c in df.columns if c != position]
    return df.select(*cols).unionByName(picked.select(*cols))

