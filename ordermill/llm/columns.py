"""Column expressions over arrays, and samples of a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that running_total sums in one go; keeps its cost in line with the array's length.
_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def number_table(values: Sequence[float]) -> Column:
    """A constant array of doubles, folded into one literal when the query is planned."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


def running_total(numbers: Column) -> Column:
    """Running sums of an array of integers, as longs."""

    def sums(part: Column) -> Column:
        start = F.array().cast("array<bigint>")
        return F.aggregate(part, start, lambda acc, n: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + n.cast("bigint"))))

    def spliced(whole: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(whole) / _BLOCK).cast("int")), lambda b: sums(F.slice(whole, b * _BLOCK + 1, F.lit(_BLOCK))))
        return let(blocks, shifted)

    def shifted(blocks: Column) -> Column:
        ends = sums(F.transform(blocks, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(0))))
        return F.flatten(F.zip_with(blocks, F.concat(F.array(F.lit(0).cast("bigint")), ends), lambda b, before: F.transform(F.coalesce(b, F.array().cast("array<bigint>")), lambda n: n + before)))

    return let(numbers, spliced)


def about(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """All of ``df`` if it has at most ``rows`` rows, else about so many, chosen by a hash of
    ``key``, so that reruns choose alike."""
    there = df.count()
    return df if there <= rows else df.where(F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < int(rows / there * (1 << 30)))
