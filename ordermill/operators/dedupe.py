"""Deduplication: exact copies and keep-the-latest-version.

Keep-latest is an aggregation, not a window: ``max`` over a struct of the
ordering columns picks one winner per key and is combined map-side before
the shuffle, so a key holding a large share of the rows never lands whole
in one task. Struct comparison is field by field with NULL lowest, and
strings compare by code point, which is the tie-break order the order-line
model asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.schema import LINE_KEY, TIE_BREAK_COLUMNS


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns; NULL equals NULL."""
    return df.dropDuplicates()


def keep_greatest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (compared left to
    right, NULL lowest). ``carry`` columns ride along; when ``order`` does not
    decide, they act as further tie-breaks in the order given. Output columns
    are the keys, then the named ``order`` columns, then ``carry``.
    """
    fields: list[Column] = []
    names: list[str] = []
    for i, c in enumerate(order):
        if isinstance(c, str):
            fields.append(F.col(c).alias(c))
            names.append(c)
        else:
            fields.append(c.alias(f"_order_{i}"))
    for c in carry:
        if c not in names:
            fields.append(F.col(c).alias(c))
            names.append(c)
    best = F.max(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{n}").alias(n) for n in names])


def dedupe_keep_latest(
    df: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    version_col: str = "updated_at",
    tie_break: Sequence[str] = TIE_BREAK_COLUMNS,
) -> DataFrame:
    """Latest version per line key: greatest ``version_col``, ties to the row
    greatest in ``tie_break`` columns in order, NULL lowest. Exact copies
    count as one. Columns keep the input order."""
    order = [version_col, *tie_break]
    carry = [c for c in df.columns if c not in keys and c not in order]
    out = keep_greatest(df, keys, order, carry)
    return out.select(*df.columns)
