"""Helpers shared by the corpus operators: words of a text, columns that may
clash with an operator's own, and batches of text as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

# Characters of text that are laid out as numpy arrays at once; bounds a task's memory.
CHARS_AT_ONCE = 500_000


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def with_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """``df`` with the columns of ``results`` added at the end. They take the
    place of columns of ``df`` with the same names in any case."""
    taken = {name.lower() for name in results}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[c.alias(name) for name, c in results.items()])


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def slices(texts: pa.Array, limit: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """The texts (NULL: empty) in order, in lists of about ``limit`` characters at most;
    a longer text makes a list of its own."""
    held: list[str] = []
    size = 0
    for scalar in texts:
        text = scalar.as_py() or ""
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def code_points(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each with a space before and two after it,
    and the position where each text's part starts."""
    padded = [f" {t}  " for t in texts]
    starts = np.cumsum([0] + [len(t) for t in padded[:-1]])
    return np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32), starts
