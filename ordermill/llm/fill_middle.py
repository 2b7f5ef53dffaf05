"""Fill-in-the-middle: texts with their middle moved to the end, to train models that complete gaps.

A text is cut between its units, a word with the white space before it each. A Fenwick tree over
fixed blocks of the text's bytes holds how many units end and how many characters begin in them. For a
cut after so many units, a descent by halving steps leads to the block where it falls, and
only that block is searched. SQL functions draw the cuts and put the parts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.text import read_documents, with_results

BLOCK_BYTES = 1024

# Marks before the prefix, the suffix and the middle. Texts that contain one stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class UnitTree:
    """Unit and character counts of a UTF-8 text's blocks, as a Fenwick tree."""

    def __init__(self, text: bytes, block_bytes: int = BLOCK_BYTES):
        data = np.frombuffer(text, dtype=np.uint8)
        white = (data == 32) | ((data >= 9) & (data <= 13))
        # A unit ends with a word, or with the text.
        self.ends = ~white & np.append(white[1:], True)
        self.ends[-1:] = True
        self.begins = (data & 0xC0) != 0x80
        self.block_bytes = block_bytes
        blocks = np.arange(0, len(data), block_bytes)
        sums = np.zeros((len(blocks) + 1, 2), dtype=np.int64)
        if len(data):
            sums[1:, 0] = np.cumsum(np.add.reduceat(self.ends, blocks, dtype=np.int64))
            sums[1:, 1] = np.cumsum(np.add.reduceat(self.begins, blocks, dtype=np.int64))
        self.units, self.chars = sums[-1].tolist()
        # Node i covers as many blocks up to the i-th as its lowest bit says.
        nodes = np.arange(len(sums))
        self.nodes = (sums - sums[nodes - (nodes & -nodes)]).tolist()

    def chars_before(self, units: int) -> int:
        """Characters in the text's first ``units`` units."""
        if units == 0:
            return 0
        block, chars, step = 0, 0, 1 << len(self.nodes).bit_length()
        while step := step >> 1:
            if block + step < len(self.nodes) and self.nodes[block + step][0] < units:
                block += step
                units -= self.nodes[block][0]
                chars += self.nodes[block][1]
        start = block * self.block_bytes
        end = start + np.flatnonzero(self.ends[start : start + self.block_bytes])[units - 1] + 1
        return chars + int(np.count_nonzero(self.begins[start:end]))


CUT = "struct<n: bigint, prefix: bigint, middle: bigint>"


def _cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Number of units, and characters in the prefix and the middle. The cuts are two draws modulo the possible places."""
    for texts, first, second in batches:
        rows = []
        for text, a, b in zip(texts.cast(pa.large_binary()), first.to_pylist(), second.to_pylist()):
            tree = UnitTree(text.as_py() or b"")
            low, high = sorted((a % (tree.units + 1), b % (tree.units + 1)))
            prefix = tree.chars_before(low)
            rows.append((tree.units, prefix, tree.chars_before(high) - prefix))
        columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "prefix", "middle"])


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1 that depend on the key and the seed alone. A NULL key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """``df`` with ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``share`` percent of the texts are rearranged: of these, ``suffix_first`` percent have the form ``spm`` (suffix, prefix,
    middle), the others ``psm``. The rest is ``plain``, as are texts that are empty or hold a mark: their output is the text and
    the two lengths are NULL. A NULL text counts as empty. Repeated rows turn out alike; columns named like a result are replaced."""
    whole = F.coalesce(F.col(text), F.lit(""))
    first, second, chosen, order = draws(F.col(key), seed)
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = F.when((whole == "") | marked | (chosen % 100 >= share), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    cut = with_results(df, {"n": F.arrow_udf(_cut, CUT)(whole, first, second), "form": form})
    n, is_plain = F.col("n"), F.col("form") == "plain"
    prefix = F.left(whole, n["prefix"].cast("int"))
    middle = F.substring(whole, (n["prefix"] + 1).cast("int"), n["middle"].cast("int"))
    suffix = F.substring(whole, (n["prefix"] + n["middle"] + 1).cast("int"), F.length(whole))
    output = (
        F.when(is_plain, whole)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    lengths = {f"{part}_chars": F.when(~is_plain, n[part]) for part in ("prefix", "middle")}
    return with_results(cut, {"n": n["n"], "form": F.col("form"), **lengths, "output": output})


def restored(output: Column, form: Column) -> Column:
    """The text that an output of this form was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def document_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and put together, with digests of the result and of the text rebuilt from it."""
    done = fill_in_middle(read_documents(spark, tables_dir).select("doc_id", "text"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
