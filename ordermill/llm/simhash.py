"""Near duplicates by SimHash: 64-bit fingerprints that differ in few bits if texts do.

Links are found by multi-index hashing. A fingerprint is cut into segments, each with a table of its
own. Two fingerprints within the distance must be very close in some segment, so looking up all
values in a small Hamming ball around each segment finds every partner, and a
partner's complete distance decides.

Texts with equal fingerprints are one entry. First, entries of a bucket meet only one
common entry each, which connects most of a large group of copies at little cost. What is still
apart then meets everything else in reach, in parts if a bucket is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.neardup import connected
from ordermill.llm.text import read_documents, slices

SHINGLE_WORDS = 4
DISTANCE = 4
BITS = 64

# More fingerprints need fewer, longer segments, so that buckets stay small.
SEGMENTS = 3

# Rounds in which the entries of a bucket meet one of them only.
LEADER_ROUNDS = 2

# Entries of a bucket that stay together for comparing.
BUCKET_PART = 1000

# Characters of text whose shingles are hashed at once.
CHARS_AT_ONCE = 500_000


def shingle_hashes(text: str) -> list[int]:
    """XXH64 of every shingle, repeats included; of all words if there are fewer than ``SHINGLE_WORDS``, of none if there are none."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[SHINGLE_WORDS - 1 :].tolist() or ends[-1:].tolist()
    starts = [0, *(ends + 1).tolist()]
    return [xxhash.xxh64_intdigest(joined[start:end], 42) for start, end in zip(starts, last)]


def text_fingerprints(texts: list[str]) -> np.ndarray:
    """Fingerprints as unsigned numbers: a bit is set if over half of a text's shingles have it set; zero without words."""
    hashes = [shingle_hashes(t) for t in texts]
    sizes = np.array([len(h) for h in hashes])
    found = np.array([h for own in hashes for h in own], dtype=">u8")
    result = np.zeros(len(texts), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        bits = np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1)
        set_bits = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[filled], axis=0, dtype=np.int64)
        result[filled] = np.packbits(2 * set_bits > sizes[filled, None], axis=1).view(">u8").ravel()
    return result


def fingerprint(text: Column) -> Column:
    """The text's fingerprint as a long; words are split at ASCII white space, A-Z count as a-z."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [text_fingerprints(texts) for texts in slices(batch, CHARS_AT_ONCE)]
            yield pa.array(np.concatenate(parts).view(np.int64) if parts else [], pa.int64())

    return simhash(text)


def segment_balls(distance: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """Per segment: its lowest bit, its width, and the bits to flip to reach every value within its radius.

    Fingerprints with at most ``distance`` differing bits can't differ in more than ``distance // segments`` bits in each of the
    first ``distance % segments + 1`` segments, and in as many or more in each of the others."""
    edges = [i * BITS // segments for i in range(segments + 1)]
    balls = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        radius = distance // segments - (i > distance % segments)
        flips = [sum(1 << bit for bit in chosen) for r in range(radius + 1) for chosen in combinations(range(high - low), r)]
        balls.append((low, high - low, flips))
    return balls


def _segment(low: int, width: int) -> Column:
    return F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))


def _filed(entries: DataFrame, balls: list) -> DataFrame:
    """One row per entry and table, with the ``bucket`` that holds it."""
    places = F.array(*[F.struct(F.lit(i).alias("segment"), _segment(low, width).alias("bucket")) for i, (low, width, _) in enumerate(balls)])
    return entries.select("*", F.inline(places))


def _lookups(entries: DataFrame, balls: list) -> DataFrame:
    """One row per entry, table and bucket in reach. Of two entries, only the one with the lower value looks for the other."""

    def reached(i: int, low: int, width: int, flips: list[int]) -> Column:
        own = _segment(low, width)
        values = F.transform(F.array(*[F.lit(f).cast("bigint") for f in flips]), lambda f: own.bitwiseXOR(f))
        return F.transform(F.filter(values, lambda v: v >= own), lambda v: F.struct(F.lit(i).alias("segment"), v.alias("bucket")))

    return entries.select("*", F.inline(F.concat(*[reached(i, *ball) for i, ball in enumerate(balls)])))


def _near(distance: int) -> Column:
    """Whether two entries of different roots are within the distance."""
    return (F.col("root") != F.col("other_root")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= distance)


def _links(met: DataFrame) -> DataFrame:
    return met.select(F.least("root", "other_root").alias("a"), F.greatest("root", "other_root").alias("b")).distinct()


def _links_to_leaders(entries: DataFrame, balls: list, distance: int, turn: int) -> DataFrame:
    """Links of each entry to one entry per bucket: first that with the most texts, later others."""
    filed = _filed(entries, balls)
    weight = F.col("texts") if turn == 0 else F.xxhash64(F.lit(turn), "print")
    leaders = filed.groupBy("segment", "bucket").agg(F.max(F.struct(weight.alias("weight"), "print", "root")).alias("top"), F.count("*").alias("n")).where("n > 1")
    leaders = leaders.select("segment", "bucket", F.col("top.print").alias("other"), F.col("top.root").alias("other_root"))
    return _links(filed.join(leaders, ["segment", "bucket"]).where(_near(distance)))


def _links_left(entries: DataFrame, balls: list, distance: int) -> DataFrame:
    """Links between all entries that aren't connected yet.

    Most entries of a large bucket have one root by now, its main one. Lookups from there skip them."""
    filed = _filed(entries, balls)
    roots = filed.groupBy("segment", "bucket", "root").agg(F.count("*").alias("n"))
    buckets = roots.groupBy("segment", "bucket").agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("n"))
    buckets = buckets.select("segment", "bucket", F.col("top.root").alias("main"), "n", (F.col("n") - F.col("top.n")).alias("n_others"))
    skips, parts = F.col("root") == F.col("main"), lambda n: F.ceil(n / BUCKET_PART)
    seeking = _lookups(entries, balls).join(buckets, ["segment", "bucket"]).where(~skips | (F.col("n_others") > 0))
    in_parts = F.explode(F.sequence(F.lit(1).cast("bigint"), F.when(skips, parts(F.col("n_others"))).otherwise(parts(F.col("n")))))
    seeking = seeking.select("segment", "bucket", "print", "root", skips.alias("skips"), in_parts.alias("part"))
    dealt = lambda n: F.pmod(F.xxhash64("print"), parts(n)) + 1
    listed = F.array(F.struct(F.lit(False).alias("skips"), dealt(F.col("n")).alias("part")), F.when(~skips, F.struct(F.lit(True).alias("skips"), dealt(F.col("n_others")).alias("part"))))
    held = filed.join(buckets, ["segment", "bucket"]).select("segment", "bucket", F.col("print").alias("other"), F.col("root").alias("other_root"), F.inline(F.array_compact(listed)))
    return _links(seeking.join(held, ["segment", "bucket", "skips", "part"]).where(_near(distance)))


def connected_prints(entries: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """``entries``, distinct fingerprints ``print`` with their number of ``texts``, with a ``root`` shared by all that links connect."""
    balls = segment_balls(distance, segments)
    entries = entries.withColumn("root", F.col("print")).checkpoint()
    for turn in range(LEADER_ROUNDS + 1):
        links = _links_to_leaders(entries, balls, distance, turn) if turn < LEADER_ROUNDS else _links_left(entries, balls, distance)
        merged = connected(links.checkpoint()).select(F.col("id").alias("root"), F.col("root").alias("parent"))
        entries = entries.join(merged, "root", "left").withColumn("root", F.coalesce("parent", "root")).drop("parent").checkpoint()
    return entries


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", distance: int = DISTANCE) -> DataFrame:
    """One row per row of ``docs``: its ``key``, its ``fingerprint`` in hexadecimal digits, and ``component_id``, the lowest key
    among all texts that it reaches over links of at most ``distance`` differing bits.

    Texts without words, NULL ones too, have fingerprint zero and link like any other. A NULL key is never the lowest unless no
    text in reach has another. Repeated rows all stay."""
    printed = docs.select(F.col(key).alias("key"), fingerprint(F.col(text)).alias("print")).checkpoint()
    entries = printed.groupBy("print").agg(F.count("*").alias("texts"), F.min("key").alias("first")).checkpoint()
    rooted = connected_prints(entries.select("print", "texts"), distance)
    lowest = rooted.join(entries, "print").groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("print", "component_id")
    return printed.join(named, "print").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates that it belongs to."""
    return near_duplicates(read_documents(spark, tables_dir).select("doc_id", "text"))
