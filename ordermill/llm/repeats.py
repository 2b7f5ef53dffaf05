"""Periodic runs: passages in which a text repeats the same words over and over.

The places of a text from which the same words follow form classes. Going from the longest common
continuation to shorter ones, classes are united as in Kruskal's algorithm, each
a set of places in order. When two places become neighbours in their set and
lie no further apart than their common continuation is long, the words between
them repeat: they begin a run, with their distance as its period.

Only places whose next few words occur again in the text can begin a run, so all
that follows their search works on these passages alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.hashing import TEXT_AT_ONCE, joined_bytes, hashed_words, mixed
from ordermill.llm.text import slices, with_results

# A run has at least so many words, and so many times its period.
SHORTEST = 6
REPEATS = 4

# Words that follow alike from the first two periods of any run, at least.
SHARED = min(max(SHORTEST - period, (REPEATS - 1) * period) for period in range(1, SHORTEST + 1))

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def repeated_passages(letters: np.ndarray) -> np.ndarray:
    """Places, in order, of all words in sequences of ``SHARED`` words that occur twice or more."""
    if len(letters) < SHARED:
        return np.empty(0, dtype=np.int64)
    grams = np.zeros(len(letters) - SHARED + 1, dtype=np.uint64)
    for k in range(SHARED):
        grams = mixed(grams + letters[k : k + len(grams)])
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    starts = order[np.append(same, False) | np.append(False, same)]
    covered = np.zeros(len(letters) + 1, dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + SHARED, -1)
    return np.flatnonzero(np.cumsum(covered))


def suffix_order(letters: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; the last letter occurs once. Each pass sorts by twice as many letters, and only
    suffixes that are still equal."""
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    ranks = np.searchsorted(letters[order], letters)
    places, step = np.arange(n), 0
    while len(places):
        own = order[places]
        keys = ranks[own] * n + (ranks[own + step] if step else 0)
        by = np.argsort(keys, kind="stable")
        own, keys = own[by], keys[by]
        order[places] = own
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks[own] = places[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
        places = places[~(first & np.append(first[1:], True))]
        step = 2 * step or 1
    return order


def common_lengths(letters: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many letters each suffix in ``order`` shares with the one before it."""
    before = np.full(len(order), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    words, shared, length = letters.tolist(), [0] * len(order), 0
    for i, j in enumerate(before.tolist()):
        if j < 0:
            length = 0
            continue
        while words[i + length] == words[j + length]:
            length += 1
        shared[i] = length
        length = max(length - 1, 0)
    return np.array(shared, dtype=np.int64)[order]


def seeds(order: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Neighbouring places of a class, as (first, second, words that follow both alike), for which these words reach from one to the other."""
    sets = {int(i): [int(i)] for i in order}
    owner = {i: i for i in sets}

    def top(i: int) -> int:
        while owner[i] != i:
            owner[i] = i = owner[owner[i]]
        return i

    joins = np.flatnonzero(shared >= SHARED)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    for a, b, length in zip(order[joins - 1].tolist(), order[joins].tolist(), shared[joins].tolist()):
        a, b = top(a), top(b)
        if len(sets[a]) < len(sets[b]):
            a, b = b, a
        large, small = sets[a], sets.pop(b)
        owner[b] = a
        last = len(small) - 1
        for k, place in enumerate(small):
            at = bisect_left(large, place)
            if at < len(large) and large[at] - place <= length and (k == last or small[k + 1] > large[at]):
                yield place, large[at], length
            if at and place - large[at - 1] <= length and (k == 0 or small[k - 1] < large[at - 1]):
                yield large[at - 1], place, length
        for place in small:
            insort(large, place)


def find_runs(letters: np.ndarray) -> np.ndarray:
    """All runs among numbers that stand for words, as rows of start, length and period, by start, then period."""
    places = repeated_passages(letters)
    if not len(places):
        return np.zeros((0, 3), dtype=np.int64)
    # Passages are laid side by side, each with a number of its own after it.
    breaks = np.append(np.flatnonzero(np.diff(places) > 1) + 1, len(places))
    numbers = np.unique(letters[places], return_inverse=True)[1]
    packed = np.insert(numbers, breaks, len(places) + np.arange(len(breaks)))
    origin = np.insert(places, breaks, -1)
    order = suffix_order(packed)
    found = []
    for i, j, length in seeds(order, common_lengths(packed, order)):
        period = j - i
        if length + period >= max(SHORTEST, REPEATS * period) and (i == 0 or packed[i - 1] != packed[j - 1]):
            found.append((origin[i], length + period, period))
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 3)


def collapsed(text: str, runs: np.ndarray) -> str:
    """The text's words with one space between them, each run cut down to its first period."""
    found = text.encode("utf-8", "surrogatepass").split()
    if len(runs):
        depth = np.zeros(len(found) + 1, dtype=np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        found = compress(found, np.cumsum(depth[:-1]) == 0)
    return b" ".join(found).decode("utf-8", "surrogatepass")


def _runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        found, sizes, texts = [np.zeros((0, 3), dtype=np.int64)], [0], []
        for part in slices(batch, TEXT_AT_ONCE):
            hashes, _, bounds = hashed_words(*joined_bytes(part))
            text_of = np.repeat(np.arange(len(part)), np.diff(bounds))
            # Words of different texts never count as the same.
            runs = find_runs(mixed(hashes + mixed(text_of.astype(np.uint64) + np.uint64(1))))
            ends = np.searchsorted(runs[:, 0], bounds)
            for i, text in enumerate(part):
                own = runs[ends[i] : ends[i + 1]] - [bounds[i], 0, 0]
                found.append(own)
                sizes.append(len(own))
                texts.append(collapsed(text, own))
        columns = [pa.array(c) for c in np.concatenate(found).T]
        rows = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
        yield pa.StructArray.from_arrays([rows, pa.array(texts, pa.string())], ["runs", "collapsed"])


def periodic_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``runs``, an array of (start, length, period) in words by start, then period, and ``collapsed``, the text with
    each run cut down to its first period.

    A run has a smallest period, is at least ``SHORTEST`` words and ``REPEATS`` periods long, and no word beside it continues
    it. NULL and empty texts have no runs and collapse to an empty text. Every row is judged alone; columns named like a
    result are replaced."""
    found = with_results(df, {"runs": F.arrow_udf(_runs, FOUND)(F.col(text))})
    return with_results(found, {"runs": F.col("runs.runs"), "collapsed": F.col("runs.collapsed")})


def run_digests(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its number of runs, its longest run (ties: first start, then period), and digests of all runs and of the collapsed text."""
    done = periodic_runs(df.select(key, text), text)
    longest = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    done = done.withColumn("longest", F.try_element_at(longest, F.lit(1)))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length, period = -F.col("longest.less"), F.col("longest.period")
    return done.select(
        key,
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
