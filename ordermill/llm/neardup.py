"""Near duplicates: improved consistent weighted sampling over TF-IDF shingles.

Every text's five-word shingles are weighted by how often the text has them and how few
texts have them. Samples drawn from them in a consistent way agree between two texts as
often as their weighted Jaccard similarity says. Samples are joined into bands; texts
that share a band are candidates, and each link is verified on the texts themselves.

Exact copies are one text from the start. At first, the texts of a bucket, which have a
band in common, meet only its leaders, which connects most copies at the price of a
comparison or two each. Then all texts of a bucket that aren't connected yet meet each
other: small buckets as pairs, large ones in blocks that are compared as matrices.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.hashing import TEXT_AT_ONCE, mixed, shingles, word_hashes
from ordermill.llm.text import read_documents, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Texts of similarity 0.8 share at least one of 16 bands of 4 samples in 99.98% of cases. There are as many
# bands of weighted samples as of plain ones, as texts count as similar by either measure.
WEIGHTED_BANDS = 16
BANDS = 2 * WEIGHTED_BANDS
BAND_SAMPLES = 4

# Rounds in which texts meet leaders only; they save comparisons later.
LEADER_ROUNDS = 2

# Buckets of up to so many texts are compared in pairs, larger ones in blocks of about BLOCK_TEXTS or
# BLOCK_CHARS characters, whichever is less.
PAIRED_TEXTS = 32
BLOCK_TEXTS = 1000
BLOCK_CHARS = 2_000_000

# Shingles that are laid out as columns of a matrix at once.
BLOCK_COLUMNS = 2048

# Buckets that shingles are hashed to for counting the texts that have them.
FREQUENCY_BUCKETS = 1 << 16

# Up to so many keys of texts to compare are broadcast, so that no other text moves.
BROADCAST_TEXTS = 1_000_000

# Random numbers that samples are drawn with, per table.
_RANDOM_BITS = 16


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64)
    for batch in batches:
        for texts in slices(batch.column(0), TEXT_AT_ONCE):
            found, text_of = shingles(texts, SHINGLE_WORDS)
            pairs = np.unique(text_of.astype(np.uint64) * np.uint64(FREQUENCY_BUCKETS) + found % np.uint64(FREQUENCY_BUCKETS))
            total += np.bincount((pairs % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64), minlength=FREQUENCY_BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})


def shingle_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of each shingle bucket, over all texts."""
    counts = docs.select(text).mapInArrow(_count_texts, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    having = np.zeros(FREQUENCY_BUCKETS)
    having[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return np.log((1 + docs.count()) / (1 + having)).clip(min=0) + 1


def weighted_shingles(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text, their weights and their text's index, in the order of texts."""
    found, text_of = shingles(texts, SHINGLE_WORDS)
    order = np.lexsort((found, text_of))
    found, text_of = found[order], text_of[order]
    first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (text_of[1:] != text_of[:-1])])[: len(found)])
    times = np.diff(np.append(first, len(found)))
    found, text_of = found[first], text_of[first]
    return found, times * weights[(found % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)], text_of


@functools.cache
def _random_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two tables of Gamma(2, 1) numbers and one of uniform numbers."""
    draw = np.random.default_rng(7)
    n = 1 << _RANDOM_BITS
    return draw.gamma(2, 1, n).astype(np.float32), draw.gamma(2, 1, n).astype(np.float32), draw.random(n, dtype=np.float32)


def band_hashes(found: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the bands of each text, ``texts x BANDS``, the weighted ones first; ``starts`` has where each text's shingles begin."""
    rates, costs, offsets = _random_tables()
    logs = np.log(weights).astype(np.float32)
    low, mask = np.uint64(_RANDOM_BITS), np.uint64((1 << _RANDOM_BITS) - 1)
    bands = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for k in range(WEIGHTED_BANDS * BAND_SAMPLES):
        drawn = mixed(found + np.uint64((k + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        rate, cost, offset = rates[drawn & mask], costs[(drawn >> low) & mask], offsets[(drawn >> (low + low)) & mask]
        step = np.floor(logs / rate + offset)
        price = (cost * np.exp(-rate * (step - offset + 1))).astype(np.float32)
        # The cheapest shingle is the sample: its price leads, what it is follows.
        sample = (drawn >> np.uint64(32)) + step.astype(np.int64).astype(np.uint64) & np.uint64(0xFFFFFFFF)
        cheapest = np.minimum.reduceat((price.view(np.uint32).astype(np.uint64) << np.uint64(32)) | sample, starts)
        band = k // BAND_SAMPLES
        bands[:, band] = mixed(bands[:, band] + (cheapest & np.uint64(0xFFFFFFFF)) + np.uint64(k + 1))
        plain = band + WEIGHTED_BANDS
        bands[:, plain] = mixed(bands[:, plain] + np.minimum.reduceat(drawn, starts) + np.uint64(~k % (1 << 64)))
    return bands


def sketches(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its ``key``, its length, two hashes of its words (NULL if it has none) and its ``bands``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("struct<low: bigint, high: bigint, bands: array<bigint>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lows, highs, bands = [], [], []
            for texts in slices(batch, TEXT_AT_ONCE):
                hashes, bounds = word_hashes(texts)
                has_words = np.diff(bounds) > 0
                places = np.arange(len(hashes), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
                low, high, own = (np.zeros((len(texts), *shape), dtype=np.uint64) for shape in ((), (), (BANDS,)))
                if has_words.any():
                    at = bounds[:-1][has_words]
                    low[has_words] = np.add.reduceat(mixed(hashes + places), at)
                    high[has_words] = np.add.reduceat(mixed(hashes ^ (places * np.uint64(0xD1342543DE82EF95))), at)
                    found, heavy, text_of = weighted_shingles(texts, shared.value)
                    own[has_words] = band_hashes(found, heavy, np.searchsorted(text_of, np.flatnonzero(has_words)))
                lows.append(pa.array(low.view(np.int64), mask=~has_words))
                highs.append(pa.array(high.view(np.int64), mask=~has_words))
                bands.append(own.view(np.int64))
            flat = np.concatenate(bands) if bands else np.zeros((0, BANDS), dtype=np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, BANDS), pa.int32()), pa.array(flat.ravel()))
            join = lambda parts: pa.concat_arrays(parts) if parts else pa.array([], pa.int64())
            yield pa.StructArray.from_arrays([join(lows), join(highs), lists], ["low", "high", "bands"])

    return docs.select(F.col(key).alias("id"), F.length(text).alias("chars"), sketch(F.col(text)).alias("s")).select("id", "chars", "s.*")


def occurrences(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every shingle of every text: a hash that also tells how many of its kind came before in the text,
    its weight, whether it is the first of its kind, and its text's index."""
    found, text_of = shingles(texts, SHINGLE_WORDS)
    order = np.lexsort((found, text_of))
    found, text_of = found[order], text_of[order]
    first = np.concatenate([[True], (found[1:] != found[:-1]) | (text_of[1:] != text_of[:-1])])[: len(found)]
    at = np.arange(len(found))
    before = (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
    return np.where(first, found, mixed(found + before)), weights[(found % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)], first, text_of


def similarities(lefts: list[str], rights: list[str], weights: np.ndarray) -> np.ndarray:
    """Of each pair of texts, the Jaccard similarity of their shingles: weighted or plain, whichever is higher."""
    found, heavy, first, text_of = occurrences([t for pair in zip(lefts, rights) for t in pair], weights)
    pair = text_of // 2
    order = np.lexsort((found, pair))
    both = order[np.flatnonzero((found[order][1:] == found[order][:-1]) & (pair[order][1:] == pair[order][:-1]))]

    def jaccard(values: np.ndarray) -> np.ndarray:
        common = np.bincount(pair[both], values[both], len(lefts))
        return common / np.maximum(np.bincount(pair, values, len(lefts)) - common, 1e-9)

    return np.maximum(jaccard(heavy), jaccard(first.astype(np.float64)))


def all_similarities(lefts: list[str], rights: list[str] | None, weights: np.ndarray) -> np.ndarray:
    """``similarities`` of each left text with each right one, or with each left one if ``rights`` is None."""
    found, heavy, first, text_of = occurrences([*lefts, *(rights or [])], weights)
    n, texts = len(lefts), len(lefts) + len(rights or [])
    right = slice(0, n) if rights is None else slice(n, texts)
    _, at, column = np.unique(found, return_index=True, return_inverse=True)
    on_left = np.bincount(column[text_of < n], minlength=len(at))
    # Only shingles that two texts can share become columns.
    shared = on_left > 1 if rights is None else (on_left > 0) & (np.bincount(column, minlength=len(at)) > on_left)
    number, at = np.cumsum(shared) - 1, at[shared]
    entries = np.flatnonzero(shared[column])
    entries = entries[np.argsort(column[entries], kind="stable")]
    places = number[column[entries]]
    common = np.zeros((2, n, texts - right.start if rights is not None else n))
    for start in range(0, len(at), BLOCK_COLUMNS):
        own = slice(*np.searchsorted(places, [start, start + BLOCK_COLUMNS]))
        here = at[start : start + BLOCK_COLUMNS]
        cells = np.zeros((texts, len(here)), dtype=np.float32)
        cells[text_of[entries[own]], places[own] - start] = 1
        for k, values in enumerate((heavy, first)):
            common[k] += (cells[:n] * values[here].astype(np.float32)) @ cells[right].T
    best = np.zeros(common.shape[1:])
    for both, values in zip(common, (heavy, first)):
        sizes = np.bincount(text_of, values, texts)
        best = np.maximum(best, both / np.maximum(sizes[:n, None] + sizes[None, right] - both, 1e-9))
    return best


def spanning(links: np.ndarray) -> np.ndarray:
    """As few rows of ``links``, pairs of small numbers, as connect what all of them connect."""
    parents, kept = list(range(links.max(initial=-1) + 1)), []

    def top(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for i, (a, b) in enumerate(links.tolist()):
        a, b = top(a), top(b)
        if a != b:
            parents[a] = b
            kept.append(i)
    return links[kept]


def similar(weights: np.ndarray, spark: SparkSession, left: Column, right: Column) -> Column:
    """Similarity of two texts, as ``similarities`` has it."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def similarity(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lefts, rights in pairs:
            results, done = [np.zeros(0)], 0
            for texts in slices(lefts, TEXT_AT_ONCE):
                results.append(similarities(texts, [t or "" for t in rights.slice(done, len(texts)).to_pylist()], shared.value))
                done += len(texts)
            yield pa.array(np.concatenate(results), pa.float64())

    return similarity(left, right)


def connected(links: DataFrame) -> DataFrame:
    """For every ``a`` or ``b`` in ``links``: its ``id`` and the ``root`` shared by all it is connected to.

    Each pass merges every node into its neighbour with the most links, ties in an order that changes with the
    pass. That folds a star at once and a chain by a fraction; all of it stays on the executors."""
    edges, passes = links.select("a", "b").where("a <> b").distinct().checkpoint(), []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        ranks = both.groupBy(F.col("a").alias("id")).agg((-F.count("*")).alias("links")).select("id", F.struct("links", F.xxhash64(F.lit(len(passes)), "id"), "id").alias("rank"))
        near = both.join(ranks, F.col("b") == F.col("id")).groupBy("a").agg(F.min("rank").alias("best"))
        parents = near.join(ranks, F.col("a") == F.col("id")).select("id", F.least("rank", "best")["id"].alias("parent")).checkpoint()
        passes.append(parents)
        edges = _moved(_moved(edges, "a", parents), "b", parents).where("a <> b").distinct().checkpoint()
    roots = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("root", F.col("id"))
    for parents in passes:
        roots = _moved(roots, "root", parents)
    return roots


def _moved(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``df`` with the nodes in ``column`` replaced by their parents, if they have any."""
    table = parents.select(F.col("id").alias("_node"), F.col("parent").alias("_parent"))
    return df.join(table, F.col(column) == F.col("_node"), "left").withColumn(column, F.coalesce("_parent", column)).drop("_node", "_parent")


def _led_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Pairs of texts in a bucket that aren't connected yet: each with the first and the last in a random order.
    In the first turn, each text has only the first of all leaders of its buckets."""
    rank = F.struct(F.xxhash64(F.lit(turn), "id").alias("rank"), "id", "root")
    leaders = members.groupBy("hash").agg(F.min(rank).alias("first"), F.max(rank).alias("last")).where("first.id <> last.id")
    leaders = leaders.select("hash", F.explode(F.array("first", "last")).alias("leader"))
    met = members.join(leaders, "hash").where("root <> leader.root").select("id", "root", "leader")
    if turn == 1:
        met = met.groupBy("id", "root").agg(F.min("leader").alias("leader"))
    return met.groupBy(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b")).agg(F.first(F.struct("root", F.col("leader.root").alias("other"))).alias("roots"))


def _open_buckets(members: DataFrame) -> DataFrame:
    """Members of buckets that aren't connected as a whole, with the bucket's most common root ``main``,
    how many texts and characters have it, and how many have others."""
    roots = members.groupBy("hash", "root").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    sizes = roots.groupBy("hash").agg(F.max(F.struct("n", "root", "chars")).alias("top"), F.sum("n").alias("n"), F.sum("chars").alias("chars")).where("n > top.n")
    main = [F.col("top.root").alias("main"), F.col("top.n").alias("n_main"), F.col("top.chars").alias("chars_main")]
    return members.drop("chars").join(sizes.select("hash", *main, (F.col("n") - F.col("top.n")).alias("n_others"), (F.col("chars") - F.col("top.chars")).alias("chars_others")), "hash")


def _all_pairs(members: DataFrame) -> DataFrame:
    """All pairs of texts in a bucket that aren't connected yet."""
    left = members.where("root <> main").select("hash", "id", "root")
    right = members.select("hash", F.col("id").alias("other_id"), F.col("root").alias("other"), (F.col("root") == F.col("main")).alias("is_main"))
    met = left.join(right, "hash").where("root <> other AND (is_main OR id < other_id)")
    ordered = F.when(F.col("id") < F.col("other_id"), F.struct("root", "other")).otherwise(F.struct(F.col("other").alias("root"), F.col("root").alias("other")))
    return met.groupBy(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).agg(F.first(ordered).alias("roots"))


def _texts_of(ids: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """One row of ``rows`` for each key in ``ids``."""
    needed = ids.select(F.col("id").alias(key)).distinct().checkpoint()
    if needed.count() <= BROADCAST_TEXTS:
        needed = F.broadcast(needed)
    return rows.join(needed, key, "left_semi").dropDuplicates([key])


def _links_of_pairs(pairs: DataFrame, rows: DataFrame, weights: np.ndarray, key: str, text: str, similarity: float) -> DataFrame:
    """Roots ``a`` and ``b`` of the pairs whose texts are similar."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), rows, key)
    left = texts.select(F.col(key).alias("a"), F.col(text).alias("left"))
    right = texts.select(F.col(key).alias("b"), F.col(text).alias("right"))
    judged = pairs.join(left, "a").join(right, "b").withColumn("near", similar(weights, rows.sparkSession, F.col("left"), F.col("right")))
    return judged.where(F.col("near") >= similarity).select(F.col("roots.root").alias("a"), F.col("roots.other").alias("b"))


def _links_of_blocks(members: DataFrame, rows: DataFrame, weights: np.ndarray, key: str, text: str, similarity: float) -> DataFrame:
    """Roots ``a`` and ``b`` of texts that are similar, among all texts of a bucket that aren't connected yet.

    Blocks hold texts of the main root or of others. Each block of others meets every block."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)
    blocks = lambda of: F.greatest(F.ceil(F.col(f"n_{of}") / BLOCK_TEXTS), F.ceil(F.col(f"chars_{of}") / BLOCK_CHARS))
    is_main, dealt = F.col("root") == F.col("main"), F.xxhash64("id")
    block = F.when(is_main, blocks("others") + F.pmod(dealt, blocks("main"))).otherwise(F.pmod(dealt, blocks("others")))
    met = F.sequence(F.lit(0).cast("bigint"), F.when(is_main, blocks("others")).otherwise(blocks("others") + blocks("main")) - 1)
    cells = members.withColumn("block", block).withColumn("met", F.explode(met))
    cells = cells.select("hash", "id", "root", "block", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"))
    texts = _texts_of(members, rows, key).select(F.col(key).alias("id"), F.col(text).alias("text"))

    def compare(cell: pa.Table) -> pa.Table:
        low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
        block, held = cell.column("block").to_numpy(), [t or "" for t in cell.column("text").to_pylist()]
        roots = cell.column("root").combine_chunks().dictionary_encode()
        number = roots.indices.to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links = np.zeros((0, 2), dtype=np.int64)
        if len(left) and len(right):
            near = all_similarities([held[i] for i in left], None if low == high else [held[i] for i in right], shared.value) >= similarity
            a, b = np.nonzero(near & (number[left][:, None] != number[right]))
            links = spanning(np.stack([number[left[a]], number[right[b]]], axis=1))
        return pa.table({"a": roots.dictionary.take(pa.array(links[:, 0])), "b": roots.dictionary.take(pa.array(links[:, 1]))})

    kind = rows.schema[key].dataType.simpleString()
    return cells.join(texts, "id").groupBy("hash", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per distinct non-NULL key: ``key`` and ``class_id``, the lowest key among the texts that it is
    connected to by links of at least ``similarity``.

    Texts with the same words are copies whatever their white space. A text without words, or NULL, is
    in a class of its own. If a key repeats, its rows count as one document, with any of their texts."""
    rows = docs.where(F.col(key).isNotNull()).select(key, text)
    weights = shingle_weights(rows, text)
    sketched = sketches(rows, weights, key, text).checkpoint()
    worded = sketched.where("low IS NOT NULL")
    copies = worded.groupBy("low", "high").agg(F.min("id").alias("rep"), F.first("bands").alias("bands"), F.first("chars").alias("chars")).checkpoint()
    buckets = copies.select(F.col("rep").alias("id"), "chars", F.explode("bands").alias("hash"))
    shared = buckets.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = buckets.join(shared, "hash", "left_semi").withColumn("root", F.col("id")).checkpoint()
    roots = copies.select(F.col("rep").alias("id"), F.col("rep").alias("root"))
    judging = (rows, weights, key, text, similarity)
    for turn in range(1, LEADER_ROUNDS + 2):
        if turn <= LEADER_ROUNDS:
            new = _links_of_pairs(_led_pairs(members, turn).checkpoint(), *judging)
        else:
            still_open = _open_buckets(members).checkpoint()
            is_small = F.col("n_main") + F.col("n_others") <= PAIRED_TEXTS
            new = _links_of_pairs(_all_pairs(still_open.where(is_small)).checkpoint(), *judging).union(_links_of_blocks(still_open.where(~is_small), *judging))
        # What was connected before is one node by now.
        merged = connected(new.checkpoint()).select("id", F.col("root").alias("parent")).checkpoint()
        roots = _moved(roots, "root", merged)
        if turn <= LEADER_ROUNDS:
            members = _moved(members, "root", merged).checkpoint()
    named = copies.join(roots, copies["rep"] == roots["id"]).select("low", "high", "rep", "root")
    classes = named.groupBy("root").agg(F.min("rep").alias("class_id"))
    named = named.join(classes, "root").select("low", "high", "class_id")
    found = worded.join(named, ["low", "high"]).select("id", "class_id").union(sketched.where("low IS NULL").select("id", "id"))
    return found.groupBy(F.col("id").alias(key)).agg(F.min("class_id").alias("class_id"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class, that with the lowest key; rows without a key all stay."""
    first = near_duplicates(docs, key, text).where(F.col(key) == F.col("class_id")).select(key)
    return docs.join(first, key, "left_semi").dropDuplicates([key]).unionByName(docs.where(F.col(key).isNull()))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return near_duplicates(read_documents(spark, tables_dir).select("doc_id", "text"))
