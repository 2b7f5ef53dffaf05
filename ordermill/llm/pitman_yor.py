"""Language-model scores: a hierarchical Pitman-Yor model of words after words.

Every word has a restaurant of its own for the words that follow it. All of them share one
parent, which knows words whatever precedes them, and the parent falls back on equal chances.
Gibbs sampling seats a word's occurrences at tables in every restaurant; a table counts as one
customer of the parent. A seat depends on other words only through totals per restaurant and per
dish, so each sweep seats all pairs of words side by side and then renews those totals. Scores
use the mean of the predictive probabilities over the last sweeps.

Pairs, words and their totals are tables that grow with the corpus, and texts meet them in joins.
Copies of the most frequent words and pairs, limited in number, are broadcast to spare most
tokens the joins. Words travel as 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordermill.llm.hashing import TEXT_AT_ONCE, hashed_words, joined_bytes, mixed
from ordermill.llm.language import held_out
from ordermill.llm.text import read_documents, slices, with_results
from ordermill.sources.warehouse import ensure_checkpoint_dir

DISCOUNT = 0.75
STRENGTH = 1.0

# Sweeps over all pairs before, and during, which predictive probabilities are averaged.
BURN_IN = 1
SAMPLES = 2

# Most words and pairs that are broadcast, about 50 and 12 bytes each.
FREQUENT_WORDS = 500_000
FREQUENT_PAIRS = 1_000_000

# Stands for the end of a text, and for what precedes its first word.
END = np.uint64(1)


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token, hash of the one before it, and their text's index: lower-cased words, then one end per text."""
    hashes, _, bounds = hashed_words(*joined_bytes(texts, lower=True))
    hashes = np.insert(hashes, bounds[1:], END)
    return hashes, np.concatenate([[END], hashes[:-1]]), np.repeat(np.arange(len(texts)), np.diff(bounds) + 1)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before + np.uint64(7)) ^ word


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(0), 4 * TEXT_AT_ONCE):
            word, before, _ = tokens(texts)
            _, first, n = np.unique(_pair(before, word), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"before": pa.array(before[first].view(np.int64)), "word": pa.array(word[first].view(np.int64)), "n": pa.array(n, pa.int64())})


def seated(customers: np.ndarray, pull: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Tables after seating customers of one dish in turn: a new table has weight ``pull``, those taken
    have one less ``DISCOUNT`` per customer and table. Later customers come in groups of an eighth of
    those there. Draws follow from ``seed``, so that a repeated task seats alike."""
    tables, there = np.minimum(customers, 1), np.minimum(customers, 1)
    active = np.flatnonzero(customers > 1)
    turn = 0
    while len(active):
        here, now = there[active], tables[active]
        come = np.minimum(np.maximum(1, here // 8), customers[active] - here)
        chance = pull[active] / (here - DISCOUNT * now + pull[active])
        turn += 1
        drawn = (mixed(seed[active] + np.uint64(turn)) >> np.uint64(11)) / float(1 << 53)
        tables[active] += np.floor(come * chance + drawn).astype(np.int64)
        there[active] += come
        active = active[there[active] < customers[active]]
    return tables


def _with_tables(rows: DataFrame, customers: str, sweep: int, *keys: str) -> DataFrame:
    """``rows`` with the number of ``tables`` at which their customers sit, given the column ``pull``."""

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seed = np.full(batch.num_rows, sweep + 1, dtype=np.uint64)
            for key in keys:
                seed = mixed(seed * np.uint64(31) + batch.column(key).to_numpy().view(np.uint64))
            tables = seated(batch.column(customers).to_numpy(), batch.column("pull").to_numpy(), seed)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables, pa.int64())], [*batch.schema.names, "tables"])

    return rows.mapInArrow(seat, StructType([*rows.schema.fields, StructField("tables", LongType())]))


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again."""
    path = f"{ensure_checkpoint_dir(df.sparkSession, None)}/words-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class WordModel:
    """``words`` has per word its ``count`` and, per sample, its ``chances`` at the parent and the share
    (``opens``) that its own restaurant leaves to the parent. ``pairs`` has, per pair of words seen in
    sequence, its customers less the discount of their tables (``weight``)."""

    words: DataFrame
    pairs: DataFrame
    tokens: int
    vocabulary: int
    unseen: list[float]  # per sample, the chance at the parent of a word never seen


def _at_parent(words: DataFrame, vocabulary: int, tables: int, sweep: int) -> tuple[DataFrame, int, float]:
    """Words seated at the parent, with their ``chance`` there; the parent's tables; the chance of an unseen word."""
    pull = F.lit((STRENGTH + DISCOUNT * tables) / (vocabulary + 1))
    placed = _kept(_with_tables(words.withColumn("pull", pull), "customers", sweep, "word"))
    sums = placed.agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"), F.coalesce(F.sum("tables"), F.lit(0)).alias("tables")).first()
    unseen = (STRENGTH + DISCOUNT * sums["tables"]) / (STRENGTH + sums["customers"]) / (vocabulary + 1)
    chance = (F.col("customers") - DISCOUNT * F.col("tables")) / (STRENGTH + sums["customers"]) + unseen
    return placed.withColumn("chance", chance).drop("pull", "tables"), sums["tables"], unseen


def train(texts: DataFrame, text: str = "text") -> WordModel:
    """Learn from every row of ``texts``; NULL counts as an empty text, which has an end only."""
    counted = texts.select(text).mapInArrow(_count_pairs, "before long, word long, n long")
    pairs = _kept(counted.groupBy("before", "word").agg(F.sum("n").alias("n")))
    # A pair seen once has one table in every sweep; only the others are seated anew.
    once = F.count_if(F.col("n") == 1)
    dishes = pairs.groupBy("word").agg(F.sum("n").alias("count"), F.count("*").alias("customers"), once.alias("once_after"))
    rooms = pairs.groupBy(F.col("before").alias("word")).agg(F.count("*").alias("own_tables"), once.alias("once_before"))
    words = _kept(dishes.join(rooms, "word"))  # every token precedes one and follows one
    size = words.agg(F.count("*").alias("v"), F.coalesce(F.sum("count"), F.lit(0)).alias("n")).first()
    empty = F.array().cast("array<double>")
    state, parent_tables, _ = _at_parent(words.withColumns({"chances": empty, "opens": empty}), size["v"], size["v"], 0)
    seats = pairs.where("n > 1").withColumn("sampled", F.lit(0).cast("long"))
    unseen = []
    for sweep in range(1, BURN_IN + SAMPLES + 1):
        sampling = sweep > BURN_IN
        rooms = state.select(F.col("word").alias("before"), (STRENGTH + DISCOUNT * F.col("own_tables")).alias("open"))
        met = seats.join(state.select("word", "chance"), "word").join(rooms, "before").select("before", "word", "n", "sampled", (F.col("open") * F.col("chance")).alias("pull"))
        placed = _kept(_with_tables(met, "n", sweep, "before", "word").drop("pull"))
        customers = placed.groupBy("word").agg(F.sum("tables").alias("more"))
        own = placed.groupBy(F.col("before").alias("word")).agg(F.sum("tables").alias("more_own"))
        renewed = state.drop("customers", "own_tables", "chance").join(customers, "word", "left").join(own, "word", "left")
        total = lambda once, more: F.col(once) + F.coalesce(F.col(more), F.lit(0))
        renewed = renewed.withColumns({"customers": total("once_after", "more"), "own_tables": total("once_before", "more_own")}).drop("more", "more_own")
        state, parent_tables, never = _at_parent(renewed, size["v"], parent_tables, sweep)
        if sampling:
            unseen.append(never)
            opened = (STRENGTH + DISCOUNT * F.col("own_tables")) / (STRENGTH + F.col("count"))
            state = state.withColumns({"chances": F.array_append("chances", F.col("chance")), "opens": F.array_append("opens", opened)})
            placed = placed.withColumn("sampled", F.col("sampled") + F.col("tables"))
        seats = placed.drop("tables")
    weights = seats.select("before", "word", "n", (F.col("n") - DISCOUNT / SAMPLES * F.col("sampled")).alias("weight"))
    singles = pairs.where("n = 1").select("before", "word", "n", F.lit(1 - DISCOUNT).alias("weight"))
    return WordModel(_kept(state.select("word", "count", "chances", "opens")), singles.unionAll(weights), size["n"], size["v"], unseen)


def _most_frequent(df: DataFrame, count: str, limit: int) -> DataFrame:
    """The rows with the greatest ``count``, ties together, ``limit`` at most."""
    size = F.floor(F.log2(count) * 8)
    least, found = None, 0
    for row in sorted(df.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect(), reverse=True):
        found += row["n"]
        if found > limit:
            break
        least = row["size"]
    return df.where(F.lit(False) if least is None else size >= least)


@dataclass(frozen=True)
class _Frequent:
    """What is broadcast: sorted hashes of words and pairs, with their figures in the same order."""

    words: np.ndarray
    counts: np.ndarray
    chances: np.ndarray
    opens: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray


def _frequent(model: WordModel) -> _Frequent:
    words = _most_frequent(model.words, "count", FREQUENT_WORDS).toArrow()
    pairs = _most_frequent(model.pairs, "n", FREQUENT_PAIRS).select("before", "word", "weight").toArrow()
    hashes = words["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    sampled = lambda name: words[name].combine_chunks().flatten().to_numpy().reshape(-1, SAMPLES)[order]
    keys = _pair(pairs["before"].to_numpy().view(np.uint64), pairs["word"].to_numpy().view(np.uint64))
    by_key = np.argsort(keys)
    return _Frequent(hashes[order], words["count"].to_numpy()[order], sampled("chances"), sampled("opens"), keys[by_key], pairs["weight"].to_numpy()[by_key])


def _found(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(known, wanted)
    return at, np.append(known, np.uint64(0))[at] == wanted


_PARTS = "a long, b long, before long, word long, share double, rest double, tokens long, known long, base double, own double"


def score(docs: DataFrame, model: WordModel, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known`` (tokens that training has), ``base_score`` (log10 probability
    under add-one unigrams), ``score`` (under the model) and ``perplexity``.

    Every row has a result of its own, whatever its keys. NULL and empty texts have one token, their end.
    Equal texts are told by two hashes and score alike."""
    whole = F.coalesce(F.col(text), F.lit(""))
    a, b = F.xxhash64(whole), F.crc32(whole.cast("binary"))
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(model))
    total = model.tokens + model.vocabulary + 1

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over pairs that are broadcast, one row per text, and a row for every other pair of two broadcast words."""
        top = shared.value
        for batch, texts, word, before, text_of in _token_batches(batches):
            at, known = _found(top.words, word)
            at_before, known_before = _found(top.words, before)
            both = known & known_before
            at, at_before, text_of, word, before = at[both], at_before[both], text_of[both], word[both], before[both]
            share = 1 / (STRENGTH + top.counts[at_before])
            rest = (top.opens[at_before] * top.chances[at]).mean(axis=1)
            at_pair, done = _found(top.pairs, _pair(before, word))
            left = ~done
            sums = lambda of, values: np.bincount(of, values, len(texts)).astype(np.float64)
            own = sums(text_of[done], np.log10(top.weights[at_pair[done]] * share[done] + rest[done]))
            number = np.bincount(text_of, minlength=len(texts))
            base = sums(text_of, np.log10((top.counts[at] + 1) / total))
            ids = [batch.column(i).to_numpy() for i in (0, 1)]
            n = int(left.sum())
            # A text's own row has a key that no pair has, and that spreads these rows evenly.
            columns = [np.append(i, i[text_of[left]]) for i in ids]
            columns += [np.append(ids[0], before[left].view(np.int64)), np.append(np.zeros(len(texts), np.int64), word[left].view(np.int64))]
            columns += [np.append(np.zeros(len(texts)), values[left]) for values in (share, rest)]
            columns += [np.append(values, np.zeros(n, values.dtype)) for values in (number, number, base)]
            owned = pa.concat_arrays([pa.array(own, pa.float64()), pa.nulls(n, pa.float64())])
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), owned], _PARTS.replace(" long", "").replace(" double", "").split(", "))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for every pair with a word that is not broadcast."""
        top = shared.value
        for batch, _, word, before, text_of in _token_batches(batches):
            rare = ~(_found(top.words, word)[1] & _found(top.words, before)[1])
            ids = [batch.column(i).to_numpy()[text_of[rare]] for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, ids), pa.array(before[rare].view(np.int64)), pa.array(word[rare].view(np.int64))], ["a", "b", "before", "word"])

    texts = docs.select(a.alias("a"), b.alias("b"), F.col(text).alias("text"))
    rooms = model.words.select(F.col("word").alias("before"), F.col("count").alias("customers"), "opens")
    rare = texts.mapInArrow(others, "a long, b long, before long, word long").join(model.words.drop("opens"), "word", "left").join(rooms, "before", "left")
    rare = rare.select("a", "b", "before", "word", *_rare_figures(model, total), F.lit(None).cast("double").alias("own"))
    joined = texts.mapInArrow(look_up, _PARTS).unionByName(rare).join(model.pairs.drop("n"), ["before", "word"], "left")
    chance = F.coalesce("weight", F.lit(0.0)) * F.col("share") + F.col("rest")
    sums = joined.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("tokens", "known", "base")], F.sum(F.coalesce("own", F.log10(chance))).alias("own"))
    copies = texts.groupBy("a", "b").agg(F.count("*").alias("copies"))
    each = sums.join(copies, ["a", "b"]).select(F.col("a").alias("_a"), F.col("b").alias("_b"), *[(F.col(c) / F.col("copies")).alias(f"_{c}") for c in ("tokens", "known", "base", "own")])
    results = {"n_tokens": F.col("_tokens").cast("long"), "n_known": F.col("_known").cast("long"), "base_score": F.col("_base"), "score": F.col("_own")}
    results["perplexity"] = F.pow(F.lit(10.0), -F.col("_own") / F.col("_tokens"))
    return with_results(docs.withColumns({"_a": a, "_b": b}).join(each, ["_a", "_b"]), results).drop("_a", "_b", "_tokens", "_known", "_base", "_own")


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Batches cut to the texts laid out at once, with these texts and their tokens."""
    for batch in batches:
        done = 0
        for texts in slices(batch.column(2), TEXT_AT_ONCE):
            yield (batch.slice(done, len(texts)), texts, *tokens(texts))
            done += len(texts)


def _rare_figures(model: WordModel, total: int) -> list[Column]:
    """Of a token joined with its word and the word before it: what ``_PARTS`` has after the keys, but for ``own``."""
    count = F.coalesce("count", F.lit(0))
    chances = F.coalesce("chances", F.array(*map(F.lit, model.unseen)))
    opens = F.coalesce("opens", F.array_repeat(F.lit(1.0), SAMPLES))
    rest = sum((chances[i] * opens[i] for i in range(SAMPLES)), F.lit(0.0)) / SAMPLES
    return [
        (1 / (STRENGTH + F.coalesce("customers", F.lit(0)))).alias("share"),
        rest.alias("rest"),
        F.lit(1).cast("long").alias("tokens"),
        (count > 0).cast("long").alias("known"),
        F.log10((count + 1) / total).alias("base"),
    ]


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learnt from six sevenths of the documents."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    model = train(docs.where(~held_out(F.col("doc_id"), 7, 2)))
    scores = score(docs, model)
    return scores.select("doc_id", held_out(F.col("doc_id"), 7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
