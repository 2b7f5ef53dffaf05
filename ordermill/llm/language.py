"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts trigrams per language on the executors; only the matrix of
``languages x BUCKETS`` sums reaches the driver, whatever the corpus size. The
log-probability matrix is broadcast, and each batch of texts is scored as a
sparse text-by-trigram matrix times that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.text import code_points, read_documents, slices, with_results

BUCKETS = 1 << 15
UNDETERMINED = "und"
SMOOTHING = 0.5

# Row of the training counts that holds a language's number of texts.
_TEXTS = -1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    priors: np.ndarray  # log, one per language
    weights: np.ndarray  # log, languages x BUCKETS


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every lower-cased character trigram, and where each text's start.
    Every text has at least one trigram, as texts are padded with spaces."""
    codes, starts = code_points([t.lower() for t in texts])
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    # The last two trigrams of a text reach into the next one.
    own = np.ones(len(mixed), dtype=bool)
    own[starts[1:] - 1] = own[starts[1:] - 2] = False
    return (mixed[own] >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32), starts - 2 * np.arange(len(starts))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            own = batch.column("text").filter(pa.compute.equal(batch.column("lang"), lang))
            texts[lang] = texts.get(lang, 0) + len(own)
            total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            for part in slices(own):
                total += np.bincount(trigram_buckets(part)[0], minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([lang] * (len(used) + 1), pa.string()), "bucket": pa.array([_TEXTS, *used], pa.int32()), "n": pa.array([texts[lang], *total[used]], pa.int64())}
        )


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row of ``labelled`` that has both a text and a language.
    Without such rows the model knows no language and leaves all texts undetermined."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sums = rows.mapInArrow(_count_batches, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(sums.column("lang").to_pylist(), dtype=object)
    buckets, n = sums.column("bucket").to_numpy(), sums.column("n").to_numpy()
    languages = sorted(set(names))
    priors, weights = np.zeros(len(languages)), np.zeros((len(languages), BUCKETS))
    for i, name in enumerate(languages):
        own = names == name
        counted = own & (buckets != _TEXTS)
        weights[i, buckets[counted]] = n[counted]
        priors[i] = n[own & (buckets == _TEXTS)].sum()
    weights = np.log((weights + SMOOTHING) / (weights + SMOOTHING).sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.log(priors / max(priors.sum(), 1)), weights)


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score``, the language's posterior probability."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def best_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            langs, scores = [], []
            for part in slices(batch):
                buckets, starts = trigram_buckets(part)
                logs = np.stack([np.add.reduceat(w[buckets], starts) for w in known.weights], axis=1) + known.priors
                best = logs.argmax(axis=1)
                langs.extend(known.languages[i] for i in best)
                scores.append(1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])

    return best_language(text)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (0 to 1).

    Texts that are NULL or hold no letter get ``und`` with score 0, as does every
    text when the model knows no language. Columns of ``df`` named like the two
    results are replaced; rows that repeat are each scored."""
    lettered = has_letter(F.col(text))
    if not model.languages:
        return with_results(df, {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    found = predict(df.sparkSession, model, F.col(text))
    return with_results(
        df, {"lang_pred": F.when(lettered, found["lang"]).otherwise(UNDETERMINED), "score": F.when(lettered, found["score"]).otherwise(0.0)}
    )


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang", held_out(F.col("doc_id"), 3, 1).alias("held_out"))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def determined(df: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The rows of ``df`` whose text is in a language that can be told: those that are
    undetermined, or split between languages, go. If no row names its language, none can be
    learnt, and every text with a letter stays. Columns stay as they are."""
    model = train(df)
    if not model.languages:
        return df.where(has_letter(F.col("text")))
    judged = identify(df.select(F.struct("*").alias("row"), F.col("text")), model)
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select("row.*")
