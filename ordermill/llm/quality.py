"""Quality rules: how much a text reads like trusted text rather than like the corpus.

Words and word pairs are hashed into buckets. Two multinomials over the buckets, one of
trusted texts and one of the whole corpus, give each bucket a log-likelihood ratio; a
text's score is its mean. Simple rules on length and repetition come first. All of it is
SQL functions; only the fixed number of bucket sums reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.columns import about, let, number_table
from ordermill.llm.text import WHITE_SPACE, read_documents, with_results, words

BUCKETS = 1 << 15

# Trusted documents that the target is learnt from; their ids are broadcast.
TRUSTED_DOCUMENTS = 50_000

# Counts by which a bucket's ratio leans towards one, so that rare n-grams stay neutral.
SMOOTHING = 2.0

# Texts whose mean log-likelihood ratio is below this go.
THRESHOLD = -0.1

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def gram_buckets(tokens: Column) -> Column:
    """Buckets of all words and all pairs of neighbouring words."""
    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    pairs = lambda h: F.transform(F.slice(F.arrays_zip(h.alias("a"), F.slice(h, 2, F.greatest(F.size(h), F.lit(1))).alias("b")), 1, F.greatest(F.size(h) - 1, F.lit(0))), lambda p: F.xxhash64(p))
    return F.transform(let(hashes, lambda h: F.concat(h, pairs(h))), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def train(texts: DataFrame) -> list[float]:
    """Log-likelihood ratio, trusted to all, of every bucket; ``texts`` has ``text`` and ``trusted``."""
    grams = texts.select("trusted", F.explode(gram_buckets(words(F.col("text")))).alias("bucket"))
    counts = np.zeros((2, BUCKETS))
    for row in grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("trusted").alias("trusted")).collect():
        counts[:, row["bucket"]] = row["n"], row["trusted"]
    share = counts[1].sum() / max(counts[0].sum(), 1)
    return np.log((counts[1] + SMOOTHING) / (counts[0] * share + SMOOTHING)).tolist()


def repeated_words(tokens: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more in the text."""
    three = lambda h: F.slice(F.arrays_zip(h.alias("a"), F.slice(h, 2, F.size(h)).alias("b"), F.slice(h, 3, F.size(h)).alias("c")), 1, F.size(h) - 2)
    placed = F.transform(let(F.transform(tokens, lambda w: F.xxhash64(w)), three), lambda t, i: F.struct(F.xxhash64(t).alias("window"), i.alias("at")))
    # Sorted, equal windows are neighbours; both places of each such pair are kept.
    alike = lambda s: F.filter(F.arrays_zip(s.alias("a"), F.slice(s, 2, F.size(s)).alias("b")), lambda p: p["a"]["window"] == p["b"]["window"])
    places = F.sort_array(F.array_distinct(F.flatten(F.transform(let(F.sort_array(placed), alike), lambda p: F.array(p["a"]["at"], p["b"]["at"])))))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered"))
    covered = F.aggregate(places, start, lambda acc, at: F.struct(at.alias("last"), (acc["covered"] + F.least(F.lit(3), at - acc["last"])).alias("covered")), lambda acc: acc["covered"])
    return F.when(F.size(tokens) > 3, covered).otherwise(0)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def judge(df: DataFrame, model: list[float], text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``df`` with counts, ``base_failed``, ``score`` (mean log-likelihood ratio) and ``kept``.

    NULL and empty texts have no words, score 0 and fail on length. Columns named like the
    results are replaced; rows that repeat are each judged."""
    whole = F.coalesce(F.col(text), F.lit(""))
    table = number_table(model)

    def measures(tokens: Column) -> Column:
        total = lambda grams: F.aggregate(grams, F.lit(0.0), lambda acc, b: acc + F.get(table, b)) / F.greatest(F.size(grams), F.lit(1))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.aggregate(tokens, F.lit(0).cast("bigint"), lambda acc, w: acc + F.length(w)).alias("word_chars"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
            let(gram_buckets(tokens), total).alias("score"),
        )

    m = "_measures"
    measured = df.withColumn(m, let(words(whole), measures))
    n_words, repeats = F.col(m)["n_words"], F.col(m)["n_repeat_words"]
    failed = (n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED_PERCENT * n_words)
    results = {
        "n_words": n_words,
        "word_chars": F.col(m)["word_chars"],
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": repeated_lines(whole).cast("long"),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "score": F.col(m)["score"],
        "kept": ~failed & (F.col(m)["score"] >= threshold),
    }
    return with_results(measured, results).drop(m)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document judged against those labelled as good."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    good = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    trusted = about(good, TRUSTED_DOCUMENTS, "doc_id").withColumn("trusted", F.lit(True))
    marked = docs.join(F.broadcast(trusted), "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    return judge(docs, train(marked)).drop("text")
