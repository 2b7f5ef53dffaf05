"""Secret scans: rules for well-known forms, and Markov models for the rest.

Three rules find credentials by their form. Any other long run of key characters
is compared under two character Markov models, one of random strings and one of
ordinary identifiers, by the log-likelihood ratio of its character pairs.
All of it is built from SQL functions, in time linear in a text's length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.columns import about, let, number_table, running_total
from ordermill.llm.text import read_documents, with_results


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``value`` has at least ``least`` characters. Every match
    holds one of ``hints`` in either case, which is quicker to look for first."""

    kind: str
    pattern: str
    value: int
    least: int
    hints: tuple[str, ...] = ()

    def may_match(self, text: Column) -> Column:
        matches = text.rlike(self.pattern)
        return reduce(lambda a, b: a | b, [F.lower(text).contains(h) for h in self.hints]) & matches if self.hints else matches


ASSIGN = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, ("passw", "secret", "token", "api"))
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 0, 18, ("akia",))
HEX = Rule("hex", r"[0-9a-f]{16,}", 0, 16)
RULES = (ASSIGN, ACCESS, HEX)
RANDOM = Rule("random", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}", 0, 16)
KINDS = [r.kind for r in (*RULES, RANDOM)]

SPANS = "array<struct<start: bigint, rank: int, end: bigint>>"

# Character pairs are numbered first * CODES + second; key characters are all ASCII.
CODES = 128

# Documents that ordinary identifiers and real credentials are taken from, and digests that stand for random strings.
SAMPLE_DOCUMENTS = 5_000
SAMPLE_DIGESTS = 10_000

# Pairs that a character's overall frequency counts for beside the pairs seen.
_LEANING = 20.0

# Mean log-likelihood ratio per character pair from which a string counts as random.
THRESHOLD = 0.3


def _matches(text: Column, rule: Rule, is_secret: Callable[[Column], Column] | None, build: Callable[[Column, Column], Column], none: Column | None = None) -> Column:
    """``build(gaps, matches)`` for a text that matches the rule, else ``none``
    (by default the text). The text is gap 0,
    match 0, gap 1 and so on, up to a last gap; matches have ``whole`` and ``valid``."""

    def split(t: Column) -> Column:
        pattern = F.lit(rule.pattern)
        whole = F.regexp_extract_all(t, pattern, F.lit(0))
        value = F.regexp_extract_all(t, pattern, F.lit(rule.value)) if rule.value else whole
        valid = lambda v: (F.length(v) >= rule.least) & (is_secret(v) if is_secret else F.lit(True))
        matches = F.zip_with(whole, value, lambda w, v: F.struct(w.alias("whole"), valid(v).alias("valid")))
        return F.when(rule.may_match(t), build(F.split(t, rule.pattern, -1), matches)).otherwise(t if none is None else none)

    return let(text, split)


def spans(text: Column, rule: Rule, is_secret: Callable[[Column], Column] | None = None) -> Column:
    """Start and end (exclusive) in code points of the rule's valid matches, in order."""
    rank = KINDS.index(rule.kind)

    def build(gaps: Column, matches: Column) -> Column:
        def located(found: Column) -> Column:
            ends = running_total(F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.length(g) + F.length(m["whole"])))
            placed = F.zip_with(found, ends, lambda m, end: F.struct((end - F.length(m["whole"])).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), m["valid"].alias("valid")))
            return F.transform(F.filter(placed, lambda s: s["valid"]), lambda s: F.struct(s["start"], s["rank"], s["end"]))

        return let(matches, located).cast(SPANS)

    return _matches(text, rule, is_secret, build, F.array().cast(SPANS))


def replaced(text: Column, rule: Rule, by: Callable[[Column], Column], is_secret: Callable[[Column], Column] | None = None) -> Column:
    """The text with ``by(match)`` in place of each valid match."""
    build = lambda gaps, matches: F.array_join(F.flatten(F.zip_with(gaps, matches, lambda g, m: F.array(g, F.when(m["valid"], by(m["whole"])).otherwise(F.coalesce(m["whole"], F.lit("")))))), "")
    return _matches(text, rule, is_secret, build)


def without_known(text: Column) -> Column:
    """The text with the rules' matches blanked out, so that positions stay."""
    return reduce(lambda t, rule: replaced(t, rule, lambda m: F.repeat(F.lit(" "), F.length(m))), RULES, text)


def identifiers(text: Column) -> Column:
    """Runs of six or more key characters outside the rules' matches."""
    return F.regexp_extract_all(without_known(text), F.lit(r"[A-Za-z0-9+/_=-]{6,}"), F.lit(0))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of every pair of ASCII characters.

    ``samples`` has ``value`` and ``is_random``; NULLs and other characters are left out. Pairs
    are counted on the executors, and their fixed number of sums makes the table."""
    codes = F.transform(F.split("value", ""), lambda c: F.ascii(c))
    pairs = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes), F.lit(1))), lambda a, b: F.when((a < CODES) & (b < CODES), a * CODES + b))
    counted = samples.where("value IS NOT NULL").select("is_random", F.explode(pairs).alias("pair")).where("pair IS NOT NULL").groupBy("is_random", "pair").count()
    counts = {True: [0.0] * CODES**2, False: [0.0] * CODES**2}
    for row in counted.collect():
        counts[row["is_random"]][row["pair"]] = row["count"]
    return _log_ratios(counts[True], counts[False])


def _log_ratios(random: list[float], ordinary: list[float]) -> list[float]:
    def chances(counts: list[float]) -> np.ndarray:
        """Chance of the second character after the first, leaning on how common the second is."""
        pairs = np.array(counts).reshape(CODES, CODES)
        common = (pairs.sum(axis=0) + 1) / (pairs.sum() + CODES)
        return (pairs + _LEANING * common) / (pairs.sum(axis=1, keepdims=True) + _LEANING)

    return np.log(chances(random) / chances(ordinary)).ravel().tolist()


def looks_random(model: list[float], threshold: float = THRESHOLD) -> Callable[[Column], Column]:
    """Tells random strings from identifiers under a model from ``train``."""
    table = number_table(model)

    def judge(value: Column) -> Column:
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))
        step = lambda acc, c: F.struct(F.ascii(c).alias("last"), (acc["total"] + F.when(acc["last"] >= 0, F.get(table, acc["last"] * CODES + F.ascii(c))).otherwise(0.0)).alias("total"))
        return F.aggregate(F.split(value, ""), start, step, lambda acc: acc["total"] > threshold * (F.length(value) - 1))

    return judge


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Strings labelled for ``train``: credentials that the rules find and encoded digests are
    random; other runs of key characters in the texts are ordinary."""
    some = about(docs.select(F.coalesce(text, F.lit("")).alias("text")), SAMPLE_DOCUMENTS, "text")
    known = F.concat(*[F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.value)) for r in RULES])
    found = some.select(F.explode(known).alias("value"), F.lit(True).alias("is_random")).where(F.length("value") >= 12)
    ordinary = some.select(F.explode(identifiers(F.col("text"))).alias("value"), F.lit(False).alias("is_random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    digests = docs.sparkSession.range(SAMPLE_DIGESTS).select(F.explode(F.array(F.base64(F.unhex(digest)), F.upper(digest))).alias("value"), F.lit(True).alias("is_random"))
    return found.unionByName(ordinary).unionByName(digests)


def scan(df: DataFrame, model: list[float], text: str = "text") -> DataFrame:
    """``df`` with ``secrets``, an array of (kind, start, end) by start, then kind.

    Positions are in code points, the end exclusive. NULL and empty texts have none. A column
    named ``secrets`` is replaced; rows that repeat are each scanned."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rest = lambda known: F.when(F.size(known) > 0, without_known(whole)).otherwise(whole)
    found = let(F.concat(*[spans(whole, r) for r in RULES]), lambda known: F.concat(known, spans(rest(known), RANDOM, looks_random(model))))
    kinds = F.array(*map(F.lit, KINDS))
    ordered = F.transform(F.sort_array(found), lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), s["start"], s["end"]))
    return with_results(df, {"secrets": ordered})


def redact(df: DataFrame, model: list[float], text: str = "text", mark: str = "<redacted>") -> DataFrame:
    """``df`` with ``mark`` in place of every secret in its text; all rows and columns stay."""
    clean = reduce(lambda t, r: replaced(t, r, lambda m: F.lit(mark)), RULES, F.col(text))
    return df.withColumn(text, replaced(clean, RANDOM, lambda m: F.lit(mark), looks_random(model)))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many per rule, and where all of them are."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    found = scan(docs, train(labelled_samples(docs))).select("doc_id", "secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != RANDOM.kind)
    return found.select("doc_id", *[number(r.kind).alias(f"n_{r.kind}") for r in RULES], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
