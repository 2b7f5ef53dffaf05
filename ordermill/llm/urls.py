"""URL filters: host and path rules, and gradient-boosted trees for URLs without a rule.

The trees see lexical features only: length, depth, share of digits, entropy, number of
parameters and statistics of the host's suffix. They learn from labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.columns import about, let
from ordermill.llm.text import with_results

ALLOW, BLOCK = "allow", "block"

# A verdict for a host with its subdomains and all paths that start alike; the longest rule wins.
PAGE_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

# Labelled URLs that the trees are fitted on.
TRAINING_URLS = 20_000
TREES = 15
DEPTH = 4

FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_share", "suffix_blocked"]


@dataclass(frozen=True)
class UrlModel:
    trees: PipelineModel | None  # None: only one verdict was seen
    suffixes: DataFrame
    only: str = ALLOW


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = PAGE_RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or NULLs."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, decision).otherwise(verdict)
    return found, verdict


def _suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)
    bits = lambda acc, c: let(share(c), lambda p: acc - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return F.aggregate(F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")), F.lit(0.0), bits)


def _with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Adds the features to rows with ``_url`` and ``_host``."""
    url = F.coalesce("_url", F.lit(""))
    known = urls.withColumn("_suffix", _suffix(F.col("_host"))).join(suffixes, "_suffix", "left")
    digits = F.length(url) - F.length(F.translate(url, string.digits, ""))
    return known.withColumns(
        {
            "_length": F.length(url).cast("double"),
            "_depth": (F.length(url) - F.length(F.replace(url, F.lit("/"), F.lit("")))).cast("double"),
            "_digits": digits / F.greatest(F.length(url), F.lit(1)),
            "_entropy": _entropy(url),
            "_parameters": (F.length(url) - F.length(F.translate(url, "=&", ""))).cast("double"),
            "_suffix_share": F.coalesce("_suffix_share", F.lit(0.0)),
            "_suffix_blocked": F.coalesce("_suffix_blocked", F.lit(0.5)),
        }
    )


def train(urls: DataFrame) -> UrlModel:
    """Learn from rows with ``url`` and ``verdict``; rows without a verdict only count towards how
    common a suffix is. Without both verdicts among them, the one seen (or ``allow``) is the answer."""
    rows = urls.select(F.col("url").alias("_url"), host_and_path(F.col("url"))[0].alias("_host"), "verdict")
    blocked = (F.count_if(F.col("verdict") == BLOCK) + 1) / (F.count("verdict") + 2)
    suffixes = rows.groupBy(_suffix(F.col("_host")).alias("_suffix")).agg(F.count("*").alias("_pages"), blocked.alias("_suffix_blocked"))
    suffixes = suffixes.withColumn("_suffix_share", F.col("_pages") / max(rows.count(), 1)).drop("_pages").checkpoint()
    labelled = about(rows.where("verdict IS NOT NULL"), TRAINING_URLS, "_url")
    seen = [r["verdict"] for r in labelled.select("verdict").distinct().collect()]
    if len(seen) < 2:
        return UrlModel(None, suffixes, *seen)
    examples = _with_features(labelled, suffixes).withColumn("_label", (F.col("verdict") == BLOCK).cast("double"))
    vectors = VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="_features")
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_blocked", maxIter=TREES, maxDepth=DEPTH, seed=7)
    return UrlModel(PipelineModel([vectors, trees.fit(vectors.transform(examples))]), suffixes)


def judge(df: DataFrame, model: UrlModel, url: str = "url", rules: Sequence[tuple[str, str]] = PAGE_RULES) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict``: the longest fitting rule's, else the trees'.

    A NULL URL, or one without ``://``, has an empty host and path, fits no rule and is left to the
    trees. Columns named like the results are replaced; rows that repeat are each judged."""
    host, path = host_and_path(F.col(url))
    rows = df.select(F.struct("*").alias("_row"), F.col(url).alias("_url"), host.alias("_host"), path.alias("_path"))
    if model.trees:
        rows = model.trees.transform(_with_features(rows, model.suffixes))
        verdict = F.when(F.col("_blocked") == 1, BLOCK).otherwise(ALLOW)
    else:
        verdict = F.lit(model.only)
    rule, decided = matching_rule(F.col("_host"), F.col("_path"), rules)
    results = {"host": F.col("_host"), "path": F.col("_path"), "rule": rule, "verdict": F.coalesce(decided, verdict)}
    kept = [F.col(f"_row.`{c}`") for c in df.columns if c.lower() not in results]
    return rows.select(*kept, *[c.alias(name) for name, c in results.items()])


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page's URL. URLs that a rule decides are the labelled ones."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    labelled = pages.select("url", matching_rule(*host_and_path(F.col("url")))[1].alias("verdict"))
    return judge(pages, train(labelled)).drop("url")
