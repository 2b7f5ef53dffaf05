"""The corpus pipeline: from raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written and
read again before the next one starts. All but the last return documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import bpe, language, mixing, neardup, secrets
from ordermill.llm.text import read_documents
from ordermill.sources.warehouse import ensure_checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.determined(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows are told apart by their place in the files that ``docs`` is read from, as keys can be NULL or repeat."""
    placed = docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place"))
    return neardup.without_near_duplicates(placed, key="_place").drop("_place")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets blacked out."""
    clean = secrets.redact(docs, secrets.train(secrets.labelled_samples(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, to the nearest whole number.

    Rows are told apart by their place in the files that ``docs`` is read from, as keys can be NULL or repeat."""
    docs, place = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")), ["_file", "_row"]
    taken = mixing.mix(docs.select("doc_id", "source", "text", *place)).where("taken > 0")
    copies = taken.select(*place, F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies")).where("_copies > 0")
    return docs.join(copies, place).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop(*place, "_copies", "_copy")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of them and of what they decode to."""
    return bpe.token_digests(docs, bpe.default_vocabulary(), keep_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; each stage's result is kept as Parquet in
    a new folder below the session's checkpoint folder, which must be set."""
    root = f"{ensure_checkpoint_dir(spark, None)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
