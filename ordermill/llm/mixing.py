"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is as large as the corpus. It is dealt out in blocks of equal size: each block
goes to the source with the highest quotient of its target and an odd number, then, in
the same way, to one of the source's shards. A shard lays its documents end to end in a
seeded order and gives the blocks from its start on, over again if it owes more than it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.text import read_documents, with_results, words

WEIGHTS = (5, 2, 1)

# No source, and no document, counts for more than so many times its size.
MOST_REPEATS = 3

# Words in a block, and documents in a shard on average, so that a large source spreads over tasks.
BLOCK = 50
SHARD_DOCUMENTS = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Per ``source``: its ``source_size`` and ``target``, from rows with ``source`` and ``size``.

    Sources in code-point order, NULL last, take the weights in turn, over and over, and share the
    total size by weight. A target stops at ``MOST_REPEATS`` times its source's size, and
    the others share what is over by weight. The window without a partition holds one row per source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int")))
    # Sources stop in the order of their limit per weight. A source has stopped if, were all before it at their
    # limits, its share of the rest would exceed its own.
    limit = MOST_REPEATS * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = left / F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = weighed.withColumn("share", share).withColumn("free", F.col("share") * F.col("weight") <= limit)
    level = F.min(F.when(F.col("free"), F.struct(limit / F.col("weight"), F.col("share")))).over(everything)["share"]
    return shared.select("source", "source_size", "documents", F.when(F.col("free"), level * F.col("weight")).otherwise(limit).cast("double").alias("target"))


def apportion(claims: DataFrame, blocks: Column, group: Sequence[str] = ()) -> DataFrame:
    """``claims`` with ``quota``: of each group's ``blocks``, one at a time goes to the row with the
    highest ``target / (2 * quota + 1)``; ties go to the lower ``place``.

    Every row surely gets what it would at a slightly higher price per block. Only the
    last blocks, at most about three per row, are ranked."""
    all_of = Window.partitionBy(*group)
    sure = claims.withColumn("_blocks", blocks).withColumn("_claims", F.count("*").over(all_of)).withColumn("_total", F.sum("target").over(all_of))
    fair = F.when(F.col("_total") > 0, F.col("target") / F.col("_total") * F.col("_blocks")).otherwise(0.0)
    slack = F.when(F.col("_blocks") > 0, F.col("_claims") / (2 * F.col("_blocks"))).otherwise(0.0)
    sure = sure.withColumn("_fair", fair).withColumn("_slack", slack)
    sure = sure.withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_fair") * (1 - F.col("_slack")) + 0.5)))
    sure = sure.withColumn("_left", F.col("_blocks") - F.sum("_sure").over(all_of))
    more = F.sequence(F.lit(0).cast("bigint"), F.ceil(2 * F.col("_fair") * F.col("_slack")) + 1)
    asked = sure.where("target > 0").select(*group, "place", "_left", "target", "_sure", F.explode(more).alias("_more"))
    asked = asked.withColumn("_quotient", F.col("target") / (2 * (F.col("_sure") + F.col("_more")) + 1))
    ranked = asked.withColumn("_rank", F.row_number().over(all_of.orderBy(F.desc("_quotient"), "place"))).where("_rank <= _left")
    won = ranked.groupBy(*group, "place").agg(F.count("*").alias("_won"))
    return sure.join(won, [*group, "place"], "left").withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0))).select(*[f"`{c}`" for c in claims.columns], "quota")


def mix(df: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", seed: int = 7, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``df`` without its text, with ``size``, ``source_size``, ``target`` and ``taken``: the words
    that the mix takes from each row, repeats counted, at most ``MOST_REPEATS`` times its size.

    A NULL source is a source of its own; NULL and empty texts have size 0 and give nothing. The order
    within a shard depends on the seed and the key alone; rows with equal keys are ordered by size.
    Columns named like the results are replaced."""
    sized = with_results(df, {"size": F.size(words(F.col(text))).cast("long")}).drop(text).withColumnRenamed(source, "source")
    # Words are counted once; what follows reads the sizes.
    sized = sized.checkpoint()
    sources = source_targets(sized, weights).withColumn("place", F.xxhash64("source"))
    sources = apportion(sources, F.round(F.sum("source_size").over(Window.partitionBy()) / BLOCK).cast("long"))
    shards = F.ceil(F.col("documents") / SHARD_DOCUMENTS)
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target", F.col("quota").alias("_quota"), shards.alias("_shards"))
    dealt = sized.drop("source_size", "target", "taken").join(sources, F.col("source").eqNullSafe(F.col("_source")))
    dealt = dealt.withColumn("_order", F.xxhash64(F.lit(seed), F.col(key))).withColumn("place", F.pmod(F.xxhash64("_order"), F.col("_shards")))
    shard_sizes = dealt.groupBy("_source", "place").agg(F.sum("size").alias("target"), F.first("_quota").alias("_quota"))
    named = shard_sizes.withColumn("_source", F.xxhash64("_source"))
    quotas = apportion(named, F.col("_quota"), ["_source"]).select(F.col("_source").alias("_id"), F.col("place").alias("_place"), F.col("target").alias("_shard_size"), (F.col("quota") * BLOCK).alias("_owed"))
    placed = dealt.join(quotas, (F.xxhash64("_source") == F.col("_id")) & (F.col("place") == F.col("_place")))
    before = F.sum("size").over(Window.partitionBy("_id", "_place").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    owed = F.least(F.col("_owed"), MOST_REPEATS * F.col("_shard_size"))
    rounds = F.when(F.col("_shard_size") > 0, F.floor(owed / F.col("_shard_size"))).otherwise(0)
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), owed - rounds * F.col("_shard_size") - before))
    own = [c for c in sized.columns if c not in ("size", "source_size", "target", "taken")]
    return placed.withColumn("taken", taken.cast("long")).select(*[f"`{c}`" for c in own], "size", "source_size", "target", "taken").withColumnRenamed("source", source)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix as large as the corpus takes from every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "source", "text")
    return mix(docs).drop("source")
