"""Mixing sources to target weights by Sainte-Lague apportionment of equal-token blocks.

The wanted mix is cut into blocks of equally many tokens, small enough for the smallest
target to be met closely.  Blocks go to sources by
highest quotients of their targets, then to each source's shards by highest
quotients of the shards' sizes.  Inside a shard the documents stand in a seeded
order and the shard's quota of blocks is taken from its start, going round again
when the quota exceeds the shard.  Only narrow rows (id, source, size) are moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmill.llm.text import blank_word_count
from seriesmill.session import ensure_checkpoint_dir
from seriesmill.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCKS = 100_000
LEAST_BLOCKS = 100
SHARD_DOCS = 4096


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to rows of (``source``, ``source_size``), one per source.

    Sources in code-point order, null last, take the weights in turn and share the total
    size by weight.  No target exceeds ``most_repeats`` times its source's size; what is cut
    off is shared again by weight, so the others get ``level * weight``.  The sources that
    reach their cap are those with the least cap per weight, which one ordered pass finds.
    """
    everywhere = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    fullest = Window.orderBy("ratio", "place")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        sources.withColumn("place", F.row_number().over(everywhere))
        .withColumn("weight", F.element_at(cycle, ((F.col("place") - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(whole).cast("double"))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(whole))
    )
    share = F.least(F.col("cap"), F.col("level") * F.col("weight"))
    return ranked.select("source", "source_size", F.coalesce(share, F.col("cap")).alias("target"))


def apportion(parties: DataFrame, value: str, seats: Column, within: list[str], order: list[str]) -> DataFrame:
    """Adds ``quota``: the seats of each party by Sainte-Lague's highest quotients.

    ``seats`` is the number to give out among the parties that agree in ``within``; ``order``
    breaks ties.  With a divisor that surely gives out at most ``seats`` the bulk is settled
    at once, and only the few quotients between that and a surely sufficient divisor are ranked.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    key = ["_seats", *within, *order]
    sized = (
        parties.withColumn("_seats", seats.cast("double"))
        .withColumn("_all", F.sum(value).over(group).cast("double"))
        .withColumn("_n", F.count("*").over(group))
    )
    high = F.col("_seats") - F.col("_n") / 2
    sure = F.when((F.col("_all") > 0) & (high > 0), F.floor(F.col(value) * high / F.col("_all") + 0.5)).otherwise(0)
    likely = F.when(F.col("_all") > 0, F.ceil(F.col(value) * (F.col("_seats") + F.col("_n") / 2) / F.col("_all") + 0.5)).otherwise(0)
    bounds = sized.withColumn("_sure", sure.cast("long")).withColumn("_likely", likely.cast("long"))
    left = bounds.withColumn("_left", F.col("_seats") - F.sum("_sure").over(group))
    ranked = left.withColumn("_k", F.explode(F.expr("sequence(_sure, greatest(_sure, _likely))"))).withColumn(
        "_rank", F.row_number().over(group.orderBy((F.col(value) / (2 * F.col("_k") + 1)).desc(), *order, "_k"))
    )
    won = (F.col("_rank") <= F.col("_left")) & (F.col(value) > 0)
    kept = [c for c in parties.columns if c not in key]
    return (
        ranked.groupBy(*within, *order)
        .agg(*[F.first(c).alias(c) for c in kept], (F.first("_sure") + F.sum(won.cast("long"))).alias("quota"))
        .select(*parties.columns, "quota")
    )


def plan_mix(
    docs: DataFrame,
    weights: tuple = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    blocks: int = BLOCKS,
    shard_docs: int = SHARD_DOCS,
    seed: int = 17,
) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    Sizes count blank-separated words; null and empty texts have none and none are taken.
    Null is a source of its own.  Equal rows and equal ids each count as rows of their own.
    The same rows, weights and seed give the same mix however the input is partitioned.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), blank_word_count(F.col("text")).alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sources.select("source", "source_size"), weights, most_repeats)
    sums = targets.agg(F.sum("source_size").alias("total"), F.min(F.when(F.col("target") > 0, F.col("target"))).alias("least")).first()
    total = sums["total"] or 0
    # Every source wants many blocks, however small its target is beside the others.
    block = max(1, min(total // blocks, int((sums["least"] or 0) // LEAST_BLOCKS)))

    quotas = apportion(targets, "target", F.lit(total / block), [], ["source"]).select(
        F.col("source").alias("name"), "source_size", "target", F.col("quota").alias("source_quota")
    )
    shards_of = sources.select(F.col("source").alias("name"), F.ceil(F.col("n_docs") / shard_docs).alias("shards"))
    settled = quotas.join(shards_of, quotas["name"].eqNullSafe(shards_of["name"])).select(quotas["name"], "source_size", "target", "source_quota", "shards")

    dealt = sized.join(settled, sized["source"].eqNullSafe(settled["name"])).withColumn("shard", F.pmod(place, "shards"))
    shards = dealt.groupBy("name", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota"))
    shard_quotas = apportion(shards, "shard_size", F.col("source_quota"), ["name"], ["shard"]).select(
        F.col("name").alias("_name"), F.col("shard").alias("_shard"), "shard_size", "quota"
    )
    in_shard = Window.partitionBy("name", "shard").orderBy(place, "doc_id", "size")
    upto = F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wanted = F.least(F.col("quota") * block, F.col("shard_size") * most_repeats)
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("wanted") / F.col("shard_size"))).otherwise(0)
    rest = F.col("wanted") - F.col("rounds") * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("upto") - F.col("size"))))
    return (
        dealt.withColumn("upto", upto)
        .join(shard_quotas, F.col("name").eqNullSafe(F.col("_name")) & (F.col("shard") == F.col("_shard")))
        .withColumn("wanted", wanted)
        .withColumn("rounds", rounds)
        .select("doc_id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + part).cast("long").alias("taken"))
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: words taken from each, with its source's size and target."""
    return plan_mix(read_table(spark, root, "documents"))
