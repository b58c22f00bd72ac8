"""Mixing sources to target weights in blocks of equal size.

Blocks of equal word counts are awarded to sources one by one by the highest quotient
target / (2 * blocks so far + 1) (the Sainte-Lague rule), which gives every shard of the mix
whole quotas.  A seeded hash then picks the blocks; a source that owes more blocks than it
has repeats all of them first.

Sources too small for such blocks are apportioned among themselves, tier by tier.  Each tier
halves the block of the one before it and awards by the same quotients, down to a fixed lowest
one, so that no tier has to be ranked as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.llm.frames import stored, with_start

#: A source's target is at least this many blocks, or its blocks are single words.
LEAST_BLOCKS = 128
_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but spaces and the control characters 9 to 13."""
    gaps = F.size(F.split(text, _SPACE)) - 1
    edges = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0) + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)
    return F.when(text.isNull() | ~text.rlike(r"[^\x20\x09-\x0D]"), 0).otherwise(gaps + 1 - edges).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words each source (source, source_size) should give: `share` of all words by weight.

    Weights repeat over the sources in order, nulls last.  No target exceeds `most` times its
    source's size; what is cut off goes to the other sources by weight.
    """
    ranked = totals.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    filled = ranked.withColumn("_weight", weight).withColumn("_limit", limit).withColumn("_level", limit / weight)
    order = Window.orderBy("_level", "_rank")
    everything = Window.partitionBy()
    # Sources reach their limits in the order of limit / weight; the level that all others share
    # is the highest one that does not pass the limit of the next source.
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )) / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        filled.withColumn("_try", level)
        .withColumn("_shared", F.max(F.when(F.col("_try") <= F.col("_level"), F.col("_try"))).over(everything))
        .select("source", "source_size", F.least("_limit", F.coalesce(F.col("_shared"), F.col("_level")) * F.col("_weight")).alias("target"))
    )


def block_quotas(targets: DataFrame, blocks: int) -> DataFrame:
    """Award `blocks` blocks to the sources of (source, target) by the highest quotients."""
    everything = Window.partitionBy()
    # No source can win more than this many blocks, so fewer quotients than blocks + 2 * sources compete.
    most = F.col("target") * (F.lit(blocks) + F.count(F.lit(1)).over(everything) / 2) / F.sum("target").over(everything) + 1
    bids = targets.withColumn("_most", F.coalesce(most, F.lit(0.0))).select(
        "source", F.explode(F.sequence(F.lit(0), F.col("_most").cast("int"))).alias("_held"), "target"
    ).where("target > 0")
    won = bids.orderBy((F.col("target") / (2 * F.col("_held") + 1)).desc(), "source", "_held").limit(blocks)
    return won.groupBy("source").agg(F.count(F.lit(1)).alias("quota"))


def mix_documents(
    docs: DataFrame, weights: tuple[int, ...], share: float, most: float, seed: int,
    shards: int = 4, shard_blocks: int = 4096,
) -> DataFrame:
    """How many words of each document the mix takes: (doc_id, size, source, source_size, target, taken).

    Repeats count, so `taken` may be up to `most` times the document's size.  Null texts have no
    words; null is a source of its own.  The same rows and seed give the same mix.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "mix-targets")
    total = targets.agg(F.sum("target")).first()[0] or 0
    block = max(1, math.ceil(total / (shards * shard_blocks)))
    large = targets.where(F.col("target") >= LEAST_BLOCKS * block)
    shared = large.agg(F.sum("target")).first()[0] or 0
    quotas = block_quotas(large, round(shared / block / shards)).select(F.col("source").alias("_source"), (F.col("quota") * shards).alias("quota"))
    tier = F.when(F.col("target") > 0, F.greatest(F.lit(0), F.ceil(F.log2(F.lit(float(LEAST_BLOCKS * block)) / F.col("target"))))).otherwise(0)
    # The lowest quotient that wins a block of a tier is half the block, which rounds target / block.
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round((F.col("target") - whole * F.col("source_size")) / F.col("block"))
    lines = (
        targets.join(quotas, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("small", F.col("target") < LEAST_BLOCKS * block)
        .withColumn("block", F.when(F.col("small"), F.greatest(F.lit(1), F.floor(F.lit(block) / F.pow(F.lit(2.0), tier)))).otherwise(block).cast("long"))
        .withColumn("n_blocks", F.ceil(F.col("source_size") / F.col("block")))
        .withColumn("quota", F.when(F.col("small"), whole * F.col("n_blocks") + rest).otherwise(F.coalesce("quota", F.lit(0))).cast("long"))
        .withColumn("quota", F.least("quota", F.col("n_blocks") * F.lit(int(most))))
        .select("source", "source_size", "target", "block", "n_blocks", "quota", "small")
    )
    # One entry for each block of a source: whether a part-pass takes it, by seeded rank.
    numbered = lines.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks"))).alias("_block"))
    # Blocks of small sources may be shorter than documents; picked in a row, they take documents whole.
    turned = F.pmod(F.col("_block") + F.pmod(F.xxhash64(F.lit(seed), "source"), F.greatest("n_blocks", F.lit(1))), F.greatest("n_blocks", F.lit(1)))
    picking = F.when(F.col("small"), turned).otherwise(F.xxhash64(F.lit(seed), "source", "_block"))
    rank = F.row_number().over(Window.partitionBy("source").orderBy(F.col("_block") == F.col("n_blocks"), picking, "_block"))
    extra = F.when(F.col("n_blocks") > 0, F.col("quota") % F.col("n_blocks")).otherwise(0)
    picked = numbered.withColumn("_picked", (rank <= extra).cast("int"))
    before = F.coalesce(F.sum("_picked").over(Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = (
        picked.withColumn("_before", before)
        .groupBy("source", "source_size", "target", "block", "n_blocks", "quota")
        .agg(F.sort_array(F.collect_list(F.struct("_block", "_before", "_picked"))).alias("picks"))  # n_blocks + 1 entries
        .select(
            F.col("source").alias("_source"), "source_size", "target", "block",
            F.when(F.col("n_blocks") > 0, F.floor(F.col("quota") / F.col("n_blocks"))).otherwise(0).alias("passes"), "picks",
        )
    )

    def picked_before(word: Column) -> Column:
        pick = F.element_at("picks", (F.floor(word / F.col("block")) + 1).cast("int"))
        return pick["_before"] * F.col("block") + pick["_picked"] * (word % F.col("block"))

    placed = with_start(rows, ["source"], "doc_id", F.col("size"), "_start", chunks)
    taken = F.col("passes") * F.col("size") + picked_before(F.col("_start") + F.col("size")) - picked_before(F.col("_start"))
    return placed.join(stored(plan, "mix-plan"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source", "source_size", "target", taken.cast("long").alias("taken")
    )
