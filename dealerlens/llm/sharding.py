"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every key has a place on a ring, and so has each shard, many times over.  A key goes to the
first shard clockwise that still has room; no shard takes more than `slack` above its even
share, so sizes are balanced, and adding a shard moves few keys.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.frames import stored, with_start

_RING = 1 << 62


def _place(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "big") % _RING


def walk_ring(loads: list[tuple[int, int]], shards: int, virtual: int, slack: float) -> list[int]:
    """The shard of each (ring position, size), the largest placed first.

    A load that fits nowhere, because it is larger than any room left, goes to the emptiest shard.
    """
    nodes = sorted((_place(f"{shard}/{copy}"), shard) for shard in range(shards) for copy in range(virtual))
    places = [place for place, _ in nodes]
    room = [(1 + slack) * sum(size for _, size in loads) / shards] * shards
    chosen = [0] * len(loads)
    for i in sorted(range(len(loads)), key=lambda i: (-loads[i][1], loads[i][0])):
        position, size = loads[i]
        at = bisect_left(places, position)
        ring = (nodes[(at + step) % len(nodes)][1] for step in range(len(nodes)))
        chosen[i] = next((shard for shard in ring if room[shard] >= size), max(range(shards), key=room.__getitem__))
        room[chosen[i]] -= size
    return chosen


def shard_rows(
    rows: DataFrame, shards: int, virtual: int = 128, slack: float = 0.005, cells: int = 8192
) -> DataFrame:
    """Add `shard` and a gapless `slot` within it to rows of (doc_id, group_hash, size, ...).

    Rows with one `group_hash` stay together unless the group exceeds a shard's even share; such
    a group's rows are placed one by one.  The ring is divided into `cells`, which are placed
    whole, but for keys above 1/`cells` of all bytes, which have places of their own; so the
    driver handles 2 * `cells` loads at most, however large the table.  An empty table gives an
    empty result.  Rows without a doc_id count as one more document.
    """
    spark = rows.sparkSession
    rows = stored(rows, "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    sizes = rows.groupBy("group_hash").agg(F.sum("size").alias("size"))
    large = [r[0] for r in sizes.where(F.col("size") * shards > total).collect()]  # fewer than `shards`
    keyed = rows.withColumn(
        "_key", F.when(F.col("group_hash").isin(large), F.xxhash64("doc_id", F.lit(1))).otherwise(F.col("group_hash"))
    )
    heavy = keyed.groupBy("_key").agg(F.sum("size").alias("size")).withColumn(
        "own", F.when(F.col("size") * cells > total, F.col("_key"))
    ).withColumn("cell", F.pmod("_key", F.lit(cells)))
    loads = heavy.groupBy("own", "cell").agg(F.sum("size").alias("size")).collect()
    width = _RING // cells
    positions = [(r["cell"] * width + (r["own"] or 0) % width, r["size"]) for r in loads]
    shard_of = walk_ring(positions, shards, virtual, slack)
    places = {(r["own"], r["cell"]): s for r, s in zip(loads, shard_of, strict=True)}
    own = spark.createDataFrame([(k[0], s) for k, s in places.items() if k[0] is not None], "_key long, _own int")
    common = spark.createDataFrame([(k[1], s) for k, s in places.items() if k[0] is None], "_cell long, _common int")
    placed = (
        keyed.withColumn("_cell", F.pmod("_key", F.lit(cells)))
        .join(F.broadcast(own), "_key", "left")
        .join(F.broadcast(common), "_cell", "left")
        .select(*rows.columns, F.coalesce("_own", "_common").alias("shard"))
    )
    chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return with_start(placed, ["shard"], "doc_id", F.lit(1), "slot", chunks)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shards of near-equal bytes for documents; equal texts share a shard.

    A document's size is its text's UTF-8 bytes plus 1; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    return shard_rows(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group_hash"),
        ),
        shards,
    )
