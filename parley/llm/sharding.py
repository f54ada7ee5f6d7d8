"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Every row has a place on a ring of ``arcs`` equal arcs.  Each shard owns many
virtual nodes on the ring, and an arc belongs to the next node clockwise.  A
shard takes no more than its share of all bytes plus ``slack``; an arc that
would overflow it goes on clockwise to the next shard with room.  Sizes are
therefore near equal, and when the data or the shard count change, most rows
stay where they are.

Spark sums the bytes of each arc; only that table, whose size is ``arcs`` and
not the input's, reaches the driver, where arcs are placed, largest first.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.tables import documents

#: Arcs of the ring: a power of two, as an arc is the leading bits of a hash.
ARC_BITS = 16


def ring(shards: int, virtual_nodes: int, arcs: int) -> list[tuple[int, int]]:
    """The virtual nodes ``(arc, shard)`` in clockwise order; a shard's nodes never depend on other shards."""
    places = (
        (int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest()) % arcs, s)
        for s in range(shards)
        for v in range(virtual_nodes)
    )
    return sorted(places)


def place_arcs(sizes: Sequence[tuple[int, int]], nodes: Sequence[tuple[int, int]], shards: int, slack: float) -> dict[int, int]:
    """The shard of each ``(arc, size)``: clockwise from the arc, the first with room for it.

    When no shard has room, which takes arcs larger than the slack, the one with the least load takes it.
    """
    limit = sum(size for _, size in sizes) / shards * (1 + slack)
    load = [0] * shards
    placed = {}
    for arc, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        at = bisect_left(nodes, (arc, 0))
        seen: set[int] = set()
        for k in range(len(nodes)):
            shard = nodes[(at + k) % len(nodes)][1]
            if shard not in seen:
                if load[shard] + size <= limit:
                    break
                seen.add(shard)
                if len(seen) == shards:
                    shard = load.index(min(load))
                    break
        load[shard] += size
        placed[arc] = shard
    return placed


def shard_by_bytes(
    rows: DataFrame,
    shards: int,
    size_col: str,
    key_cols: Sequence[str],
    virtual_nodes: int = 128,
    slack: float = 0.0005,
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard, gapless from 0.

    ``key_cols`` give a row's place on the ring; nulls in them are values like
    any other.  Equal keys share an arc and so a shard.  An empty table stays empty.
    """
    spark = rows.sparkSession
    arc = F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - ARC_BITS).cast("int")
    rows = rows.withColumn("_arc", arc)
    sums = rows.groupBy("_arc").agg(F.sum(size_col).alias("size"), F.count(F.lit(1)).alias("n")).collect()
    counts = {r["_arc"]: r["n"] for r in sums}
    placed = place_arcs([(r["_arc"], r["size"]) for r in sums], ring(shards, virtual_nodes, 1 << ARC_BITS), shards, slack)
    before = [0] * shards
    table = []
    for a, s in sorted(placed.items()):
        table.append((a, s, before[s]))
        before[s] += counts[a]
    places = spark.createDataFrame(table, "_arc int, shard int, _before long")
    in_arc = Window.partitionBy("_arc").orderBy(*key_cols)
    return (
        rows.withColumn("_rank", F.row_number().over(in_arc))
        .join(F.broadcast(places), "_arc")
        .withColumn("slot", F.col("_before") + F.col("_rank") - 1)
        .drop("_arc", "_before", "_rank")
    )


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's shard, in ``shards`` shards of near equal bytes.

    A document's size is its text's UTF-8 bytes (null: none) plus 8.  Columns:
    doc_id, size, text_crc32, law ('bytes': sizes are what is balanced),
    shard, slot, grown_shard (null: a row's shard depends on all sizes, so
    none is foretold for one shard more).
    """
    rows = documents(spark, root).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_by_bytes(rows, shards, "size", ["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
