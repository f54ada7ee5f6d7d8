"""Graph analytics over reaction edges: connected components and PageRank.

Both run as iterated DataFrame joins and aggregations.  Every round's
result is checkpointed into the session's shared checkpoint folder, which
cuts the lineage (a lost executor recomputes one round, not all of them)
and keeps plans small.  Only convergence figures (a few numbers per round)
reach the driver.

Components follow the large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round
hooks every vertex to the smallest id in its neighbourhood, so the number
of rounds grows with the logarithm of the graph size, not its diameter.
A hub's neighbourhood is reduced with ``min`` (partial aggregation), never
collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.session import checkpoint_dir


def _per_key(df: DataFrame, key: str, agg: Column) -> DataFrame:
    """``agg`` for each ``key``, to be joined back to rows of which one key may hold most.

    Grouping by a struct keeps Spark from reusing the aggregation's partitions
    for the join.  Both of its sides are then plain shuffles, and adaptive
    execution can split the hot key.
    """
    return df.groupBy(F.struct(key).alias("_key")).agg(agg).select(F.col(f"_key.{key}").alias(key), F.col("*")).drop("_key")


def _undirected(links: DataFrame) -> DataFrame:
    """Distinct undirected pairs ``(u, v)`` with ``u > v``; self links dropped."""
    return links.select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).filter(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = _per_key(both, "u", F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    out = both.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # e holds (u, v) with u > v: every vertex with its smaller neighbours.
    m = _per_key(e, "u", F.min("v").alias("m"))
    joined = e.join(m, "u")
    hooked = joined.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return hooked.unionByName(own).distinct()


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(id, component, size)`` for every id in ``links(a, b)``.

    ``component`` is the smallest id (code-point order) reachable from the
    vertex; a vertex with only self links is alone.
    """
    checkpoint_dir(links.sparkSession)
    vertices = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id"))).distinct()
    e = _undirected(links).checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        # Converged when no parent has a parent: every edge points at a root.
        if e.join(e.select(F.col("v").alias("u")).distinct(), "u", "left_semi").limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    parent = e.select(F.col("u").alias("id"), F.col("v").alias("component"))
    labelled = vertices.join(parent, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
    sizes = _per_key(labelled, "component", F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("id", "component", "size")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 300,
) -> DataFrame:
    """``(id, score)``: PageRank of the weighted directed graph ``edges(src, dst)``.

    Parallel edges add weight; self edges are ignored.  The mass of vertices
    without out-edges is spread evenly over all vertices, so scores sum to 1.
    Iterates until the L1 change of a round is below ``tol``.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    w = edges.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out = w.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = w.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint()
    vertices = (
        w.select(F.col("src").alias("id"))
        .unionByName(w.select(F.col("dst").alias("id")))
        .distinct()
        .join(out.select(F.col("src").alias("id"), F.lit(False).alias("dangling")), "id", "left")
        .select("id", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint()
    )
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("score"))
    ranks = vertices.select("id", "dangling", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling_mass = float(ranks.filter("dangling").agg(F.sum("score")).first()[0] or 0.0)
    for _ in range(max_iter):
        contrib = trans.join(ranks.select(F.col("id").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("id")
        ).agg(F.sum(F.col("p") * F.col("score")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (
            ranks.select("id", "dangling", F.col("score").alias("old"))
            .join(contrib, "id", "left")
            .select("id", "dangling", "old", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("score"))
            .checkpoint()
        )
        stats = new.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        ranks = new.drop("old")
        dangling_mass = float(stats["dangling_mass"] or 0.0)
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"scores did not converge in {max_iter} rounds")
    return ranks.select("id", "score")
