"""Clusters by subvector dictionaries against plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

from parley.llm import centroids


def brute(rows, k, rounds, dimensions, scale=256, seed=2):
    kept = []
    for vec_id, v in rows:
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v):
            kept.append((vec_id, [math.floor(scale * x) for x in v]))
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centers = [list(v) for _, v in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v: min((apart(v, c), i) for i, c in enumerate(centers))
    for _ in range(rounds):
        members: dict = {}
        for _, v in kept:
            members.setdefault(near(v)[1], []).append(v)
        for i, own in members.items():
            centers[i] = [sum(c) // len(own) for c in zip(*own)]
    return [(vec_id, near(v)[1], near(v)[0]) for vec_id, v in kept], centers


def test_matches_plain_python(spark, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK", 50)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 7, 0.3) for _ in range(5)]) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(200)]  # copies
    rows += [(3, rows[9][1]), (None, rows[5][1]), (None, rows[6][1])]
    # Left out: null, short, long, with a null, not finite.
    rows += [(2000, None), (2001, []), (2002, [1.0] * 4), (2003, [1.0] * 6), (2004, [1.0, None, 1.0, 1.0, 1.0])]
    rows += [(2005, [math.nan] * 5), (2006, [math.inf] * 5), (2007, [1e300] * 4 + [-math.inf])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(7)
    assigned, clusters = centroids.cluster_vectors(table, k=12, rounds=4, dimensions=5)
    want, centers = brute(rows, 12, 4, 5)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, assigned.collect()), key=key) == sorted(want, key=key)
    for r in clusters.collect():
        own = [d for _, c, d in want if c == r["cluster"]]
        assert (r["n"], r["inertia"], r["centroid"]) == (len(own), sum(own), centers[r["cluster"]])
        assert r["total_inertia"] == sum(d for _, _, d in want)


def test_without_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assigned, clusters = centroids.cluster_vectors(table)
    assert assigned.count() == 0 and clusters.count() == 0


def test_every_embedding_is_assigned(spark, sf001):
    got = centroids.embedding_clusters(spark, sf001)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    rows = got.collect()
    table = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    want, centers = brute(table, 40, 5, 64)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in rows) == sorted(want)
    digests = {c: hashlib.sha256(",".join(map(str, centers[c])).encode()).hexdigest() for c in range(40)}
    assert all(r["centroid_sha256"] == digests[r["cluster"]] for r in rows)
