"""Exact k-means over integer vectors by subvector dictionaries.

Vectors are cut into blocks of two dimensions.  In a chunk of some thousand
vectors each block has far fewer distinct subvectors than vectors, so a chunk
is stored as one dictionary a block and one code a vector and block; nothing is
lost by it.  A round computes the distances of the dictionaries' entries to all
centroids once, and a vector's distance is the sum of its codes' entries.

Everything is integer arithmetic: the result does not depend on how Spark cuts
the table.  Chunks are encoded once and written to the shared checkpoint
folder.  A round reads them and returns one row of sums a cluster, so neither
the driver nor any task holds more than a chunk and the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.tables import staged

BLOCK = 2
#: Vectors of a chunk.
CHUNK = 16384
#: Greater components are left out: with them a squared distance might exceed 64 bits.
LARGEST = 1 << 27

_ENCODED = "ids binary, dictionaries array<binary>, codes array<binary>"


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the floor of ``scale`` times each component.

    Only vectors of exactly ``dimensions`` components stay, none of them null,
    not finite or, once scaled, beyond ``LARGEST``.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.filter((F.size("embedding") == dimensions) & fits).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("v"))


def _encode(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The vectors in chunks, each block of dimensions as a dictionary and codes."""

    def encoded(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        dictionaries, codes = [], []
        for at in range(0, dimensions, BLOCK):
            part = np.ascontiguousarray(values[:, at : at + BLOCK])
            # Two components of at most 28 bits and a sign make one sortable key.
            key = part[:, 0] * (4 * LARGEST) + (part[:, 1] if part.shape[1] > 1 else 0)
            _, first, code = np.unique(key, return_index=True, return_inverse=True)
            dictionaries.append(part[first].tobytes())
            codes.append(code.astype(np.uint16).tobytes())
        many = pa.list_(pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([ids.tobytes()], pa.binary()), pa.array([dictionaries], many), pa.array([codes], many)],
            names=["ids", "dictionaries", "codes"],
        )

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values, n = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                if n + part.num_rows > CHUNK:
                    yield encoded(np.concatenate(ids), np.concatenate(values))
                    ids, values, n = [], [], 0
                # A null id is kept as the least number, which no real id takes.
                ids.append(part["vec_id"].fill_null(-(1 << 63)).to_numpy(zero_copy_only=False))
                values.append(part["v"].flatten().to_numpy().reshape(-1, dimensions))
                n += part.num_rows
        if n:
            yield encoded(np.concatenate(ids), np.concatenate(values))

    return vectors.mapInArrow(chunks, _ENCODED)


def _nearest(batch: pa.RecordBatch, row: int, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    """The cluster and squared distance of each vector of a chunk, its dictionaries and codes."""
    dictionaries = [np.frombuffer(x.as_buffer(), dtype=np.int64).reshape(-1, min(BLOCK, centroids.shape[1] - i * BLOCK)) for i, x in enumerate(batch["dictionaries"][row])]
    codes = [np.frombuffer(x.as_buffer(), dtype=np.uint16) for x in batch["codes"][row]]
    total = np.zeros((len(codes[0]), len(centroids)), dtype=np.int64)
    for i, (values, code) in enumerate(zip(dictionaries, codes)):
        apart = values[:, None, :] - centroids[None, :, i * BLOCK : i * BLOCK + values.shape[1]]
        total += np.einsum("ecd,ecd->ec", apart, apart)[code]
    cluster = total.argmin(axis=1)  # the first, so the smaller number, of equal ones
    return cluster, total[np.arange(len(cluster)), cluster], dictionaries, codes


def _sums(chunks: DataFrame, centroids: np.ndarray) -> list:
    """For each cluster with any: its vectors' number, total distance and componentwise sums."""
    k, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, distance, sums = np.zeros(k, dtype=np.int64), np.zeros(k, dtype=np.int64), np.zeros((k, dimensions), dtype=np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                cluster, near, dictionaries, codes = _nearest(batch, row, centroids)
                count += np.bincount(cluster, minlength=k)
                np.add.at(distance, cluster, near)
                for i, (values, code) in enumerate(zip(dictionaries, codes)):
                    # How often each entry occurs in each cluster, times the entry.
                    often = np.bincount(cluster * len(values) + code, minlength=k * len(values)).reshape(k, -1)
                    sums[:, i * BLOCK : i * BLOCK + values.shape[1]] += often @ values
        own = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own.astype(np.int32)), pa.array(count[own]), pa.array(distance[own]), pa.array(list(sums[own]), pa.list_(pa.int64()))],
            names=["cluster", "n", "distance", "sums"],
        )

    parts = chunks.mapInArrow(add, "cluster int, n long, distance long, sums array<long>")
    whole = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).alias(c)
    one = [F.sum(F.get("sums", F.lit(i)).cast("decimal(20,0)")).alias(f"s{i}") for i in range(dimensions)]
    return parts.groupBy("cluster").agg(whole("n"), whole("distance"), *one).collect()


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors of smallest SHA-256 of ``seed:vec_id``, in that order; fewer if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = vectors.orderBy(order, "v").limit(k).collect()
    return np.array([r["v"] for r in rows], dtype=np.int64)


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Clusters ``vectors`` (vec_id, embedding) by squared Euclidean distance of their integer forms.

    Returns the assignments (vec_id, cluster, distance) and the clusters that
    have vectors (cluster, n, inertia, total_inertia, centroid).  Each round assigns every vector to its
    nearest centroid, the smaller number on ties, and moves each centroid that has
    vectors to the floor of their mean.  Repeated ids are vectors of their own, and a
    null id stays null.  See ``integer_vectors`` for what is left out; without any vector both tables are empty.
    """
    spark = vectors.sparkSession
    kept = integer_vectors(vectors, dimensions, scale)
    centroids = first_centroids(kept, k, seed).reshape(-1, dimensions)
    clusters = "cluster int, n long, inertia long, total_inertia long, centroid array<long>"
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), spark.createDataFrame([], clusters)
    chunks = staged(_encode(kept, dimensions), "subvector-codes")
    for _ in range(rounds):
        for r in _sums(chunks, centroids):
            centroids[r["cluster"]] = [int(r[f"s{i}"]) // int(r["n"]) for i in range(dimensions)]
    last = centroids

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cluster, near, _, _ = _nearest(batch, row, last)
                ids = np.frombuffer(batch["ids"][row].as_buffer(), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == -(1 << 63)), pa.array(cluster.astype(np.int32)), pa.array(near)],
                    names=["vec_id", "cluster", "distance"],
                )

    found = _sums(chunks, last)
    total = sum(int(r["distance"]) for r in found)
    rows = [(r["cluster"], int(r["n"]), int(r["distance"]), total, last[r["cluster"]].tolist()) for r in found]
    return chunks.mapInArrow(assign, "vec_id long, cluster int, distance long"), spark.createDataFrame(rows, clusters)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster, with the cluster's and the whole inertia and a digest of its centroid."""
    assigned, clusters = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    about = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.col("total_inertia").alias("inertia"), digest.alias("centroid_sha256")
    )
    # One row a cluster, so it can be broadcast.
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
