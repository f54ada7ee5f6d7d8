"""Near-duplicate documents: an exact Jaccard join on word 5-grams.

Two documents link when their sets of 5-word shingles have a Jaccard
similarity of 0.8 or more.  Documents of equal sets form one class and count
once.  Classes are joined by prefix filtering, as in PPJoin+ (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", WWW 2008):

* Shingles have one global order, rare before frequent, from a table of bucket
  counts over all documents.  Similar sets share a shingle among the first
  ninth of the smaller and the first fifth of the larger, so only those are
  joined, and only with sets of a size that the shingle's place allows.  Thus
  documents that share much text, but too little to link, do not meet on it.
* A pair must also pass the filters on length, on the position of the shared
  shingle and on the rest of the sets (how many shingles fall into each of 128
  parts of the hash range bounds how many can be common).
* Each remaining pair is verified once on the full sets.

A large group of near copies would still give a pair for any two of them.
So each class is first compared with a few leaders, those with the fewest rare
shingles among the classes of equal minimum hash, and what is linked then
counts as one component: only pairs across components are joined.  No link
between components is lost, so components are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.llm.bitmaps import is_marked, marked
from parley.llm.tables import documents, staged
from parley.operators.graph import connected_components

SHINGLE_WORDS = 5
#: Buckets of the shingle counts that give the global order; a table of 4 bytes each reaches every task.
BUCKET_BITS = 20
_BLOCK_BITS = 14
#: Parts of the hash range whose sizes bound the overlap of two sets.
PARTS = 128
#: Minimum hashes by which a class finds leaders.
MIN_HASHES = 4


def shingle_sets(batch: W.Texts) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending.

    A-Z count as a-z.  A text of fewer words than a shingle is one shingle; one without words has none.
    """
    found = W.words(batch, fold_case=True)
    runs = W.windows(found.hash, SHINGLE_WORDS)
    out = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        n = b - a
        out.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]) if n >= SHINGLE_WORDS else W.windows(found.hash[a:b], max(n, 1)))
    return out


def _class_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a set: equal for equal sets."""
    return int(W.mix(np.array([W.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _with_text_id(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_id"),
        F.col("text").cast("binary").alias("text"),
    )


def _count_shingles(docs: DataFrame) -> DataFrame:
    """A row for each document (doc_id, text_id, n_shingles, class_id), and rows with parts of the bucket counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, dtype="<i4")
        for batch in W.portions(batches):
            sets = shingle_sets(W.texts(batch["text"]))
            counts += np.bincount(_bucket(np.concatenate(sets)), minlength=len(counts)).astype("<i4")
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], batch["text_id"], pa.array(map(len, sets), pa.int64()),
                    pa.array([_class_id(s) for s in sets], pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()),
                ],
                names=names,
            )
        blocks = counts.reshape(-1, 1 << _BLOCK_BITS)
        n = len(blocks)
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(n, pa.int64())] * 4, pa.array(range(n), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())],
            names=names,
        )

    names = ["doc_id", "text_id", "n_shingles", "class_id", "block", "counts"]
    return _with_text_id(docs).mapInArrow(
        count, "doc_id long, text_id long, n_shingles long, class_id long, block int, counts binary"
    )


def _bucket_counts(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' bucket counts; each block is summed as it streams by."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                own = np.frombuffer(counts.as_buffer(), dtype="<i4").astype(np.int64)
                total[block] = total[block] + own if block in total else own
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
            names=["block", "counts"],
        )

    out = np.zeros((1 << (BUCKET_BITS - _BLOCK_BITS), 1 << _BLOCK_BITS), dtype=np.int64)
    for r in parts.select("block", "counts").repartition("block").mapInArrow(add, "block int, counts binary").collect():
        out[r["block"]] = np.frombuffer(r["counts"], dtype=np.int64)
    return np.minimum(out.ravel(), 2**31 - 1).astype(np.int32)


def _prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """For each class its size, share of rare shingles, minimum hashes, part sizes and rare-first prefix."""
    mean = counts.mean()
    common = mean + 5 * np.sqrt(mean + 1)
    seeds = W.mix(np.arange(1, MIN_HASHES + 1, dtype=np.uint64))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in W.portions(batches):
            rows = []
            for s in shingle_sets(W.texts(batch["text"])):
                if not len(s) or (own := _class_id(s)) in done:
                    continue
                done.add(own)
                often = counts[_bucket(s)]
                order = np.argsort(often, kind="stable")  # ties by hash, as the set is ascending
                rows.append((
                    own, len(s), int(1000 * np.count_nonzero(often <= common) / len(s)),
                    [int(W.mix(s ^ x).min().view(np.int64)) for x in seeds],
                    np.bincount((s % np.uint64(PARTS)).astype(np.int64), minlength=PARTS),
                    s[order[: len(s) - (4 * len(s) + 4) // 5 + 1]].view(np.int64),
                ))
            if len(done) > 1_000_000:
                done.clear()
            if rows:
                longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), longs, ints, longs))],
                    names=["class_id", "n", "rare", "minima", "parts", "prefix"],
                )

    schema = "class_id long, n long, rare int, minima array<long>, parts array<int>, prefix array<long>"
    return _with_text_id(docs).mapInArrow(build, schema)


def _similar(common: Column, n_a: Column, n_b: Column) -> Column:
    """Whether sets with so many common members reach the threshold."""
    return 100 * common >= 80 * (n_a + n_b - common)


def _linked(pairs: DataFrame, classes: DataFrame, prefixes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar."""
    sizes = prefixes.select("class_id", "n", "parts")
    rename = lambda side: sizes.select(F.col("class_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("parts").alias(f"p_{side}"))
    bound = F.aggregate(F.zip_with("p_a", "p_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    pairs = staged(
        pairs.join(rename("a"), "a").join(rename("b"), "b").filter(_similar(bound, F.col("n_a"), F.col("n_b"))).select("a", "b", "n_a", "n_b"),
        "candidate-pairs",
    )
    wanted = pairs.select(F.col("a").alias("class_id")).union(pairs.select("b")).distinct()
    bitmap = marked(classes.join(wanted, "class_id", "left_semi").select(F.col("text_id").alias("v")), 24)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in W.portions(batches):
            batch = batch.filter(pa.array(is_marked(bitmap, batch["text_id"].to_numpy())))
            found = {_class_id(s): s.view(np.int64) for s in shingle_sets(W.texts(batch["text"])) if len(s)}
            new = [c for c in found if c not in done]
            done.update(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(new, pa.int64()), pa.array([found[c] for c in new], pa.list_(pa.int64()))], names=["class_id", "members"]
            )

    members = staged(
        _with_text_id(docs).mapInArrow(sets, "class_id long, members array<long>")
        .join(wanted, "class_id", "left_semi").dropDuplicates(["class_id"]),
        "shingle-sets",
    )
    side = lambda x: members.select(F.col("class_id").alias(x), F.col("members").alias(f"m_{x}"))
    common = F.size(F.array_intersect("m_a", "m_b"))
    return staged(
        pairs.join(side("a"), "a").join(side("b"), "b").filter(_similar(common, F.col("n_a"), F.col("n_b"))).select("a", "b"),
        "links",
    )


def _leader_pairs(prefixes: DataFrame) -> DataFrame:
    """Each class with its leaders: per minimum hash, the class with the fewest rare shingles."""
    own = prefixes.select(F.explode("minima").alias("m"), "class_id", "n", "rare")
    leaders = staged(
        own.groupBy("m").agg(F.min(F.struct("rare", "class_id", "n")).alias("l"), F.count(F.lit(1)).alias("c")).filter("c > 1").select("m", "l"),
        "leaders",
    )
    return (
        own.join(leaders, "m")
        .filter("class_id != l.class_id and 100 * least(n, l.n) >= 80 * greatest(n, l.n)")
        .select(F.col("class_id").alias("a"), F.col("l.class_id").alias("b"))
        .distinct()
    )


def _size_band(n: Column) -> Column:
    """Sizes in bands, each an eighth wider than the last."""
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(1.125)))


def _prefix_pairs(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of classes of different components, the smaller first, that share a prefix shingle and pass length and position."""
    joined = staged(
        prefixes.select("class_id", "n", "prefix").join(components.select(F.col("id").alias("class_id"), "component"), "class_id", "left")
        .withColumn("component", F.coalesce("component", "class_id")),
        "prefixes-of-components",
    )
    # Sets of a and b >= a members need 4/9 of a + b in common, so the first one stands in the smaller set's first ninth.
    leads = F.expr("9 * place <= n")
    shared = (
        joined.select(F.posexplode("prefix").alias("place", "v"), "n", "component").groupBy("v")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.bool_or(leads).alias("led"))
        .filter("led and low < high").select("v")
    )
    bitmap = marked(shared, 25)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch["prefix"]
            values, starts = prefix.flatten().to_numpy(), np.asarray(prefix.offsets) - prefix.offsets[0].as_py()
            at = np.flatnonzero(is_marked(bitmap, values))
            row = np.searchsorted(starts, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[at]), pa.array((at - starts[row]).astype(np.int64)), *(batch[c].take(pa.array(row)) for c in ("class_id", "n", "component"))],
                names=["shingle", "place", "class_id", "n", "component"],
            )

    postings = staged(joined.mapInArrow(post, "shingle long, place long, class_id long, n long, component long"), "postings")
    largest = F.floor((9 * (F.col("n") - F.col("place")) - 4 * F.col("n")) / 4)
    a = postings.filter(leads).withColumn("band", F.explode(F.sequence(_size_band(F.col("n")), _size_band(largest)))).alias("a")
    b = postings.withColumn("band", _size_band(F.col("n"))).alias("b")
    most = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    return (
        a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.band") == F.col("b.band")))
        .filter("(a.n < b.n or a.n = b.n and a.class_id < b.class_id) and a.component != b.component")
        .filter(_similar(most, F.col("a.n"), F.col("b.n")))
        .select(F.col("a.class_id").alias("a"), F.col("b.class_id").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Rows of equal ids are judged by their own texts.  A text without words, or
    null, links with nothing and is its own component.  Null ids are no
    component's smallest id; a group of such rows alone has a null one.
    """
    docs = docs.select("doc_id", "text")
    counted = staged(_count_shingles(docs), "shingle-counts")
    rows = counted.filter("block is null").select("doc_id", "text_id", "n_shingles", "class_id")
    classes = rows.filter("n_shingles > 0")
    prefixes = staged(_prefixes(docs, _bucket_counts(counted.filter("block is not null"))).dropDuplicates(["class_id"]), "prefixes")
    near = _linked(_leader_pairs(prefixes), classes, prefixes, docs)
    far = _linked(_prefix_pairs(prefixes, connected_components(near)), classes, prefixes, docs)
    component = connected_components(near.union(far)).select(F.col("id").alias("class_id"), "component")
    smallest = (
        classes.groupBy("class_id").agg(F.min("doc_id").alias("doc_id")).join(component, "class_id", "left")
        .withColumn("component", F.coalesce("component", "class_id"))
    )
    ids = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_class = staged(smallest.join(ids, "component").select("class_id", "component_id"), "component-ids")
    return (
        classes.join(by_class, "class_id").select("doc_id", "n_shingles", "component_id")
        .union(rows.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their component; rows without an id or words all stay."""
    rest = near_duplicates(docs).filter("n_shingles > 0 and doc_id != component_id").select("doc_id").distinct()
    return docs.join(staged(rest, "copies").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate components of all documents."""
    return near_duplicates(documents(spark, root))
