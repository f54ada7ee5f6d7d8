"""Removal of passages that repeat across documents.

A passage is a run of 50 words.  In a suffix tree over all documents, a
passage that occurs twice is an inner node 50 words or more below the root, and a
maximal repeat is a run of such nodes.  The tree is built in parts that fit a task's memory:

* Every passage has an anchor, the least hash among its runs of 18 words.
  Equal passages have equal anchors, and neighbouring passages mostly share
  theirs, so few anchors stand for all passages.  Only passages whose anchor
  occurs in two documents go on.
* Neighbouring passages of one anchor travel as one stretch of words.  The suffixes of an
  anchor's stretches make one subtree.  Its levels are named by doubling (Karp, Miller and
  Rosenberg, "Rapid Identification of Repeated Patterns", STOC 1972): a node 2n words deep is a pair of
  nodes n words deep.
* An anchor with too many stretches for a task is split by longer prefixes, up to the whole
  passage; what is equal over 50 words is one node, of which Spark needs the first document only.
* A passage is removed wherever its node's first document is another one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.llm.bitmaps import is_marked, marked
from parley.llm.tables import documents, staged

PASSAGE_WORDS = 50
ANCHOR_WORDS = 18
_FILTER_BITS = 27
#: Words whose subtrees a task builds at a time.
_TREE_WORDS = 1 << 20
#: An anchor of more stretches than this is split by longer prefixes.
CROWD = 50_000


def passages(batch: W.Texts) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """The words of a batch, the first word of each passage, and its anchor."""
    found = W.words(batch)
    count = len(found.hash) - PASSAGE_WORDS + 1
    if count <= 0:
        return found, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    least = W.windows(found.hash, ANCHOR_WORDS)
    width = PASSAGE_WORDS - ANCHOR_WORDS + 1
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    anchor = np.minimum(least[:count], least[width - size : width - size + count])
    at = np.flatnonzero(W.inside(found.first, PASSAGE_WORDS, count))
    return found, at, anchor[at].view(np.int64)


def _runs(at: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive places with equal ``values`` begin, and their lengths."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = np.diff(at) != 1
    for v in values:
        new[1:] |= v[1:] != v[:-1]
    begin = np.flatnonzero(new)
    return begin, np.diff(np.append(begin, len(at)))


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` (a document's place in the order of ids, nulls last), ``key`` of the row and its text."""
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        place.alias("place"),
        F.xxhash64(place, "text").alias("key"),
        F.col("text").cast("binary").alias("text"),
    )


def _anchors(docs: DataFrame) -> DataFrame:
    """The anchors of each document, each once for a run of neighbouring passages."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.portions(batches):
            found, at, anchor = passages(W.texts(batch["text"]))
            begin, _ = _runs(at, anchor)
            row = np.searchsorted(found.first, at[begin], side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(anchor[begin]), batch["place"].take(pa.array(row))], names=["v", "place"])

    return docs.mapInArrow(find, "v long, place long")


def _stretches(docs: DataFrame, anchors: np.ndarray) -> DataFrame:
    """The stretches of passages whose anchor the bitmap may hold.

    ``stretch`` is a digest of its words, ``start`` its first word's place in the text.  ``words``
    has 4 bytes a word, and is null where the task has met the same stretch before.
    """
    names = ["anchor", "stretch", "place", "key", "start", "words"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in W.portions(batches):
            found, at, anchor = passages(W.texts(batch["text"]))
            kept = is_marked(anchors, anchor)
            at, anchor = at[kept], anchor[kept]
            begin, length = _runs(at, anchor)
            first, length = at[begin], length + PASSAGE_WORDS - 1
            ends = np.cumsum(length)
            place = np.arange(length.sum()) - np.repeat(ends - length, length)
            words = found.hash[place + np.repeat(first, length)]
            salted = W.mix(words + W.mix(place.astype(np.uint64)))
            digest = (np.add.reduceat(salted, ends - length) if len(ends) else salted).view(np.int64)
            new = np.zeros(len(digest), dtype=bool)
            new[np.unique(digest, return_index=True)[1]] = True
            new &= np.array([x not in seen for x in digest.tolist()], dtype=bool)
            seen.update(digest[new].tolist())
            if len(seen) > 1_000_000:
                seen.clear()
            data = (words[np.repeat(new, length)] >> np.uint64(32)).astype("<u4")
            offsets = np.append(0, np.cumsum(np.where(new, 4 * length, 0))).astype(np.int32)
            valid = pa.py_buffer(np.packbits(new, bitorder="little").tobytes())
            column = pa.Array.from_buffers(pa.binary(), len(new), [valid, pa.py_buffer(offsets), pa.py_buffer(data)])
            row = np.searchsorted(found.first, first, side="right") - 1
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[begin]), pa.array(digest), batch["place"].take(rows), batch["key"].take(rows), pa.array((first - found.first[row]).astype(np.int32)), column],
                names=names,
            )

    return docs.mapInArrow(find, "anchor long, stretch long, place long, key long, start int, words binary")


def repeated_runs(words: np.ndarray, length: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """The maximal repeats in some stretches: stretch, first word, number of passages, first document.

    ``words`` are those of all stretches, one after the other; ``low`` and ``high`` the first and
    last document that holds each.  A repeat's passages are nodes of the suffix tree met in two documents.
    """
    # Names of the nodes at depth 1, 2, 4, ... at each word; those that reach past the end are never used.
    name, depth = np.unique(words, return_inverse=True)[1], 1
    pair = lambda a, b: np.unique(a * (len(words) + 1) + b, return_inverse=True)[1]
    while 2 * depth <= PASSAGE_WORDS:
        name = pair(name[:-depth], name[depth:])
        depth *= 2
    if depth < PASSAGE_WORDS:
        name = pair(name[: len(words) - PASSAGE_WORDS + 1], name[PASSAGE_WORDS - depth :])
    ends = np.cumsum(length)
    stretch = np.repeat(np.arange(len(length)), length)
    at = np.flatnonzero(np.arange(len(words)) + PASSAGE_WORDS <= ends[stretch])
    node, own = name[at], stretch[at]
    first, last = np.full(len(words), np.iinfo(np.int64).max), np.full(len(words), np.iinfo(np.int64).min)
    np.minimum.at(first, node, low[own])
    np.maximum.at(last, node, high[own])
    twice = first[node] < last[node]
    at, own, earliest = at[twice], own[twice], first[node[twice]]
    begin, count = _runs(at, own, earliest)
    return own[begin], (at - (ends - length)[own])[begin], count, earliest[begin]


REPEATS = "stretch long, offset int, n int, first long"


def _repeats(stretches: DataFrame) -> DataFrame:
    """The maximal repeats of every stretch, by the subtrees of the anchors: stretch, offset, n (passages), first (document)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tree(table: pa.Table) -> pa.RecordBatch:
            digest = table["stretch"].to_numpy()
            place = table["place"].to_numpy()
            words = table["words"].combine_chunks()
            begin = np.flatnonzero(np.append(True, digest[1:] != digest[:-1]))
            # The first row of each stretch has its words: nulls come last.
            column = words.take(pa.array(begin))
            length = pc.binary_length(column).to_numpy() // 4
            data = np.frombuffer(b"".join(column.to_pylist()), dtype="<u4")
            own, offset, n, first = repeated_runs(data, length, np.minimum.reduceat(place, begin), np.maximum.reduceat(place, begin))
            return pa.RecordBatch.from_arrays(
                [pa.array(digest[begin][own]), pa.array(offset.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(first)],
                names=["stretch", "offset", "n", "first"],
            )

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch["words"].nbytes + 16 * batch.num_rows
            if size > 4 * _TREE_WORDS:
                table = pa.Table.from_batches(held)
                anchor = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if cut:
                    yield tree(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(b["words"].nbytes + 16 * b.num_rows for b in held)
        if sum(b.num_rows for b in held):
            yield tree(pa.Table.from_batches(held))

    ordered = stretches.select("anchor", "stretch", "place", "words").repartition("anchor")
    return ordered.sortWithinPartitions("anchor", "stretch", F.col("words").isNull()).mapInArrow(build, REPEATS)


def _crowded_repeats(stretches: DataFrame) -> DataFrame:
    """The same as ``_repeats`` by the longest prefixes, whole passages: Spark finds each one's first document."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.portions(batches, "words"):
            for digest, words in zip(batch["stretch"].to_pylist(), batch["words"]):
                node = W.windows(np.frombuffer(words.as_buffer(), dtype="<u4").astype(np.uint64), PASSAGE_WORDS).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), pa.array(np.full(len(node), digest)), pa.array(np.arange(len(node), dtype=np.int32))], names=["v", "stretch", "offset"]
                )

    extent = stretches.groupBy("stretch").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    nodes = stretches.filter("words is not null").select("stretch", "words").mapInArrow(suffixes, "v long, stretch long, offset int").distinct().join(extent, "stretch")
    first = nodes.groupBy("v").agg(F.min("low").alias("first"), F.max("high").alias("last")).filter("first < last")
    return nodes.join(first, "v").select("stretch", "offset", F.lit(1).alias("n"), "first")


def _in_several(found: DataFrame) -> DataFrame:
    """The values ``v`` that occur in several documents, and the first of these."""
    return found.groupBy("v").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last").select("v", "first")


def _clean(rows: DataFrame) -> DataFrame:
    """Cuts the passages that ``repeats`` (start, n) tell out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.portions(batches):
            out = []
            for text, repeats in zip(batch["text"].to_pylist(), batch["repeats"]):
                words = (text or b"").split()
                kept = words
                if repeats.is_valid and len(repeats):
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    start, n = (repeats.values.field(i).to_numpy() for i in range(2))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n + PASSAGE_WORDS - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                clean = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), hashlib.sha256(clean).hexdigest(), clean.decode()))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*out), kinds))],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return rows.select("doc_id", "text", "repeats").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, n_words, n_removed, kept_sha256 and kept_text.

    A word goes if it lies in a passage that also starts in a document of a
    smaller id, judged on the texts as given.  What stays is joined by single
    spaces.  A document without an id comes after all others; rows of one id
    don't count as repeats of each other.  A null text is an empty one.
    """
    rows = _keyed(docs)
    anchors = marked(_in_several(_anchors(rows)), _FILTER_BITS)
    stretches = staged(_stretches(rows, anchors), "repeated-stretches")
    crowded = staged(stretches.filter("words is not null").groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor"), "crowded-anchors")
    found = _repeats(stretches.join(crowded, "anchor", "left_anti")).union(_crowded_repeats(stretches.join(crowded, "anchor", "left_semi")))
    repeats = stretches.select("stretch", "place", "key", "start").join(found, "stretch").filter("place > first")
    # Rows without an id and with equal text share a key, and so the same repeats: a set holds them once.
    cuts = F.collect_set(F.struct((F.col("start") + F.col("offset")).alias("start"), "n"))
    starts = staged(repeats.groupBy("key").agg(cuts.alias("repeats")), "repeats")
    # Only texts with something to cut are shuffled to meet their cuts.
    bitmap = marked(starts.select(F.col("key").alias("v")), 24)

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_marked(bitmap, batch["key"].to_numpy())))

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~is_marked(bitmap, batch["key"].to_numpy())))

    cut = rows.mapInArrow(touched, rows.schema).join(starts, "key", "left")
    whole = rows.mapInArrow(untouched, rows.schema).withColumn("repeats", F.lit(None).cast("array<struct<start: int, n: int>>"))
    return _clean(cut).union(_clean(whole))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size and digest after removal of passages that earlier documents hold."""
    return remove_repeats(documents(spark, root)).drop("kept_text")
