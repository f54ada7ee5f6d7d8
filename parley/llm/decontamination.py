"""Benchmark passages in documents, found by latent semantic retrieval.

Passages are TF-IDF vectors over the benchmark's telling words, with document
frequencies counted over all documents.  A randomised singular value
decomposition (Halko, Martinsson and Tropp, SIAM Review 2011) of all passages of the
corpus and of the benchmark gives a latent space of far fewer dimensions than
there are words.  Spark computes its products part by part and adds them up.  Scaled by
the singular values, a passage's place there depends on what sets it apart, not on
what most passages share.

Every document is cut into overlapping windows.  Each window whose cosine with a
benchmark item is high enough is a candidate, and candidates are then checked on
the words themselves: the longest common subsequence with the item must cover most
of the item; or, for a paraphrase, half of it together with the item's answer.

The benchmark is searched for in blocks of bounded size, one after the other, so neither
its size nor the corpus's is limited by memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.llm.tables import documents, id_and_text, staged

#: Words of a step, and steps of a window: windows overlap by all but one step.
STEP = 16
STEPS = 4
#: Bits of a word's hash that tell words apart in the table of telling words.
TERM_BITS = 22
#: The rarest words of an item, or of a part of it, that stand for it.
ITEM_TERMS = 24
#: Longer items are searched for in parts of at most so many words.
PART = STEP * STEPS
#: Parts of fewer words are compared with windows of ``SHORT_STEPS`` steps, which hold such a part whole.
SHORT, SHORT_STEPS = 18, 2
#: Items that share a latent space, and its dimensions.
SPACE_ITEMS = 256
RANK = 128
#: Weights multiplied with the basis at a time, so that their matrix stays small.
BLOCK = 1024


class Item(NamedTuple):
    item_id: int
    words: list[str]
    answer: list[str]


def _plain(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def answer_of(text: str) -> str:
    """The last sentence, which holds the answer where a benchmark keeps question and answer in one text."""
    return re.split(r"(?<=[.?!])\s+", text.strip())[-1]


def common_subsequence(a: list[str], b: list[str]) -> int:
    """The length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _contains(words: list[str], part: list[str]) -> bool:
    return bool(part) and f" {' '.join(part)} " in f" {' '.join(words)} "


def _terms(batch: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The term of each word of a batch, and the first word of each text."""
    found = W.words(batch, fold_case=True)
    return (found.hash >> np.uint64(64 - TERM_BITS)).astype(np.int64), found.first


def _steps(first: np.ndarray) -> np.ndarray:
    """The number of the first step of each text, steps being counted through the batch."""
    return np.append(0, np.cumsum(-(-np.diff(first) // STEP)))


def _places(at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the step of each of the words ``at``."""
    row = np.searchsorted(first, at, side="right") - 1
    return row, _steps(first)[row] + (at - first[row]) // STEP


def passage_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[dict[int, int], int]:
    """In how many steps of all documents each of ``terms`` occurs, and how many steps there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << TERM_BITS, dtype=bool)
        wanted[terms] = True
        seen, total = np.zeros(len(terms), dtype=np.int64), 0
        for batch in W.portions(batches):
            own, first = _terms(W.texts(batch["text"]))
            at = np.flatnonzero(wanted[own])
            once = np.unique(_places(at, first)[1] << TERM_BITS | own[at])
            seen += np.bincount(np.searchsorted(terms, once & ((1 << TERM_BITS) - 1)), minlength=len(terms))
            total += int(_steps(first)[-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, -1)), pa.array(np.append(seen, total))], names=["term", "n"])

    rows = id_and_text(docs).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r["term"]: r["n"] for r in rows}
    return found, found.pop(-1, 0)


PASSAGES = "term binary, value binary, size binary"


def _sparse(batch: W.Texts, place_of: np.ndarray, weight: np.ndarray) -> pa.RecordBatch:
    """One row (``PASSAGES``) with the TF-IDF weights of all passages of a batch.

    Texts are cut into passages of about equal length, of at most ``PART`` words.  Each
    passage has length one; ``size`` tells how many terms each has, and those without any are left out.
    """
    own, first = _terms(batch)
    place = place_of[own]
    at = np.flatnonzero(place >= 0)
    length = np.diff(first)
    parts = -(-length // PART)
    row = np.searchsorted(first, at, side="right") - 1
    passage = (np.cumsum(parts) - parts)[row] + (at - first[row]) * parts[row] // length[row]
    cells, times = np.unique(passage * len(weight) + place[at], return_counts=True)
    passage, term = np.divmod(cells, len(weight))
    value = times * weight[term]
    value /= np.sqrt(np.bincount(passage, value * value))[passage]
    size = np.bincount(passage)
    columns = (term.astype(np.int32), value.astype(np.float32), size[size > 0].astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in columns], names=["term", "value", "size"])


def _place_of(terms: np.ndarray) -> np.ndarray:
    """The place of each possible term among ``terms``, or -1."""
    place = np.full(1 << TERM_BITS, -1, dtype=np.int32)
    place[terms] = np.arange(len(terms))
    return place


def telling_passages(docs: DataFrame, terms: np.ndarray, weight: np.ndarray) -> DataFrame:
    """The TF-IDF weights over ``terms`` of every passage of all documents, many passages a row; see ``_sparse``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place_of = _place_of(terms)
        for batch in W.portions(batches):
            yield _sparse(W.texts(batch["text"]), place_of, weight)

    return id_and_text(docs).mapInArrow(weigh, PASSAGES)


class LatentIndex(NamedTuple):
    """Some items in a latent space of their own."""

    terms: np.ndarray  # the terms, ascending
    vectors: np.ndarray  # (terms, rank): a term's latent vector times its weight
    parts: np.ndarray  # (parts of items, rank), of length one
    item: np.ndarray  # the item of each part
    short: np.ndarray  # whether a part has fewer than ``SHORT`` words
    texts: list[Item]


def _weights(column: pa.Array, terms: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one, of passages over ``terms``."""
    own, first = _terms(W.texts(column))
    at = np.flatnonzero(np.isin(own, terms))
    out = np.zeros((len(first) - 1, len(terms)), dtype=np.float32)
    column_of = np.searchsorted(terms, own[at])
    np.add.at(out, (np.searchsorted(first, at, side="right") - 1, column_of), weight[column_of])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def _add_product(total: np.ndarray, basis: np.ndarray, term: np.ndarray, value: np.ndarray, size: np.ndarray) -> None:
    """Add to ``total`` the product of the passages' matrix, transposed, with itself and the basis."""
    ends = np.cumsum(size)
    i = 0
    while i < len(size):
        begin = ends[i] - size[i]
        j = max(i + 1, int(np.searchsorted(ends, begin + BLOCK, side="right")))
        # A small dense matrix over the terms that occur in these passages.
        used, place = np.unique(term[begin : ends[j - 1]], return_inverse=True)
        matrix = np.zeros((j - i, len(used)), dtype=np.float32)
        matrix[np.repeat(np.arange(j - i), size[i:j]), place] = value[begin : ends[j - 1]]
        total[used] += matrix.T @ (matrix @ basis[used])
        i = j


def latent_basis(passages: DataFrame, n_terms: int, rank: int, rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors ``(terms, rank)`` of the passages' TF-IDF matrix, and the singular values.

    ``passages`` has the columns of ``telling_passages`` and ``share``, how much a passage counts.  Each
    round multiplies the matrix and its transpose with the current basis, some passages at a time.  Tasks give
    products of the basis's size, which one task adds up as they stream by, so that a single one reaches the driver.
    """
    # A few tasks a core, however large the corpus: each gives a product.
    tasks = 2 * passages.sparkSession.sparkContext.defaultParallelism

    def multiply(basis: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for term, value, size, share in zip(*(batch[x] for x in ("term", "value", "size", "share"))):
                    value = np.frombuffer(value.as_buffer(), np.float32) * np.float32(share.as_py() ** 0.5)
                    _add_product(total, basis, np.frombuffer(term.as_buffer(), np.int32), value, np.frombuffer(size.as_buffer(), np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["product"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for product in batch["product"]:
                    total += np.frombuffer(product.as_buffer(), dtype=np.float32).reshape(basis.shape)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["product"])

        whole = passages.coalesce(tasks).mapInArrow(part, "product binary").repartition(1).mapInArrow(add, "product binary")
        return np.frombuffer(whole.first()["product"], dtype=np.float32).reshape(basis.shape)

    basis = np.random.default_rng(7).normal(size=(n_terms, min(n_terms, rank + 16))).astype(np.float32)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(multiply(basis))
    squares, turn = np.linalg.eigh((basis.T @ multiply(basis)).astype(float))
    order = np.argsort(-squares)[:rank]
    # Directions that next to no passage has would only add noise once they are scaled up.
    order = order[squares[order] > 1e-4 * squares[order[0]]]
    return basis @ turn[:, order].astype(np.float32), np.sqrt(squares[order]).astype(np.float32)


def _parts(text: str) -> list[bytes]:
    """The text in parts of about equal length, of at most ``PART`` words."""
    words = text.encode().split()
    n = -(-len(words) // PART)
    return [b" ".join(words[len(words) * i // n : len(words) * (i + 1) // n]) for i in range(n)]


def _latent_index(docs: DataFrame, texts: list[Item], parts: list[list[bytes]], terms: np.ndarray, weight: np.ndarray) -> LatentIndex:
    column = pa.array([x for own in parts for x in own], pa.binary())
    own, first = _terms(W.texts(column))
    place, telling = np.searchsorted(terms, own), set()
    for a, b in zip(first[:-1], first[1:]):
        at = np.unique(place[a:b])
        telling.update(at[np.argsort(-weight[at], kind="stable")[:ITEM_TERMS]].tolist())
    keep = np.array(sorted(telling), dtype=np.int64)
    terms, weight = terms[keep], weight[keep].astype(np.float32)
    passages = staged(telling_passages(docs, terms, weight), "telling-passages")
    count = passages.agg(F.sum(F.length("size") / 4)).first()[0] or 0
    # The benchmark's passages count a quarter as much as the corpus's, however many there are.
    share = max(1.0, count) / 4 / len(column)
    items = docs.sparkSession.createDataFrame(_sparse(W.texts(column), _place_of(terms), weight).to_pylist(), PASSAGES)
    both = passages.withColumn("share", F.lit(1.0)).union(items.withColumn("share", F.lit(share)))
    basis, scale = latent_basis(both, len(terms), RANK)
    basis = basis / np.sqrt(scale)
    latent = np.concatenate([_weights(column.slice(i, 256), terms, weight) @ basis for i in range(0, len(column), 256)])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    item = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    return LatentIndex(terms, basis * weight[:, None], latent, item, np.diff(first) < SHORT, texts)


def build_index(docs: DataFrame, items: DataFrame) -> list[LatentIndex]:
    """The index of one block of ``items`` (item_id, text), ``SPACE_ITEMS`` a latent space."""
    rows = [r for r in items.collect() if r["text"] and _plain(r["text"])]
    if not rows:
        return []
    texts = [Item(r["item_id"], _plain(r["text"]), _plain(answer_of(r["text"]))) for r in rows]
    parts = [_parts(r["text"]) for r in rows]
    terms = np.unique(_terms(W.texts(pa.array([r["text"] for r in rows], pa.string())))[0])
    counts, total = passage_frequencies(docs, terms)
    weight = np.log((1 + total) / (1 + np.array([counts.get(t, 0) for t in terms.tolist()], dtype=float))) + 0.01
    return [
        _latent_index(docs, texts[i : i + SPACE_ITEMS], parts[i : i + SPACE_ITEMS], terms, weight)
        for i in range(0, len(rows), SPACE_ITEMS)
    ]


class Leak(NamedTuple):
    row: int
    item_id: int
    cosine: float
    covered: float
    has_answer: bool


class _Hits(NamedTuple):
    """Windows that may hold an item."""

    row: np.ndarray
    item: np.ndarray
    word: np.ndarray  # the window's first word in its text; below 0 if the window begins before the text
    cosine: np.ndarray


def _candidates(index: LatentIndex, min_cosine: float, term: np.ndarray, step: np.ndarray, base: np.ndarray) -> _Hits:
    """The windows near an item.

    ``term`` and ``step`` are those of each telling word, in order; a text's first window is in ``base``.
    """
    count = np.bincount(step, minlength=int(base[-1]) + STEPS)
    begin = np.cumsum(count) - count
    sums = np.append(0, np.cumsum(count))
    window = np.flatnonzero(sums[STEPS:] > sums[:-STEPS])
    found = []
    for i in range(0, len(window), 1024):
        some = window[i : i + 1024]
        # Each step's words are added up once, and then the steps of each window.
        steps = np.unique(some[:, None] + np.arange(STEPS))
        steps = steps[count[steps] > 0]
        size = count[steps]
        to = np.cumsum(size)
        words = np.arange(size.sum()) + np.repeat(begin[steps] - to + size, size)
        parts = np.zeros((len(steps) + 1, index.vectors.shape[1]), dtype=np.float32)
        parts[:-1] = np.add.reduceat(index.vectors[term[words]], to - size, axis=0)
        slot = np.full(some[-1] - some[0] + STEPS, len(steps))
        slot[steps - some[0]] = np.arange(len(steps))
        for n, own in ((SHORT_STEPS, index.short), (STEPS, ~index.short)):
            latent = sum(parts[slot[some - some[0] + k]] for k in range(n))
            latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
            cosines = latent @ index.parts[own].T
            w, k = np.nonzero(cosines >= min_cosine)
            found.append((some[w], index.item[own][k], cosines[w, k]))
    if not found:
        return _Hits(*np.zeros((4, 0), dtype=np.int64))
    at, item, cosine = map(np.concatenate, zip(*found))
    row = np.searchsorted(base, at, side="right") - 1
    order = np.lexsort((at, item, row))
    return _Hits(row[order], item[order], ((at - base[row] - (STEPS - 1)) * STEP)[order], cosine[order])


def search(indexes: list[LatentIndex], min_cosine: float, min_covered: float) -> Callable[[W.Texts], list[Leak]]:
    """A function that finds the leaks in a batch of texts."""
    terms = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *(x.terms for x in indexes)]))
    place_of = _place_of(terms)
    own_place = []
    for index in indexes:
        own_place.append(np.full(len(terms), -1, dtype=np.int32))
        own_place[-1][place_of[index.terms]] = np.arange(len(index.terms))

    def verified(words: list[bytes], item: Item, starts: list[int], cosines: list[float], row: int) -> Leak | None:
        """The best of the windows at ``starts``, which overlap or touch, that hold the item."""

        def near(first: int, last: int) -> list[str]:
            part = words[max(0, first - len(item.words)) : max(0, last + STEP * STEPS + len(item.words))]
            return _plain(b" ".join(part).decode())

        # The common subsequence has no more words than the two texts share; half an item is the least that counts.
        if 2 * sum(map(set(near(starts[0], starts[-1])).__contains__, item.words)) < len(item.words):
            return None
        best = None
        for start, cosine in zip(starts, cosines):
            text = near(start, start)
            covered = common_subsequence(item.words, text) / len(item.words)
            has_answer = _contains(text, item.answer)
            if covered >= max(min_covered, 0.5) or covered >= 0.5 and has_answer and len(item.answer) >= 5:
                leak = Leak(row, item.item_id, cosine, covered, has_answer)
                best = max(best or leak, leak, key=lambda x: (x.covered, x.has_answer, x.cosine))
        return best

    def find(batch: W.Texts) -> list[Leak]:
        own, first = _terms(batch)
        place = place_of[own]
        at = np.flatnonzero(place >= 0)
        if not len(at):
            return []
        # Empty steps between the texts keep a window within one text; a window is named by its first step.
        base = _steps(first) + (STEPS - 1) * np.arange(len(first))
        row, step = _places(at, first)
        step, place = step + (STEPS - 1) * (row + 1), place[at]
        best: dict[tuple[int, int, int], Leak] = {}
        words: tuple[int, list[bytes]] = (-1, [])
        for g, index in enumerate(indexes):
            term = own_place[g][place]
            mine = term >= 0
            hits = _candidates(index, min_cosine, term[mine], step[mine], base)
            apart = (np.diff(hits.row) != 0) | (np.diff(hits.item) != 0) | (np.diff(hits.word) > STEP * STEPS)
            edges = np.flatnonzero(np.concatenate([[True], apart, [True]])) if len(hits.row) else np.zeros(0, dtype=np.int64)
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                r, k = int(hits.row[a]), int(hits.item[a])
                if r != words[0]:
                    words = r, batch.data[batch.offsets[r] : batch.offsets[r + 1]].tobytes().split()
                leak = verified(words[1], index.texts[k], hits.word[a:b].tolist(), hits.cosine[a:b].tolist(), r)
                if leak:
                    best[r, g, k] = max(best.get((r, g, k), leak), leak, key=lambda x: (x.covered, x.has_answer, x.cosine))
        return list(best.values())

    return find


def _blocks(items: DataFrame, size: int) -> list[DataFrame]:
    """``items`` in blocks of about ``size``, dealt by a hash of their ids."""
    n = max(1, -(-items.count() // size))
    return [items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i) for i in range(n)]


def _searched(docs: DataFrame, benchmark: DataFrame, min_cosine: float, min_covered: float, block_items: int) -> Iterator[Callable]:
    """For each block of the benchmark a maker of its search function, which tasks call."""
    for block in _blocks(benchmark.select("item_id", "text"), block_items):
        index = build_index(docs, block)
        yield lambda index=index: search(index, min_cosine, min_covered)


def leaks(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.5, min_covered: float = 0.65, block_items: int = 1024) -> DataFrame:
    """Each document and benchmark item found in it: doc_id, item_id, cosine, covered, has_answer.

    ``covered`` is the share of the item's words in the longest common
    subsequence.  Null and empty texts hold no leak, and such items are none.
    """
    schema = "doc_id long, item_id long, cosine double, covered double, has_answer boolean"
    found = None
    for maker in _searched(docs, benchmark, min_cosine, min_covered, block_items):

        def find(batches: Iterator[pa.RecordBatch], maker: Callable = maker) -> Iterator[pa.RecordBatch]:
            look = maker()
            for batch in W.portions(batches):
                rows = look(W.texts(batch["text"]))
                own = batch["doc_id"].take(pa.array([x.row for x in rows], pa.int64()))
                kinds = (pa.int64(), pa.float64(), pa.float64(), pa.bool_())
                columns = [pa.array([x[1 + i] for x in rows], t) for i, t in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([own, *columns], names=["doc_id", "item_id", "cosine", "covered", "has_answer"])

        # Written at once, so that no two blocks' indexes are in memory together.
        part = staged(id_and_text(docs).mapInArrow(find, schema), "leaks")
        found = part if found is None else found.union(part)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.5, min_covered: float = 0.65, block_items: int = 1024) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold no benchmark item."""
    kept = None
    for maker in _searched(docs, benchmark, min_cosine, min_covered, block_items):

        def clean(batches: Iterator[pa.RecordBatch], maker: Callable = maker) -> Iterator[pa.RecordBatch]:
            look = maker()
            for batch in W.portions(batches):
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[x.row for x in look(W.texts(batch["text"]))]] = False
                yield batch.filter(pa.array(keep))

        before = docs if kept is None else staged(kept, "documents-without-leaks")
        kept = before.mapInArrow(clean, docs.schema)
    return kept


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
