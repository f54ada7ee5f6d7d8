"""Benchmark leaks: verbatim, reworded, absent."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from parley.llm import decontamination
from parley.llm import words as W


def test_common_subsequence_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(1, 80))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(max(row[j] + 1 if x == y else 0, row[j + 1], new[-1]))
            row = new
        assert decontamination.common_subsequence(a, b) == row[-1]


def planted(rng, items, prose):
    """Made-up documents: a copy and a paraphrase of each item among other text, and texts without any.

    A paraphrase changes a quarter of the question's words but keeps their order and the answer.
    """
    copies, paraphrases, rest = [], [], []
    for i, (item, text) in enumerate(items):
        answer = decontamination.answer_of(text)
        words = text[: len(text) - len(answer)].split()
        reworded = " ".join(prose(1) if rng.random() < 0.25 else w for w in words)
        copies.append((10_000 + i, item, f"{prose(200)}\n{text} {prose(90)}"))
        paraphrases.append((20_000 + i, item, f"{prose(70)} {reworded} {answer} {prose(70)}"))
        rest.append((30_000 + i, None, prose(250)))
    return copies, paraphrases, rest


def shares_found(spark, items, plants, more=()):
    """The shares of copies and of paraphrases found, and how much else was."""
    rows = [(i, text) for kind in plants for i, _, text in kind] + list(more)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, benchmark).collect()}
    wants = [{(i, item) for i, item, _ in kind} for kind in plants[:2]]
    return docs, benchmark, got, *(len(got & want) / len(want) for want in wants), len(got - wants[0] - wants[1])


def test_finds_copies_and_paraphrases_and_leaves_the_rest(spark, odd_docs):
    rng = random.Random(6)
    vocabulary = [f"word{i}" for i in range(4000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, f"{prose(rng.randrange(12, 60))}? {prose(5)}.") for i in range(40)]
    odd = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    docs, benchmark, got, copies, paraphrases, others = shares_found(spark, [*items, (98, None), (99, " ")], planted(rng, items, prose), odd)
    assert copies == 1 and paraphrases >= 0.9 and others == 0
    kept = decontamination.drop_leaking(docs, benchmark)
    assert kept.count() == docs.count() - len({d for d, _ in got})


def test_finds_plants_of_the_given_benchmark(spark, sf001):
    """Items and surrounding words come from the tables; the space has fewer dimensions than there are items."""
    rng = random.Random(7)
    words = " ".join(r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(500).collect()).split()
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    benchmark = os.path.join(os.path.dirname(sf001), "sf0.1", "benchmark.parquet")
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(benchmark).dropDuplicates(["text"]).collect() if r["text"]]
    _, _, _, copies, paraphrases, others = shares_found(spark, items, planted(rng, items, prose))
    assert len(items) > decontamination.RANK and copies == 1 and paraphrases >= 0.9 and others == 0


def test_blocks_find_the_same(spark):
    items = [(i, " ".join(f"i{i}w{k}" for k in range(30))) for i in range(12)]
    docs = spark.createDataFrame([(i, f"start {text} end") for i, text in items], "doc_id long, text string")
    got = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string"), block_items=5).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(i, i) for i in range(12)]


def test_finds_copies_of_long_items(spark):
    """Made-up items whose telling words lie far apart."""
    items = [(i, " ".join(f"i{i}w{k}" for k in range(3000))) for i in range(6)]
    docs = spark.createDataFrame([(i, f"start {text} end") for i, text in items], "doc_id long, text string")
    got = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(i, i) for i in range(6)]


def test_a_similar_window_does_not_hide_the_passage(spark):
    """Made-up text: an item's words in reverse come first, and its copy stands among words of other items."""
    items = [(i, " ".join(f"i{i}w{k}" for k in range(24))) for i in range(12)]
    words = items[0][1].split()
    others = " ".join(f"i{i}w{k}" for k in range(24) for i in range(1, 12))
    text = " ".join([*words[::-1], *["filler"] * 300, others, *words, others])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r["item_id"], r["covered"]) for r in got] == [(0, 1.0)]


def test_latent_space_is_learned_from_all_passages(spark):
    """Made-up texts, more than a few thousand and some long; the singular values are those of the whole matrix."""
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.3, size=n) % 60) for n in [40] * 9000 + [64 * 30] * 20 + [0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    terms = np.unique(decontamination._terms(W.texts(pa.array([f"w{x}" for x in range(40)])))[0])
    weight = np.linspace(1, 3, len(terms)).astype(np.float32)
    passages = decontamination.telling_passages(docs, terms, weight).withColumn("share", F.lit(1.0))
    _, values = decontamination.latent_basis(passages, len(terms), 8, rounds=6)
    cut = [" ".join(text.split()[i : i + 64]) for text in texts for i in range(0, len(text.split()), 64)]
    matrix = decontamination._weights(pa.array(cut), terms, weight)
    assert len(cut) == 9600
    assert np.allclose(values, np.linalg.svd(matrix, compute_uv=False)[:8], rtol=1e-3)


def test_empty_tables(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.leaks(odd_docs, none).count() == 0
    assert decontamination.drop_leaking(odd_docs, none).count() == odd_docs.count()
    assert decontamination.leaks(no_docs, spark.createDataFrame([(1, "a b c")], "item_id long, text string")).count() == 0
