"""Removal of repeated passages against a plain Python version."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from parley.llm import repeated_passages


def brute(rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    order = [float("inf") if i is None else i for i, _ in rows]
    first: dict = {}
    for place, w in zip(order, words):
        for i in range(len(w) - 49):
            key = tuple(w[i : i + 50])
            first[key] = min(first.get(key, place), place)
    for (doc_id, _), place, w in zip(rows, order, words):
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < place for j in range(i, i + 50)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        yield doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 3])
def test_matches_brute_force(spark, odd_docs, monkeypatch, crowd):
    """Also with anchors of more than three stretches split by longer prefixes."""
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "_TREE_WORDS", 1 << 10)
    rng = random.Random(8)
    fresh = lambda n: [f"n{rng.random()}" for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 80, 200)]
    rows = []
    for i in range(60):
        parts = [fresh(rng.randrange(0, 40))]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(0, 3)
            parts += [p[a:], fresh(rng.randrange(0, 30))]
        rows.append((rng.randrange(40), rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    rows += [(None, rows[3][1]), (500, rows[3][1]), (501, rows[3][1])]
    rows += [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).drop("kept_text").collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(brute(rows), key=key)


def test_a_passage_that_a_third_of_all_documents_hold(spark):
    """Made-up texts: one passage among words of their own, whole copies, and near copies."""
    rng = random.Random(9)
    fresh = lambda n: [f"n{rng.random()}" for _ in range(n)]
    hot, copy = fresh(90), fresh(300)
    rows = [(i, " ".join(fresh(20) + hot + fresh(20) if i % 3 == 0 else copy if i % 3 == 1 else fresh(60))) for i in range(600)]
    rows += [(1000 + i, " ".join(w if rng.random() > 0.01 else "changed" for w in copy)) for i in range(60)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).drop("kept_text").collect()
    assert sorted(map(tuple, got)) == sorted(brute(rows))


def test_empty_table(no_docs):
    assert repeated_passages.remove_repeats(no_docs).count() == 0
