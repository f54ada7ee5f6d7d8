"""The Jaccard join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from parley.llm import ngram_join


def brute(rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root(j) == root(i) and rows[j][0] is not None]
        out.append((doc_id, len(sets[i]), min(ids) if ids else None))
    return out


def edited(rng, words, share):
    return " ".join(f"{w}x{rng.random()}" if rng.random() < share else w for w in words)


def test_components_match_brute_force(spark, odd_docs):
    rng = random.Random(4)
    texts = []
    for group in range(12):  # made-up bases with copies edited more and more, some past the threshold
        base = [f"g{group}w{rng.randrange(60)}" for _ in range(rng.choice([6, 40, 150, 300]))]
        texts += [edited(rng, base, 0.04 * rng.random()) for _ in range(rng.randrange(2, 16))]
        texts += [" ".join(base), " ".join(base).upper()]
    shared = " ".join(f"common{i}" for i in range(30))
    texts += [f"{shared} {' '.join(str(rng.random()) for _ in range(20))}" for _ in range(30)]
    rng.shuffle(texts)
    rows = [(100 + i, x) for i, x in enumerate(texts)]
    rows += [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(brute(rows), key=key)


def test_text_shared_by_unlinked_documents_makes_no_pairs(spark):
    """Made-up documents around one common text, each with too much of its own to link."""
    rng = random.Random(5)
    common = " ".join(f"common{i}" for i in range(200))
    texts = [f"{common} {' '.join(str(rng.random()) for _ in range(rng.randrange(32, 50)))}" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = ngram_join._count_shingles(docs)
    prefixes = ngram_join._prefixes(docs, ngram_join._bucket_counts(counted.filter("block is not null")))
    alone = prefixes.selectExpr("class_id id", "class_id component")
    assert ngram_join._prefix_pairs(prefixes, alone).count() == 0
    assert all(r["doc_id"] == r["component_id"] for r in ngram_join.near_duplicates(docs).collect())


def test_empty_table(no_docs):
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_one_of_each_group_stays(spark):
    a, b = " ".join(map(str, range(50))), " ".join(map(str, range(1000, 1050)))
    rows = [(3, a, 1), (1, a + " end", 2), (2, b, 3), (4, None, 4), (5, "", 5)]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, component_id int"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4, 5]
