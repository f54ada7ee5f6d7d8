"""Quality rules and the quality classifier."""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import functions as F

from parley.llm import quality_classifier, quality_rules
from parley.llm.textstats import text_counts
from tests.llm.conftest import ODD_ROWS


def brute_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    at: dict = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {j for x in at.values() if len(x) > 1 for i in x for j in range(i, i + 8)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_distinct_words": len(set(words)),
    }


def test_counts_match_plain_python(spark, odd_docs):
    texts = [
        "a b c d e f g h a b c d e f g h i\nx | y\nx | y\n\n #1 $2",
        "r " * 30 + "\n" + "r " * 9,
        "one two three four five six seven eight nine",
    ]
    more = spark.createDataFrame([(100 + i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    got = sorted(([r[c] for c in ("n_words", "n_symbols", "word_chars", "n_dup_lines", "n_repeat_words", "n_distinct_words")] for r in text_counts(docs).collect()))
    want = [brute_counts(x) for x in [r[1] for r in ODD_ROWS] + texts]
    assert got == sorted([w[c] for c in ("n_words", "n_symbols", "word_chars", "n_dup_lines", "n_repeat_words", "n_distinct_words")] for w in want)


def test_votes_recover_hidden_classes():
    """Simulated votes of rules with known accuracy: the posterior finds the hidden class."""
    rng = np.random.default_rng(3)
    good = rng.random(20_000) < 0.8
    drawn = rng.random((20_000, 6))
    votes = np.where(good[:, None], np.where(drawn < 0.9, 1, -1), np.where(drawn < 0.6, -1, 0))
    patterns, inverse, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    prior, weights = quality_rules.fit_votes(patterns, counts.astype(float))
    odds = prior + sum(weights[j][votes[:, j] + 1] for j in range(6))
    assert ((odds >= 0) == good).mean() > 0.97
    assert abs(1 / (1 + np.exp(-prior)) - 0.8) < 0.03


def test_rules_on_odd_and_empty_tables(odd_docs, no_docs):
    got = quality_rules.judge_quality(odd_docs).collect()
    assert len(got) == len(ODD_ROWS)
    assert all(r["base_failed"] and not r["kept"] for r in got if r["n_words"] < 20)
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_rules_agree_with_labels(spark, sf001):
    got = quality_rules.document_quality_rules(spark, sf001).filter("not base_failed")
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    assert got.join(labels, "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97


def test_classifier_on_held_out_labels(spark, sf001):
    got = quality_classifier.document_quality(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    right = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    assert got.filter("held_out").join(labels, "doc_id").agg(right).first()[0] > 0.95
    assert got.count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()


def test_classifier_on_odd_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (None, 1), (3, 0)], "doc_id long, quality int")
    model = quality_classifier.train(odd_docs, quality_classifier.trusted_positives(labels))
    scores = [r["score"] for r in quality_classifier.score_documents(odd_docs, model).collect()]
    assert len(scores) == len(ODD_ROWS) and all(0 <= s <= 1 for s in scores)
    assert quality_classifier.keep_good(no_docs, labels).count() == 0


def test_prior_of_a_known_mixture():
    rng = np.random.default_rng(5)
    positive = rng.normal(2, 1, 5000)
    mixed = np.concatenate([rng.normal(2, 1, 3500), rng.normal(-2, 1, 1500)])
    assert abs(quality_classifier.estimate_prior(positive, mixed) - 0.7) < 0.06


def test_the_sample_does_not_depend_on_the_tables_order(spark):
    """Made-up texts: the good ones first, or mixed; a sample cut from the first rows would hold good ones only."""
    rows = [(i, f"Words of good text number {i}." if i < 3000 else "#$% ### $$$ |||") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    by_quality = quality_classifier.sample_features(table.orderBy("doc_id"), 400, 3)
    mixed = quality_classifier.sample_features(table.repartition(5, "text"), 400, 3)
    assert np.array_equal(by_quality, mixed) and len(mixed) == 400
    assert 0.18 < np.mean(np.all(mixed == mixed[mixed[:, -1].argmin()], axis=1)) < 0.32
