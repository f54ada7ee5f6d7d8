"""Topics are found in made-up messages about two subjects, one of which takes over."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley.operators import topics as operators
from parley.operators.topics import GROUPS, fit_topics, topic_shares, topic_texts, topic_words

SUBJECTS = (["bread", "butter", "oven", "flour", "yeast", "crust"], ["sail", "harbour", "mast", "anchor", "tide", "keel"])
JANUARY, FEBRUARY = 1577836800, 1580515200


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(3)
    rows = []
    for start, baking in ((JANUARY, 90), (FEBRUARY, 30)):
        for i in range(120):
            words = rng.sample(SUBJECTS[i >= baking], 4)
            rows.append(("a", str(start + i), f"7 x {' '.join(words)}! ```code {i}``` https://x.y/sail"))
    rows += [("a", None, "bread"), ("b", str(JANUARY), "?"), ("b", str(JANUARY), "")]
    return topic_texts(spark.createDataFrame(rows, "channel string, ts string, readable string"))


def test_topics_and_their_months(texts, monkeypatch):
    monkeypatch.setattr("parley.operators.topics.COMMON", 0.9)
    model = fit_topics(texts, topics=2, passes=40, sample=0.5)
    found = {r["topic"]: set(r["words"]) for r in topic_words(model, 6).collect()}
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, SUBJECTS))
    baking = next(t for t, words in found.items() if "bread" in words)
    rows = topic_shares(model, texts).filter(F.col("topic") == baking).orderBy("month").collect()
    assert [r["channel"] for r in rows] == ["a", "a"]
    assert [r["share"] for r in rows] == pytest.approx([0.75, 0.25])
    assert [r["messages"] for r in rows] == [90, 30]
    assert rows[0]["change"] is None and rows[1]["change"] == pytest.approx(-0.5)


def test_passes_read_one_group_after_the_other(spark):
    # Made-up words, each in the texts of one group only.
    rows = [([f"word{g}"], g) for g in range(GROUPS) for _ in range(20)]
    texts = spark.createDataFrame(rows, "words array<string>, group int")
    for passes in (2, 5):
        model = fit_topics(texts, topics=2, passes=passes, sample=0.2)
        learned = {word for word, weights in zip(model.vocabulary, model.weights, strict=True) if weights.sum() > 3}
        assert learned == {f"word{g}" for g in range(4 * passes)}


def test_similar_topics_take_few_rounds(monkeypatch):
    rng = np.random.default_rng(5)
    lengths, prior = rng.integers(1, 30, 500), np.full(12, 1 / 12)
    likely = rng.gamma(300, 1 / 300, (lengths.sum(), 12)) / 1000
    rounds = []
    digamma = operators._digamma
    monkeypatch.setattr(operators, "_digamma", lambda x: rounds.append(len(x)) or digamma(x))
    amounts = operators._amounts(likely, lengths, prior)
    assert len(rounds) < 300
    assert amounts.sum(axis=1) == pytest.approx(lengths + 1)
    # By the equations that the amounts solve, another round changes next to nothing.
    topics = likely * np.repeat(np.exp(digamma(amounts)), lengths, axis=0)
    topics /= topics.sum(axis=1, keepdims=True)
    again = prior + np.add.reduceat(topics, np.cumsum(lengths) - lengths, axis=0)
    assert np.abs(again - amounts).mean(axis=1).max() < 2e-3


def test_words_of_one_message_only_tell_no_topic(spark):
    texts = spark.createDataFrame([("a", "2020-01-01", ["once"], 0)], "channel string, month string, words array<string>, group int")
    texts = texts.withColumn("month", F.col("month").cast("date"))
    assert topic_shares(fit_topics(texts, passes=1), texts).collect() == []
