"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parley.operators import activity as act
from parley.operators import reactions as rx
from parley.operators import words
from parley.sources.tables import read_events


@pytest.fixture(scope="module")
def events(spark, sf001):
    return read_events(spark, sf001)


def close(approx: dict, exact: dict, rel: float):
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= rel * v, (k, approx[k], v)


def test_distinct_estimates(events):
    close(
        {r["hour"]: r["users"] for r in act.approx_active_users_by_hour(events).collect()},
        {r["hour"]: r["count"] for r in act.active_users_by_hour(events).collect()},
        0.05,
    )
    close(
        {r["month"]: r["users"] for r in act.approx_monthly_active_users(events).collect()},
        {r["month"]: r["users"] for r in act.monthly_active_users(events).collect()},
        0.05,
    )
    edges = rx.reaction_edges(events)
    exact = edges.groupBy("reaction").agg(F.count_distinct("reactor").alias("n"))
    close(
        {r["reaction"]: r["reactors"] for r in rx.approx_distinct_reactors_by_emoji(edges).collect()},
        {r["reaction"]: r["n"] for r in exact.collect()},
        0.05,
    )


def test_top_words(events):
    exact = {r["word"]: r["count"] for r in words.word_counts(events).collect()}
    top = {r["word"]: r["count"] for r in words.approx_top_words(events).collect()}
    assert len(top) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[19]
    for w, c in top.items():
        assert abs(c - exact[w]) <= 0.01 * exact[w]
        assert exact[w] >= 0.99 * twentieth
    assert all(w in top for w, c in exact.items() if c > 1.01 * twentieth)
