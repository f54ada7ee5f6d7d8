"""Plan shape and invariants: pruning, no Python or Cartesian products, stable results."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from parley.operators import activity as act
from parley.operators import reactions as rx
from parley.operators import words
from parley.sources.tables import read_events, read_users


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_events(spark, sf001), read_users(spark, sf001)


def test_scans_read_only_needed_columns(tables):
    events, _ = tables
    text = plan(rx.reaction_counts(rx.reaction_edges(events)))
    assert "ReadSchema: struct<user:string,reactions:array<struct<name:string,users:array<string>>>>" in text
    assert "count:bigint" not in text
    text = plan(act.messages_by_channel(events))
    assert "ReadSchema: struct<channel:string,subtype:string>" in text
    assert "PushedFilters" in text


def test_top_k_per_channel_is_limited_before_the_shuffle(tables):
    events, _ = tables
    assert "WindowGroupLimit" in plan(words.top_words_by_channel(events))


def test_count_invariants(tables):
    events, _ = tables
    n = events.count()
    for df in (act.events_by_channel(events), act.events_by_hour(events), act.events_by_month(events)):
        assert df.agg(F.sum("count")).first()[0] == n
    by_channel = {r["channel"]: r["count"] for r in act.events_by_channel(events).collect()}
    for r in act.messages_by_channel(events).collect():
        assert r["count"] <= by_channel[r["channel"]]
    per_hour = {r["hour"]: r["count"] for r in act.user_events_by_hour(events).collect()}
    for r in act.active_users_by_hour(events).collect():
        assert r["count"] <= per_hour[r["hour"]]
    edges = rx.reaction_edges(events)
    assert rx.reaction_counts(edges).agg(F.sum("count")).first()[0] == edges.count()
    hours = act.user_hours(events).groupBy("hour").count()
    assert sorted(map(tuple, hours.collect()), key=str) == sorted(
        map(tuple, act.active_users_by_hour(events).collect()), key=str
    )


def test_repartitioning_changes_nothing(tables):
    events, users = tables
    shuffled = events.repartition(13, "text")
    for f in (
        lambda e: act.messages_by_user(e, users),
        lambda e: rx.top_reactions(rx.reaction_edges(e)),
        lambda e: words.top_words_by_channel(e),
    ):
        a = sorted(map(tuple, f(events).collect()), key=str)
        b = sorted(map(tuple, f(shuffled).collect()), key=str)
        assert a == b
