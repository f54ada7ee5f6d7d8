"""Reports on a few made-up messages, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parley.operators import activity, audit, reactions

EVENT = (
    "channel string, date string, ts string, user string, subtype string, text string, "
    "reactions array<struct<name string, users array<string>, count bigint>>, thread_ts string, "
    "client_msg_id string, edited struct<user string, ts string>, bot_id string"
)
DAY = "2020-01-01"  # begins at second 1577836800


def event(channel="a", ts="1577836800.5", user="U1", date=DAY, **rest):
    names = ("subtype", "text", "reactions", "thread_ts", "client_msg_id", "edited", "bot_id")
    return (channel, date, ts, user, *(rest.get(n) for n in names))


@pytest.fixture(scope="module")
def events(spark):
    """Made-up messages: a thread with a repeated reply, a bot, a late file, odd times and reactions."""
    reply = event(ts="1577836810", user="U2", thread_ts="1577836800.5", text="hi <@U1> and <@U9|nine>")
    return spark.createDataFrame(
        [
            event(thread_ts="1577836800.5", edited=("U1", "1577836900"), reactions=[("ok", ["U1", "U2", "U2"], 3), ("no", ["U2"], 2)]),
            reply,
            reply,
            event(ts="junk", thread_ts="1577836800.5", user=None, subtype="bot_message", bot_id="B1"),
            event("b", ts="1580515200", date="2020-02-03", user="U2", reactions=[("ok", ["U1"], 1), ("ok", None, 0), (None, ["U7"], 1)]),
            event("b", ts=None, user="U3", subtype="channel_join", reactions=[]),
        ],
        EVENT,
    )


@pytest.fixture(scope="module")
def users(spark):
    rows = [("U1", "ann", False), ("U2", "bo", False), ("U3", "ann", True), ("U4", "Ann", None)]
    return spark.createDataFrame(rows, "id string, name string, deleted boolean")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_late_events(events):
    assert rows(activity.late_events(events)) == [("b", "2020-02-03", "1580515200", dt.date(2020, 2, 1), 2)]
    assert rows(activity.late_events(events, min_lag_days=3)) == []


def test_equal_events_are_counted_as_copies(events):
    copies = audit.deduplicate_events(events).select("ts", "copies")
    assert rows(copies) == rows(events.select("ts").distinct().withColumn("copies", F.when(F.col("ts") == "1577836810", 2).otherwise(1)))


def test_users_who_wrote_nothing_and_namesakes(events, users):
    assert rows(audit.silent_users(events, users)) == [("U3", "ann", True), ("U4", "Ann", None)]
    assert rows(audit.duplicate_user_names(users)) == [("ann", 2, ["U1", "U3"])]


def test_threads_count_replies_without_their_parent(events):
    got = activity.thread_activity(events).select(
        "channel", "thread_ts", "replies", "repliers", F.unix_micros("first_reply"), F.unix_micros("last_reply")
    )
    assert rows(got) == [("a", "1577836800.5", 3, 1, 1577836810_000000, 1577836810_000000)]


def test_bots_edits_and_members(spark, events):
    assert rows(activity.bot_activity(events)) == [("B1", "a", 1, 0.25)]
    assert rows(activity.edits_by_user(events)) == [("U1", 1, 1, 1.0), ("U2", 3, 0, 0.0)]
    channels = spark.createDataFrame([("a", ["U1", "U3", "U3"]), ("b", ["U1"]), ("c", None)], "name string, members array<string>")
    assert rows(activity.channel_member_activity(events, channels)) == [("a", 2, 1, 1), ("b", 1, 0, 1), ("c", 0, 0, 0)]


def test_reactions(events):
    edges = reactions.reaction_edges(events)
    assert rows(edges) == [
        ("U1", "no", "U2"), ("U1", "ok", "U1"), ("U1", "ok", "U2"), ("U1", "ok", "U2"), ("U2", "ok", "U1"),
    ]
    assert rows(reactions.self_reactions(edges)) == [("U1", 1)]
    assert rows(reactions.reaction_reciprocity(edges)) == [("U1", "U2", 1, 3)]
    assert rows(reactions.top_reactions(edges)) == [("U1", "ok", 2, 1), ("U2", "ok", 2, 1)]
    assert rows(reactions.reactions_by_month(events)) == [(dt.date(2020, 1, 1), 4), (dt.date(2020, 2, 1), 1)]
    assert rows(reactions.reaction_count_mismatches(events)) == [("no", 1, 1), ("ok", 3, 0)]


def test_mentions(events, users):
    assert rows(reactions.mentions_received(events, users)) == [("U1", "ann", 2), ("U9", None, 2)]


def test_months(events):
    assert rows(activity.monthly_active_users(events)) == [(dt.date(2020, 1, 1), 2, 3), (dt.date(2020, 2, 1), 1, 1)]
    assert rows(activity.messages_by_channel_month(events)) == [("a", dt.date(2020, 1, 1), 3), ("b", dt.date(2020, 2, 1), 1)]
