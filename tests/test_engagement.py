"""Sessions, retention, reaction delays and readable text on small made-up messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parley.operators.archive import readable_archive
from parley.operators.engagement import reaction_delays, user_retention, user_sessions

EVENT = "channel string, date string, ts string, user string, subtype string, text string"


def events(spark, rows):
    """Made-up events from (channel, ts, user) and, optionally, subtype and text."""
    return spark.createDataFrame([(r[0], "2020-01-01", *r[1:3], *(r[3:] or (None, "x"))) for r in rows], EVENT)


def test_sessions(spark):
    rows = [("a", "1000", "U"), ("a", "1000", "U"), ("b", "2800", "U"), ("a", "4600.000001", "U"), ("a", "5000", "U", "bot", None)]
    rows += [(None, "1799.9", "V"), ("a", "1800.1", "V"), ("a", "junk", "V"), ("a", "9", None)]
    # A long run of short gaps stays one session.
    rows += [("a", str(100_000 + 1500 * i), "W") for i in range(50)]
    us = lambda c: F.unix_micros(c).alias(c)
    got = user_sessions(events(spark, rows)).select("user", us("started_at"), us("ended_at"), "events", "channels").collect()
    assert sorted(map(tuple, got)) == [
        ("U", 1_000_000_000, 2_800_000_000, 3, 2),
        ("U", 4_600_000_001, 5_000_000_000, 2, 1),
        ("V", 1_799_900_000, 1_800_100_000, 2, 1),
        ("W", 100_000_000_000, 173_500_000_000, 50, 1),
    ]


def test_retention(spark):
    january, february, next_january = "1577836800", "1580515200", "1609459200"
    rows = [("a", january, "U"), ("a", january, "U"), ("a", next_january, "U"), ("a", january, "V"), ("a", february, "W"), ("a", None, "X")]
    got = sorted(map(tuple, user_retention(events(spark, rows)).collect()))
    first, second = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert got == [(first, 0, 2, 1.0), (first, 12, 1, 0.5), (second, 0, 1, 1.0)]


def test_reaction_delays(spark):
    rows = [("a", str(t), "U") for t in (100, 200, 300, 400, 400, 500)] + [("b", "100", "U"), ("b", "7", "U", "bot_message", "x")]
    at = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc)
    log = [("a", "100", at(101)), ("a", "100", at(150)), ("a", "200", at(204)), ("a", "300", at(299)), ("a", "300", at(310)),
           ("a", "400", at(420)), ("a", "400", at(420)), ("a", "500", None), ("b", "100", at(99)), ("b", "7", at(9))]
    reactions = spark.createDataFrame(log, "channel string, message_ts string, reacted_at timestamp")
    got = sorted(map(tuple, reaction_delays(events(spark, rows), reactions).collect()))
    assert got == [("a", 5, 4, 7.0), ("b", 1, 0, None)]
    odd = reaction_delays(events(spark, rows[:3]), reactions).collect()
    assert [tuple(r) for r in odd] == [("a", 3, 3, 4.0)]


@pytest.mark.parametrize(
    "text, want",
    [
        ("hi <@U1>, <@U1|bob> and <@U9>", "hi @an<a&lt;, @an<a&lt; and @U9"),
        ("<http://x.y/?a=1&amp;b=2>", "http://x.y/?a=1&b=2"),
        ("<https://x|a|b&gt;> <http://x|>", "a|b> http://x"),
        ("&amp;lt; &lt;@U1&gt; & <b", "&lt; <@U1> & <b"),
        ("<@u1> <http://open\n```&gt;```", "<@u1> <http://open\n```>```"),
        ("<http://x|<@U1>> <<@U1>", "<@U1> <@an<a&lt;"),
        ("a\n<http://x|b\nc>  ", "a\nb\nc  "),
        ("", ""),
    ],
)
def test_readable_text(spark, text, want):
    users = spark.createDataFrame([("U1", "an<a&lt;"), ("U2", None)], "id string, name string")
    rows = [("a", "1", "U1", None, text), ("a", "1", "U9", "me_message", text), ("a", "1", "U1", "bot", text), ("a", "1", "U1", None, None)]
    got = sorted((r["user"], r["name"], r["readable"]) for r in readable_archive(events(spark, rows), users).collect())
    assert got == [("U1", "an<a&lt;", want), ("U9", None, want)]
