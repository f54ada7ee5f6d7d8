"""Reports, snippet languages and reload previews of small made-up drops."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from parley.plans.reload import reload_changes_of

FILES = {
    "one/users.json": [{"id": "U1", "name": "old"}, {"id": "U1", "name": "ana"}],
    "one/_ops/2020-01-01.json": [
        {"user": "U1", "ts": 3600, "text": "```select x```"},
        {"user": "U2", "ts": "7200.5"},
        {"user": "U1", "subtype": "bot_message"},
    ],
    "two/channels.json": [],
    "bad/general/2020-01-01.json": None,
}


def files(spark, content):
    rows = [(f"exports/{path}", "[{" if doc is None else json.dumps(doc), dt.datetime(2020, 1, 1)) for path, doc in content.items()]
    return spark.createDataFrame(rows, "path string, content string, landed_at timestamp")


def test_reload_changes(spark):
    day = [{"ts": 1, "text": "same"}, {"ts": "2.000000", "text": "new"}, {"ts": "3"}, {"ts": "4", "text": "more"}, {"text": "no ts"}]
    drops = files(spark, {"d/a/d1.json": day, "d/a/d2.json": [], "d/b/d1.json": [], "d/c/d1.json": None})
    loaded = [("a", "d1", "1.000000", "same"), ("a", "d1", "1.000000", "same"), ("a", "d1", "2.000000", "old"), ("a", "d1", "3", None),
              ("a", "d1", "9", "gone"), ("a", "d2", "5", "x"), ("c", "d1", "1", "kept"), ("a", "d1", None, "no ts")]
    events = spark.createDataFrame(loaded, "channel string, date string, ts string, text string")
    got = sorted(map(tuple, reload_changes_of(drops, events).collect()))
    assert got == [
        ("a", "d1", "exports/d/a/d1.json", 1, 1, 1, 2),
        ("a", "d2", "exports/d/a/d2.json", 0, 1, 0, 0),
        ("b", "d1", "exports/d/b/d1.json", 0, 0, 0, 0),
    ]
