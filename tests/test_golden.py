"""The operators on a hand-written export, loaded from real files, against expected rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parley.operators import activity as act
from parley.operators import reactions as rx
from parley.operators import words
from parley.plans.ingest import ingest_files
from parley.sources.export import read_export_tree

from golden import write_export


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    exports = write_export(str(root))
    dst = str(root / "tables")
    report = ingest_files(read_export_tree(spark, exports), dst)
    rows = {(r["table_name"], r["rows"], r["status"]) for r in report.collect()}
    assert rows == {("events", 8, "loaded"), ("users", 5, "loaded"), ("channels", 2, "loaded")}
    events = spark.read.parquet(f"{dst}/chat_events.parquet")
    users = spark.read.parquet(f"{dst}/chat_users.parquet")
    channels = spark.read.parquet(f"{dst}/chat_channels.parquet")
    return events, users, channels


def rows(df):
    return [list(r) for r in df.collect()]


def test_counts_and_order(loaded):
    events, users, channels = loaded
    assert sorted(rows(act.table_counts(events, users, channels))) == [["channels", 2], ["events", 8], ["users", 5]]
    assert rows(act.events_by_channel(events)) == [["general", 5], ["dev", 3]]
    assert rows(act.messages_by_channel(events)) == [["dev", 3], ["general", 3]]
    assert rows(act.messages_by_user(events, users)) == [["U1", "ana", 3], ["U2", "bo", 1], ["U4", "bo", 1]]


def test_time_series(loaded):
    events, _, _ = loaded
    assert rows(act.events_by_hour(events)) == [[None, 1], [10, 4], [11, 2], [23, 1]]
    assert rows(act.user_events_by_hour(events)) == [[None, 1], [10, 3], [11, 2], [23, 1]]
    assert rows(act.active_users_by_hour(events)) == [[None, 1], [10, 2], [11, 2], [23, 1]]
    assert rows(act.events_per_user_by_hour(events)) == [[10, 2, 3, 1.5], [11, 2, 2, 1.0], [23, 1, 1, 1.0]]
    months = [[str(m) if m else None, c] for m, c in rows(act.events_by_month(events))]
    assert months == [[None, 1], ["2018-12-01", 2], ["2019-01-01", 5]]


def test_words(loaded):
    events, _, _ = loaded
    assert rows(words.word_counts(events).filter(F.col("count") > 1)) == [["hi", 2]]


def test_reactions(loaded):
    events, users, _ = loaded
    edges = rx.reaction_edges(events)
    assert rows(rx.reaction_counts(edges)) == [["+1", 2], ["wave", 2], ["joy", 1]]
    pairs = rx.reaction_pairs(edges, users).select("reactee", "reactor", "count")
    assert sorted(rows(pairs)) == [["ana", "bo", 2], ["ana", "cy", 1], ["bo", "ana", 1]]
    assert rows(rx.reactions_received(edges, users).select("reactee", "count")) == [["ana", 3], ["bo", 2]]
    assert rows(rx.reactions_given(edges, users).select("reactor", "count")) == [["bo", 2], ["ana", 1], ["cy", 1]]
    profiles = rx.reactor_profiles(edges, users).select("reactor", "top_reaction", "count")
    assert rows(profiles) == [["bo", "+1", 2], ["bo", "joy", 2], ["ana", "wave", 1], ["cy", "+1", 1]]


def test_channel_and_date_come_from_the_path(loaded):
    events, _, _ = loaded
    assert events.filter(F.col("channel") == "overwritten").count() == 0
    assert {r["date"] for r in events.select("date").distinct().collect()} == {"2018-12-31", "2019-01-01"}


def test_unknown_users_with_null_lists(spark):
    from parley.operators.reactions import unknown_users

    # Made-up rows: one reaction has a null users list, another a null element.
    events = spark.createDataFrame(
        [("U1", [("joy", None, 1), ("+1", ["U7", None, "U1"], 2), None])],
        "user string, reactions array<struct<name:string,users:array<string>,count:bigint>>",
    )
    users = spark.createDataFrame([("U1",)], "id string")
    got = sorted(map(tuple, unknown_users(events, users).collect()))
    assert got == [("U7", "reactor", 1)]


def test_local_time_zone_hours(loaded):
    events, _, _ = loaded
    # 2018-12-31 23:59:59.9999 UTC is 18:59 in New York; the session zone plays no part.
    hours = dict(map(tuple, act.events_by_hour(events, tz="America/New_York").collect()))
    assert hours == {None: 1, 5: 4, 6: 2, 18: 1}
    months = {str(m) if m else None: c for m, c in act.events_by_month(events, tz="Asia/Tokyo").collect()}
    assert months == {None: 1, "2018-12-01": 1, "2019-01-01": 6}


def test_sql_form_equals_dataframe_form(spark, loaded):
    from parley.sources.tables import run_sql

    events, _, _ = loaded
    by_sql = run_sql(spark, "SELECT channel, count(*) AS count FROM events GROUP BY channel", events=events)
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, act.events_by_channel(events).collect()))
