"""Export ingestion, schema inference, partitioned layout, reload and user merge."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from parley.sources.tables import write_table
from parley.plans.ingest import (
    field_samples_of,
    infer_schema_of,
    ingest_files,
    read_partitioned,
    write_partitioned,
)
from parley.plans.reload import read_merged, load_history, reload_days, upsert_users
from parley.plans.report import workspace_report_of, over_all_dates, report_from_summaries, day_summaries
from parley.sources.export import read_export_tree

from golden import GOLDEN, write_export

# Made-up export with awkward channel names, a numeric ts, missing keys and a nested extra field.
ODD = {
    "users.json": [{"id": "U1", "name": "ana", "profile": {"title": "x"}}],
    "channels.json": [],
    "c++/2020-01-01.json": [{"user": "U1", "ts": 1577836800.5, "text": "a", "blocks": [{"t": 1}]}],
    "café x/2020-01-01.json": [{"text": "no user, subtype or reactions"}],
    "007/2020-01-02.json": [{"user": "U2", "ts": "1577923200.000001", "subtype": "me_message"}],
}


def test_odd_export_loads_everything(spark, tmp_out):
    exports = write_export(tmp_out, "d1", ODD)
    report = ingest_files(read_export_tree(spark, exports), os.path.join(tmp_out, "t"))
    assert {(r["table_name"], r["rows"]) for r in report.collect()} == {("events", 3), ("users", 1), ("channels", 0)}
    events = spark.read.parquet(os.path.join(tmp_out, "t", "chat_events.parquet"))
    got = {r["channel"]: r for r in events.collect()}
    assert set(got) == {"c++", "café x", "007"}
    assert got["c++"]["ts"] == "1577836800.500000"
    assert got["café x"]["user"] is None and got["café x"]["reactions"] is None
    nested = events.filter(F.col("channel") == "c++").select(F.variant_get("payload", "$.blocks[0].t", "int")).first()[0]
    assert nested == 1


def test_truncated_file_fails_its_whole_drop(spark, tmp_out):
    write_export(tmp_out, "good", GOLDEN)
    exports = write_export(tmp_out, "bad", {"users.json": [{"id": "U1"}]}, raw={"general/2020-01-01.json": '[{"user": "U1", "te'})
    report = ingest_files(read_export_tree(spark, exports), os.path.join(tmp_out, "t"))
    got = {(r["drop"], r["table_name"]): (r["rows"], r["status"]) for r in report.collect()}
    assert got[("bad", "events")] == (None, "failed")
    assert got[("bad", "users")] == (None, "failed")
    assert got[("good", "events")] == (8, "loaded")
    users = spark.read.parquet(os.path.join(tmp_out, "t", "chat_users.parquet"))
    assert users.filter(F.col("drop") == "bad").count() == 0


def test_schema_inference_and_samples(spark):
    # Made-up day files: mixed number types, an explicit null, a payload channel and a broken file.
    rows = [("exports/d/general/2020-01-01.json", json.dumps([{"a": 1, "b": None}, {"a": 2.5, "c": "x", "channel": "zz"}]), dt.datetime(2020, 1, 1)),
            ("exports/d/general/2020-01-02.json", "[oops", dt.datetime(2020, 1, 1)),
            ("exports/d/users.json", json.dumps([{"id": "U"}]), dt.datetime(2020, 1, 1))]
    files = spark.createDataFrame(rows, "path string, content string, landed_at timestamp")
    schema = {r["field"]: (r["occurrences"], r["data_type"]) for r in infer_schema_of(files).collect()}
    assert schema["a"][0] == 2 and schema["a"][1].startswith("DECIMAL")
    assert schema["b"][0] == 1
    assert schema["channel"] == (2, "STRING") and schema["date"] == (2, "STRING")
    samples = {(r["field"], r["position"]): r["value_json"] for r in field_samples_of(files).collect()}
    assert samples[("b", 1)] == "null"
    assert samples[("channel", 2)] == '"general"'
    assert ("channel", 3) not in samples


def test_partitioned_round_trip_keeps_names_and_rewrites_one_partition(spark, tmp_out):
    rows = [("007", "2020-01-01", "1"), ("c++", "2020-01-01", "2"), ("café x", "2020-01-02", "3"), ("007", "2020-01-02", "4")]
    events = spark.createDataFrame(rows, "channel string, date string, ts string")
    for c in ("user", "subtype", "text", "thread_ts", "client_msg_id", "bot_id"):
        events = events.withColumn(c, F.lit(None).cast("string"))
    events = events.withColumn("reactions", F.lit(None).cast("array<struct<name:string,users:array<string>,count:bigint>>"))
    events = events.withColumn("edited", F.lit(None).cast("struct<user:string,ts:string>"))
    path = os.path.join(tmp_out, "p")
    write_partitioned(events, path)
    back = read_partitioned(spark, path)
    assert sorted((r["channel"], r["date"], r["ts"]) for r in back.collect()) == sorted(rows)
    write_partitioned(events.filter(F.col("channel") == "007").withColumn("ts", F.lit("9")), path)
    back = sorted((r["channel"], r["date"], r["ts"]) for r in read_partitioned(spark, path).collect())
    assert back == sorted([("007", "2020-01-01", "9"), ("c++", "2020-01-01", "2"), ("café x", "2020-01-02", "3"), ("007", "2020-01-02", "9")])


@pytest.fixture()
def history(spark):
    # Made-up loaded events: a repeated row, a kept day and days to be replaced.
    rows = [
        ("general", "2019-01-01", "1546336800.000200", "U1", None, "old a"),
        ("general", "2019-01-01", "1546336800.000200", "U1", None, "old a"),
        ("general", "2019-01-02", "1546423200.000000", "U2", None, "kept"),
        ("dev", "2019-01-01", "1546336900.000000", "U3", None, "emptied"),
        ("dev", "2019-01-04", "1546596000.000000", "U3", None, "whole day emptied"),
    ]
    df = spark.createDataFrame(rows, "channel string, date string, ts string, user string, subtype string, text string")
    df = df.withColumn("reactions", F.lit(None).cast("array<struct<name:string,users:array<string>,count:bigint>>"))
    for c in ("thread_ts", "client_msg_id", "bot_id"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df.withColumn("edited", F.lit(None).cast("struct<user:string,ts:string>"))


def test_reload_replaces_only_carried_channel_days(spark, tmp_out, history):
    # Made-up drops: two files for one channel-day, an empty day and a truncated file.
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    files = spark.createDataFrame(
        [
            ("exports/a/general/2019-01-01.json", json.dumps([{"user": "U9", "ts": 1546336801, "text": "first"}]), t0),
            ("exports/b/general/2019-01-01.json", json.dumps([{"user": "U8", "text": "new"}]), t1),
            ("exports/b/dev/2019-01-01.json", "[]", t1),
            ("exports/b/dev/2019-01-03.json", "[truncated", t1),
            ("exports/b/dev/2019-01-04.json", "[]", t1),
        ],
        "path string, content string, landed_at timestamp",
    )
    path = os.path.join(tmp_out, "events")
    load_history(history, path)
    result = reload_days(files, path, malformed_path=path + "_bad")
    got = sorted((r["channel"], r["date"], r["text"], r["source"]) for r in read_merged(spark, path).collect())
    assert got == [
        ("general", "2019-01-01", "new", "exports/b/general/2019-01-01.json"),
        ("general", "2019-01-02", "kept", "history"),
    ]
    assert [r["path"] for r in spark.read.parquet(path + "_bad").collect()] == ["exports/b/dev/2019-01-03.json"]
    assert result.winners.count() == 3
    assert not os.path.exists(os.path.join(path, "date=2019-01-04")) or not any(
        f.endswith(".parquet") for f in os.listdir(os.path.join(path, "date=2019-01-04"))
    )


def test_refreshed_summaries_equal_a_full_recomputation(spark, tmp_out, history):
    files = spark.createDataFrame(
        [("exports/b/general/2019-01-01.json", json.dumps([{"user": "U1", "ts": "1546340400.5"}]), dt.datetime(2020, 1, 1))],
        "path string, content string, landed_at timestamp",
    )
    users = spark.createDataFrame([("U1", "ana", False), ("U2", "bo", False)], "id string, name string, deleted boolean")
    events_path, summary_path = os.path.join(tmp_out, "e"), os.path.join(tmp_out, "s")
    load_history(history, events_path)
    write_partitioned(day_summaries(history), summary_path, by=("date",))
    from parley.plans.reload import SUMMARY_SCHEMA, refresh_summaries

    refresh_summaries(spark, events_path, summary_path, reload_days(files, events_path))
    incremental = report_from_summaries(spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path), users)
    full = workspace_report_of(read_merged(spark, events_path), users)
    assert sorted(map(tuple, incremental.collect())) == sorted(map(tuple, full.collect()))


def test_a_reload_parses_files_once_to_choose_them(spark, tmp_out, history, capsys):
    # Made-up drop: one replaced day.
    files = spark.createDataFrame(
        [("exports/b/general/2019-01-01.json", json.dumps([{"user": "U1"}]), dt.datetime(2020, 1, 1))],
        "path string, content string, landed_at timestamp",
    )
    path = os.path.join(tmp_out, "e")
    load_history(history, path)
    winners = reload_days(files, path).winners
    capsys.readouterr()
    winners.explain()
    assert "from_json" not in capsys.readouterr().out
    assert [tuple(r) for r in winners.collect()] == [
        ("general", "2019-01-01", "exports/b/general/2019-01-01.json", dt.datetime(2020, 1, 1), 1)
    ]


def test_a_reload_reads_only_the_dates_it_replaces(spark, tmp_out, history):
    # Made-up drop, and a made-up broken file in the folder of another date.
    files = spark.createDataFrame(
        [("exports/b/general/2019-01-01.json", json.dumps([{"user": "U1"}]), dt.datetime(2020, 1, 1))],
        "path string, content string, landed_at timestamp",
    )
    path = os.path.join(tmp_out, "e")
    load_history(history, path)
    with open(os.path.join(path, "date=2019-01-02", "part-broken.parquet"), "w") as f:
        f.write("not a table")
    reload_days(files, path)
    changed = spark.read.parquet(os.path.join(path, "date=2019-01-01"))
    assert sorted((r["channel"], r["user"]) for r in changed.collect()) == [("dev", "U3"), ("general", "U1")]


def test_a_reload_without_day_files_changes_nothing(spark, tmp_out, history):
    # Made-up drop: only a cut file.
    files = spark.createDataFrame(
        [("exports/b/general/2019-01-01.json", "[cut", dt.datetime(2020, 1, 1))], "path string, content string, landed_at timestamp"
    )
    path = os.path.join(tmp_out, "e")
    load_history(history, path)
    assert reload_days(files, path).winners.count() == 0
    assert read_merged(spark, path).count() == history.count()


def test_summaries_over_all_dates_give_the_same_report(spark, history):
    # Made-up rows: no author, no time, a subtype that is no message.
    odd = history.limit(1).select(*history.columns)
    odd = odd.withColumn("user", F.lit(None).cast("string")).withColumn("ts", F.lit(None).cast("string"))
    events = history.unionByName(odd).unionByName(history.withColumn("subtype", F.lit("channel_join")))
    users = spark.createDataFrame([("U1", "ana", False), ("U2", "bo", False)], "id string, name string, deleted boolean")
    for rows in (events, events.limit(0)):
        summed = report_from_summaries(over_all_dates(day_summaries(rows)), users).collect()
        assert sorted(map(str, summed)) == sorted(map(str, workspace_report_of(rows, users).collect()))


def test_user_upsert_latest_file_wins(spark, tmp_out):
    # Made-up user lists from three drops, one of them malformed.
    users = spark.createDataFrame([("U1", "ana", False), ("U2", "bo", False)], "id string, name string, deleted boolean")
    files = spark.createDataFrame(
        [
            ("exports/a/users.json", json.dumps([{"id": "U1", "name": "old"}, {"id": "U3", "name": "cy"}]), dt.datetime(2020, 1, 1)),
            ("exports/b/users.json", json.dumps([{"id": "U1", "name": "new", "deleted": True}, {"name": "no id"}]), dt.datetime(2020, 1, 2)),
            ("exports/c/users.json", "[bad", dt.datetime(2020, 1, 3)),
        ],
        "path string, content string, landed_at timestamp",
    )
    got = {r["id"]: (r["name"], r["deleted"], r["source"]) for r in upsert_users(users, files, os.path.join(tmp_out, "u")).collect()}
    assert got == {
        "U1": ("new", True, "exports/b/users.json"),
        "U2": ("bo", False, "history"),
        "U3": ("cy", None, "exports/a/users.json"),
    }


def test_underscore_folders_are_read(spark, tmp_out):
    exports = write_export(tmp_out, "_d", {"users.json": [], "_ops/2020-01-01.json": [{"user": "U1"}]})
    paths = {r["path"] for r in read_export_tree(spark, exports).select("path").collect()}
    assert paths == {"exports/_d/users.json", "exports/_d/_ops/2020-01-01.json"}


def test_write_table_replaces_and_counts(spark, tmp_out):
    path = f"{tmp_out}/table"
    assert write_table(spark.range(7).toDF("x"), path) == 7
    assert write_table(spark.range(3).filter("id > 0").toDF("x"), path) == 2
    assert sorted(r["x"] for r in spark.read.parquet(path).collect()) == [1, 2]
    assert write_table(spark.createDataFrame([], "x long"), path) == 0
    assert spark.read.parquet(path).count() == 0
