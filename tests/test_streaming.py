"""Streaming jobs: restarts, batch sizes and brute-force checks on made-up landing files."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parley.operators.activity import events_by_hour
from parley.operators.reactions import reaction_counts, reaction_edges
from parley.sources.tables import read_events
from parley.streaming import counts, exports, windows


def land(root: str, files: list[tuple[str, str, dt.datetime]]) -> None:
    """Write landing files and stamp their modification time with the arrival time."""
    for path, content, landed in files:
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(content)
        t = landed.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(target, (t, t))


def test_event_counts_survive_restarts(spark, sf001, tmp_out):
    events = read_events(spark, sf001)
    source = os.path.join(tmp_out, "events")
    parts = events.randomSplit([0.5, 0.3, 0.2], seed=7)
    out, ck = os.path.join(tmp_out, "hours"), os.path.join(tmp_out, "ck")
    rout, rck = os.path.join(tmp_out, "reactions"), os.path.join(tmp_out, "rck")
    for i, part in enumerate(parts):
        part.repartition(2).write.mode("append").parquet(source)
        got = counts.stream_events_by_hour(spark, source, out, ck, max_files_per_trigger=1)
        rgot = counts.stream_reaction_counts(spark, source, rout, rck, max_files_per_trigger=3)
    # One more run with nothing new changes nothing.
    got = counts.stream_events_by_hour(spark, source, out, ck)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, events_by_hour(events).collect()), key=str)
    want = reaction_counts(reaction_edges(events))
    assert sorted(map(tuple, rgot.collect())) == sorted(map(tuple, want.collect()))


# Made-up day files for the export stream tests.
DAY1 = [{"user": "U1", "ts": "1577836800.000001", "text": "a"}, {"user": "U2", "ts": 1577840400, "subtype": "me_message"}]
DAY2 = [{"ts": "1577923200.5", "subtype": "bot_message"}, {"user": "U1", "text": "no ts"}]


def export_files(t0):
    return [
        ("exports/d1/general/2020-01-01.json", json.dumps(DAY1, indent=2), t0),
        ("exports/d1/users.json", json.dumps([{"id": "U1"}]), t0),
        ("exports/d1/dev/2020-01-02.json", json.dumps(DAY2), t0 + dt.timedelta(minutes=1)),
        ("exports/d1/dev/2020-01-03.json", "[{\"user\": ", t0 + dt.timedelta(minutes=2)),
    ]


def test_export_stream_loads_each_file_once(spark, tmp_out):
    landing = os.path.join(tmp_out, "exports")
    t0 = dt.datetime(2020, 1, 5)
    first, second = export_files(t0)[:2], export_files(t0)[2:]
    ev, q, ck = (os.path.join(tmp_out, n) for n in ("ev", "q", "ck"))
    land(tmp_out, first)
    exports.stream_ingest_export(spark, landing, ev, q, ck, max_files_per_trigger=1)
    land(tmp_out, second)
    got = exports.stream_ingest_export(spark, landing, ev, q, ck, max_files_per_trigger=1)
    rows = sorted((r["path"], r["position"], r["channel"], r["date"], r["ts"], r["user"]) for r in got.collect())
    assert rows == [
        ("exports/d1/dev/2020-01-02.json", 0, "dev", "2020-01-02", "1577923200.5", None),
        ("exports/d1/dev/2020-01-02.json", 1, "dev", "2020-01-02", None, "U1"),
        ("exports/d1/general/2020-01-01.json", 0, "general", "2020-01-01", "1577836800.000001", "U1"),
        ("exports/d1/general/2020-01-01.json", 1, "general", "2020-01-01", "1577840400.000000", "U2"),
    ]
    assert [r["path"] for r in spark.read.parquet(q).collect()] == ["exports/d1/dev/2020-01-03.json"]
    msgs = exports.stream_messages_by_channel(
        spark, landing, os.path.join(tmp_out, "m"), os.path.join(tmp_out, "mq"), os.path.join(tmp_out, "mck")
    )
    assert sorted(map(tuple, msgs.collect())) == [("dev", 1), ("general", 2)]


def brute_windows(files, delay_hours=48):
    """Per landed_at batch: drop elements older than (max event time of earlier batches - delay)."""
    groups = {}
    for path, content, landed in files:
        parts = path.split("/")
        if len(parts) != 4 or parts[0] != "exports" or not path.endswith(".json"):
            continue
        try:
            doc = json.loads(content, parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        for el in doc:
            ts = el.get("ts") if isinstance(el, dict) else None
            try:
                secs = Decimal(str(ts)) if ts is not None else None
            except Exception:
                secs = None
            if secs is None or secs < 0:
                continue
            groups.setdefault(landed, []).append((parts[2], secs))
    out, seen_max = Counter(), None
    for landed in sorted(groups):
        mark = None if seen_max is None else seen_max - delay_hours * 3600
        for channel, secs in groups[landed]:
            if mark is None or secs >= mark:
                out[(channel, int(secs // 3600) * 3600)] += 1
        top = max(s for _, s in groups[landed])
        seen_max = top if seen_max is None else max(seen_max, top)
    return out


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_hourly_windows_match_brute_force(spark, tmp_out, per_trigger):
    # Made-up landing files whose event times straddle the watermark.
    t0 = dt.datetime(2020, 3, 1)
    base = 1583020800  # 2020-03-01 00:00:00 UTC

    def day(n, offsets):
        return json.dumps([{"user": "U", "ts": f"{base + o}.000000"} for o in offsets] + [{"ts": "junk"}])

    files = [
        ("exports/d/general/a.json", day(0, [0, 10, 3600 * 30]), t0),
        ("exports/d/dev/a.json", day(0, [7200]), t0),
        # Lands later; elements before (30 h - 48 h) are fine, none is late yet.
        ("exports/d/general/b.json", day(0, [3600 * 100, 5]), t0 + dt.timedelta(hours=1)),
        # The watermark is now 100 h - 48 h = 52 h: 3600*20 is late, 3600*60 is kept.
        ("exports/d/dev/b.json", day(0, [3600 * 20, 3600 * 60, 3600 * 52]), t0 + dt.timedelta(hours=2)),
        ("exports/d/dev/c.json", "[broken", t0 + dt.timedelta(hours=2)),
        ("exports/d/users.json", "[]", t0 + dt.timedelta(hours=3)),
    ]
    land(tmp_out, files)
    got = windows.stream_hourly_windows(
        spark,
        os.path.join(tmp_out, "exports"),
        os.path.join(tmp_out, "w"),
        os.path.join(tmp_out, "state"),
        os.path.join(tmp_out, "ck"),
        max_files_per_trigger=per_trigger,
    )
    rows = {(r["channel"], int(r["ws"])): r["count"] for r in got.select("channel", F.unix_seconds("window_start").alias("ws"), "count").collect()}
    assert rows == dict(brute_windows(files))


def test_hourly_windows_restart_from_saved_state(spark, tmp_out):
    # Made-up arrivals over six hours; the job stops after the first three and restarts.
    t0 = dt.datetime(2021, 5, 1)
    base = 1619827200  # 2021-05-01 00:00:00 UTC
    files = [
        (f"exports/d/c{i % 2}/{i}.json", json.dumps([{"ts": f"{base + 3600 * h}.5"} for h in (i * 20, i * 20 - 70, 3)]), t0 + dt.timedelta(hours=i))
        for i in range(6)
    ]
    paths = [os.path.join(tmp_out, n) for n in ("w", "state", "ck")]
    land(tmp_out, files[:3])
    windows.stream_hourly_windows(spark, os.path.join(tmp_out, "exports"), *paths, max_files_per_trigger=2)
    land(tmp_out, files[3:])
    got = windows.stream_hourly_windows(spark, os.path.join(tmp_out, "exports"), *paths, max_files_per_trigger=2)
    rows = {(r["channel"], int(r["ws"])): r["count"] for r in got.select("channel", F.unix_seconds("window_start").alias("ws"), "count").collect()}
    assert rows == dict(brute_windows(files))


def test_unreadable_window_state_is_an_error(spark, tmp_out):
    assert windows._previous(spark, f"{tmp_out}/none", windows.META_SCHEMA, 1) is None
    # A made-up damaged state file.
    os.makedirs(f"{tmp_out}/meta/slot=0")
    with open(f"{tmp_out}/meta/slot=0/part-0.parquet", "w", encoding="utf-8") as fh:
        fh.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        windows._previous(spark, f"{tmp_out}/meta", windows.META_SCHEMA, 1)


def test_repeated_keys_in_a_new_session(spark, tmp_path):
    """Made-up messages; one repeats a key, and its last subtype counts."""
    day = tmp_path / "exports" / "drop" / "general"
    day.mkdir(parents=True)
    (day / "2024-01-01.json").write_text('[{"subtype": "x", "subtype": "channel_join"}, {"text": "a"}]', encoding="utf-8")
    session = spark.newSession()
    paths = [str(tmp_path / x) for x in ("exports", "out", "quarantine", "checkpoint")]
    got = exports.stream_messages_by_channel(session, *paths).collect()
    assert [tuple(r)[:2] for r in got] == [("general", 1)]


def test_backlog_is_read_in_few_batches_and_listing_tasks(spark, tmp_out):
    """Made-up day files; a batch and a listing task each cost far more than a small file."""
    t0 = dt.datetime(2020, 1, 5)
    land(tmp_out, [(f"exports/d/c/{i}.json", '[{"ts": "1"}]', t0) for i in range(120)])
    paths = [os.path.join(tmp_out, n) for n in ("exports", "ev", "q", "ck")]
    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    assert exports.stream_ingest_export(spark, *paths).count() == 120
    assert [n for n in os.listdir(f"{paths[3]}/commits") if n.isdigit()] == ["0"]
    tasks = int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism"))
    assert tasks <= 4 * spark.sparkContext.defaultParallelism


def test_message_counts_read_each_file_once(spark, tmp_out):
    """Made-up day files, a cut one first; counts go on after a restart, and one query reads the folder."""
    t0 = dt.datetime(2020, 1, 5)
    days = ['[{"text": ', '[{"text": "a"}, {"subtype": "bot_message"}]', '[{"subtype": null}, 7]', "[]", '[{"subtype": "me_message"}]']
    files = [(f"exports/d/_c{i % 2}/{i}.json", text, t0 + dt.timedelta(minutes=i)) for i, text in enumerate(days)]
    files.append(("exports/d/_c0/deeper/6.json", '[{"text": "no day file"}]', t0))
    paths = [os.path.join(tmp_out, n) for n in ("exports", "out", "q", "ck")]
    land(tmp_out, files[:1])
    assert exports.stream_messages_by_channel(spark, *paths).collect() == []
    land(tmp_out, files[1:])
    for _ in range(2):
        got = exports.stream_messages_by_channel(spark, *paths, max_files_per_trigger=1)
        assert sorted(map(tuple, got.collect())) == [("_c0", 3), ("_c1", 1)]
    assert [r["path"] for r in spark.read.parquet(paths[2]).collect()] == ["exports/d/_c0/0.json"]
    assert len([n for n in os.listdir(paths[3]) if os.path.isdir(f"{paths[3]}/{n}/commits")]) == 1
