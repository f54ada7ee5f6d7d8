"""Exports with pseudonyms: ids are replaced everywhere, all else survives the files."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256

from parley.plans.anonymous import anonymous_export, export_files, exported_events
from parley.plans.ingest import ingest_files
from parley.schema import EVENTS
from parley.sources.tables import read_table

from helpers import norm


def alias(person, key="example"):
    return None if person is None else "U" + sha256(f"{key}:{person}".encode()).hexdigest()[:16].upper()


def renamed(event) -> tuple:
    e = event.asDict(recursive=True)
    e["user"] = alias(e["user"])
    if e["text"] is not None:
        e["text"] = re.sub(r"<@([A-Z0-9]+)(\|[^>]*)?>", lambda m: f"<@{alias(m[1])}>", e["text"])
    for r in e["reactions"] or []:
        if r is not None and r["users"] is not None:
            r["users"] = [alias(u) for u in r["users"]]
    if e["edited"] is not None:
        e["edited"]["user"] = alias(e["edited"]["user"])
    return norm([e[name] if not isinstance(e[name], dict) else list(e[name].values()) for name in EVENTS.fieldNames()])


def test_given_workspace(spark, data_dir, tmp_out):
    root = os.path.join(data_dir, "odd")
    events = read_table(spark, root, "chat_events").select(*EVENTS.fieldNames()).collect()
    got = anonymous_export(spark, root, out=f"{tmp_out}/export")
    assert got.columns == EVENTS.fieldNames()
    assert Counter(norm(tuple(r)) for r in got.collect()) == Counter(map(renamed, events))
    files = read_table(spark, f"{tmp_out}/export", "export_files")
    assert files.count() == len({(e["channel"], e["date"]) for e in events}) + 2
    text = "\n".join(r["content"] for r in files.collect())
    people = [r["id"] for r in read_table(spark, root, "chat_users").select("id").collect()]
    assert not [p for p in people if f'"{p}"' in text or f"<@{p}" in text] and "example:" not in text
    loaded = {r["table_name"]: (r["rows"], r["status"]) for r in ingest_files(files, f"{tmp_out}/loaded").collect()}
    assert loaded["events"] == (len(events), "loaded") and loaded["users"] == (len(people), "loaded")


def test_odd_names_and_empty_values(spark):
    names = ["a/b", "a%2Fb", "a%252Fb", "100%", "%/%2/", "", "é\n+ \"", ".json"]
    rows = [(name, other, "1.5", None, "", "", [], None, None, (None, None), None) for name in names for other in names]
    rows.append(("c", "d", None, "U", None, None, [None, ("x", None, 2), (None, [None, "U"], None)], None, None, None, None))
    events = spark.createDataFrame(rows, EVENTS)
    nobody = spark.createDataFrame([], "id string, name string")
    files = export_files(events, nobody, nobody, "x")
    assert Counter(map(repr, exported_events(files).collect())) == Counter(map(repr, events.collect()))
    assert {r["content"] for r in files.filter("path like '%s.json' and length(content) < 3").collect()} == {"[]"}
