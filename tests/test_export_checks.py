"""Findings in raw export files, against a plain restatement over the given files and on made-up ones."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from decimal import Decimal

import pytest

from parley.operators.export_checks import check_exports
from parley.plans import ingest


def findings(files: dict[str, str]) -> set[tuple]:
    def not_json(_):
        raise ValueError

    parsed, found = {}, Counter()
    for path, content in files.items():
        parts = path.split("/")
        if len(parts) == 4 and path.endswith(".json") or len(parts) == 3 and parts[2] in ("users.json", "channels.json"):
            try:
                value = json.loads(content, parse_float=Decimal, parse_constant=not_json)
            except ValueError:
                value = None
            parsed[path] = value if isinstance(value, list) else None
    for path, value in parsed.items():
        drop = path.split("/")[1]
        if value is None:
            found[drop, path, "invalid"] = None
            continue
        objects = [x for x in value if isinstance(x, dict)]
        found[drop, path, "not_object"] += len(value) - len(objects)
        if path.count("/") == 2:
            continue
        known = {x.get("id") for x in parsed.get(f"exports/{drop}/users.json") or [] if isinstance(x, dict)}
        seen = set()
        for x in objects:
            ts = x.get("ts")
            if isinstance(ts, (int, Decimal)) and not isinstance(ts, bool):
                ts = f"{Decimal(ts):.6f}"
            if not (isinstance(ts, str) and re.fullmatch(r"[0-9]+(\.[0-9]{1,6})?", ts)):
                found[drop, path, "no_time"] += 1
            elif ts in seen:
                found[drop, path, "repeated"] += 1
            else:
                seen.add(ts)
            found[drop, path, "unknown_user"] += x.get("user") is not None and x["user"] not in known
    return {(*key, n) for key, n in found.items() if n != 0}


# Made-up export files with one flaw or more each.
MADE_UP = {
    "exports/a/users.json": '[{"id":"U1","name":"x"},{"name":"no id"},5]',
    "exports/a/channels.json": "[]",
    "exports/a/integration_logs.json": "not read",
    "exports/a/c++/2020-01-01.json": '[{"ts":"1.5","user":"U1"},{"ts":"1.50","user":"U1"},{"ts":"1.5"},{"ts":1.5},{"ts":1.5,"user":null}]',
    "exports/a/b/2020-01-01.json": '[null,3,"x",[1],"{\\"ts\\":\\"1\\"}",{},{"ts":null},{"ts":"x"},{"ts":true},{"ts":"1.1234567"},{"ts":""}]',
    "exports/a/b/2020-01-02.json": '[{"ts":"1","user":"U2"},{"ts":"2","user":"U2"},{"ts":"2","user":""}]',
    "exports/a/b/2020-01-03.json": "[]",
    "exports/b/users.json": "{}",
    "exports/b/b/1.json": '[{"ts":"1","user":"U1"}]',
    "exports/b/b/2.json": '[{"ts":"1"}] x',
    "exports/b/b/3.json": '[{"ts":NaN}]',
    "exports/b/b/4.json": "",
    "exports/b/b/5.json": "null",
    "exports/c/b/1.json": '[{"ts":"1","user":"U1"}]',
}


def test_made_up_files(spark):
    files = spark.createDataFrame(list(MADE_UP.items()), "path string, content string")
    got = [tuple(r) for r in check_exports(files).collect()]
    assert len(got) == len(set(got)) and set(got) == findings(MADE_UP)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_files(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    files = spark.read.parquet(f"{root}/export_files.parquet").select("path", "content")
    got = [tuple(r) for r in ingest.check_exports(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == findings(dict(map(tuple, files.collect())))
