"""A small hand-written workspace export and helpers to write it as real files.

Everything here is made up for the tests: U9 is an unknown user, U2 and U4
share a name, U5 never writes.
"""

from __future__ import annotations

import json
import os

GOLDEN = {
    "users.json": [
        {"id": "U1", "name": "ana"},
        {"id": "U2", "name": "bo"},
        {"id": "U3", "name": "cy"},
        {"id": "U4", "name": "bo"},
        {"id": "U5", "name": "di"},
    ],
    "channels.json": [{"id": "C1", "name": "general"}, {"id": "C2", "name": "dev"}],
    "general/2018-12-31.json": [
        {
            "user": "U2",
            "subtype": "channel_join",
            "ts": "1546250400.000100",
            "text": "joined",
            "reactions": [{"name": "wave", "users": ["U1", "U9"]}],
        },
        {
            "user": "U1",
            "ts": "1546300799.999900",
            "text": "hi  hi Hi",
            "reactions": [{"name": "+1", "users": ["U2", "U3"]}, {"name": "joy", "users": ["U2"]}],
        },
    ],
    "general/2019-01-01.json": [
        {"user": "U1", "subtype": "me_message", "ts": "1546336800.000200", "text": "waves", "reactions": []},
        {"subtype": "bot_message", "ts": "1546336860.000000", "text": "```bot```", "reactions": [{"name": "+1", "users": ["U1"]}]},
        {"user": "U9", "ts": "1546340400.000000", "text": "```open", "channel": "overwritten"},
    ],
    "dev/2019-01-01.json": [
        {"user": "U1", "ts": "1546336920.000000", "text": "```\nx &lt; y &amp; z\n``` ```second```"},
        {"user": "U2", "ts": "1546340460.000000", "text": "```a``` <http://example.com>"},
        {"user": "U4", "reactions": [{"name": "joy", "users": []}]},
    ],
    "dev/2019-01-02.json": [],
}


def write_export(root: str, drop: str = "d1", files: dict | None = None, raw: dict | None = None) -> str:
    """Write ``files`` pretty-printed (and ``raw`` verbatim) under ``root/exports/<drop>``."""
    base = os.path.join(root, "exports", drop)
    for name, value in (files if files is not None else GOLDEN).items():
        path = os.path.join(base, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            json.dump(value, fh, indent=2, ensure_ascii=False)
    for name, text in (raw or {}).items():
        path = os.path.join(base, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    return os.path.join(root, "exports")


def export_rows(files: dict | None = None, drop: str = "d1") -> list[tuple[str, str]]:
    """The same export as ``(path, content)`` rows of a landing table."""
    return [
        (f"exports/{drop}/{name}", json.dumps(value, indent=2))
        for name, value in (files if files is not None else GOLDEN).items()
    ]
