"""Cheapest repairs against an exhaustive search, faults against plain Python."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from parley.llm import conversations


def brute_edits(turns):
    """Dijkstra over (cost, edits): the cheapest edits, the first in the alphabet among equals; ``turns`` are (initial, must go, truncated)."""
    whole = re.compile("(s?(ua)+)?")
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(turns) and whole.fullmatch(roles):
            return cost, edits
        key = (i, roles[:1] == "s" and len(roles) == 1, roles[-1:])
        if key in done:
            continue
        done.add(key)
        steps = [("I", 3, i, r) for r in "ua"]
        if i < len(turns):
            initial, gone, cut = turns[i]
            steps.append(("D", 4, i + 1, ""))
            if not gone:
                steps += [("K", 3 * cut, i + 1, initial), *(("R", 3 + 3 * cut, i + 1, r) for r in "ua")]
        for name, more, j, r in steps:
            if not r or re.fullmatch("s|s?(ua)*u?", roles + r):
                heapq.heappush(heap, (cost + more, edits + name, j, roles + r))


def brute(conv_id, rows):
    """``rows`` are (turn, role, text) in any order."""
    rows = [(t, *(" " if x is None else x for x in (role, text))) for t, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        solid = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[:1] or "-" for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits = brute_edits([(i, f in ("blank", "duplicate"), f == "truncated") for i, f in zip(initials, faults)])
    out, left = [], list(rows)
    for edit in edits:
        _, role, text = left.pop(0) if edit != "I" else (None, None, "")
        if edit in "IR":
            role = "assistant" if out and out[-1][0] == "u" else "user"
        if edit != "D":
            out.append(f"{role}:{text}")
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (conv_id, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)


def test_edits_match_exhaustive_search():
    rng = random.Random(2)
    kinds = {"s": conversations.SYSTEM, "u": conversations.USER, "a": conversations.ASSISTANT, "t": 0}
    for _ in range(3000):
        turns = [(rng.choice("suaut" if rng.random() < 0.5 else "ua"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(10))]
        got = conversations.cheapest_edits([kinds[t[0]] for t in turns], [t[1] for t in turns], [t[2] for t in turns])
        assert got == brute_edits(turns), turns


@pytest.mark.parametrize("pattern", ["ua", "u", "s", "sua", "uas"])
def test_long_conversations(pattern):
    kinds = [{"s": 1, "u": 2, "a": 3}[c] for c in pattern * (3000 // len(pattern))]
    cost, edits = conversations.cheapest_edits(kinds, [False] * len(kinds), [i % 9 == 0 for i in range(len(kinds))])
    assert len(edits) - edits.count("I") == len(kinds) and cost >= len(kinds) // 9 * 3


# Made-up turns: nulls, white space, repeats, unknown roles, equal and missing numbers.
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
TEXTS = ["Hi.", "Yes!", "Why?", "cut of", "  \n", "", None, "ends. \t", "naïve 世界", "Same."]


def test_reports_match_plain_python(spark):
    rng = random.Random(5)
    rows = []
    for conv_id in [*range(150), None]:
        for i in range(rng.randrange(1, 9)):
            rows.append((conv_id, rng.choice([i, i, i, i + 2, None]), ROLES[i % 2] if rng.random() < 0.6 else rng.choice(ROLES), f"{i} ok." if rng.random() < 0.5 else rng.choice(TEXTS)))
    rows += [(500, i, ROLES[i % 2] if i % 7 else "user", f"Turn {i}{'.' * (i % 11 > 0)}") for i in range(3000) if i % 13]
    want = [brute(c, [r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}]
    want.append((900, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("digest", F.lit("x"))
    ids = spark.createDataFrame([(900,), (1,), (1,), (500,)], "conv_id long")
    got = conversations.repair_report(turns, ids).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(turns).count() == 0
