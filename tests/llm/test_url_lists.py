"""Lists as of the fetch: intervals, parent domains, odd rows."""

from __future__ import annotations

import datetime as dt
import random

from parley.llm import url_lists

ENTRIES = "host string, category string, listed_on date, action string"
CAPTURES = "page int, url string, fetched_at timestamp, host string"
DAY = lambda n: dt.date(2023, 1, 1) + dt.timedelta(days=n)


def active(history, host, day):
    """Plain version: the last day's entries up to ``day``, for the host and each domain above it."""
    found = set()
    parts = host.split(".")
    for i in range(len(parts)):
        own = ".".join(parts[i:])
        for category in {c for _, c, _, _ in history}:
            past = [(d, a) for h, c, d, a in history if (h, c) == (own, category) and d <= day]
            last = [a for d, a in past if d == max(x for x, _ in past)] if past else ["remove"]
            if "remove" not in last:
                found.add(category)
    return sorted(found)


def test_matches_a_plain_search(spark):
    rng = random.Random(2)
    hosts = ["a.com", "x.a.com", "y.x.a.com", "b.org", "com"]
    history = [(rng.choice(hosts), rng.choice(["ads", "adult"]), DAY(rng.randrange(60)), rng.choice(["add", "remove"])) for _ in range(80)]
    pages = [(i, f"https://{rng.choice(hosts)}/p?q={i}", rng.randrange(70)) for i in range(400)]
    rows = [(i, url, dt.datetime.combine(DAY(d), dt.time(12)), "clash") for i, url, d in pages]
    got = url_lists.judge_captures(spark.createDataFrame(rows, CAPTURES), spark.createDataFrame(history, ENTRIES)).collect()
    want = {i: active(history, url.split("/")[2], DAY(d)) for i, url, d in pages}
    assert {r["page"]: r["categories"] for r in got} == want
    assert all(r["blocked"] == bool(r["categories"]) and r["host"] == "clash" for r in got)


def test_odd_and_empty_tables(spark):
    entries = spark.createDataFrame([("A.com.", "ads", DAY(0), "add"), (None, "ads", DAY(0), "add"), ("a.com", None, None, None)], ENTRIES)
    noon = dt.datetime(2023, 1, 2, 12)
    rows = [(1, None, noon, None), (2, "not a url", noon, None), (3, "http://A.COM/x", None, None), (4, "http://a.com/x", noon, None), (4, "http://a.com/x", noon, None)]
    got = url_lists.judge_captures(spark.createDataFrame(rows, CAPTURES), entries).collect()
    assert sorted((r["page"], r["blocked"]) for r in got) == [(1, False), (2, False), (3, False), (4, True), (4, True)]
    assert url_lists.judge_captures(spark.createDataFrame([], CAPTURES), entries).count() == 0
    assert url_lists.judge_captures(spark.createDataFrame(rows, CAPTURES), spark.createDataFrame([], ENTRIES)).filter("blocked").count() == 0
