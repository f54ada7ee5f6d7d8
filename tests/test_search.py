"""The word index, against the ranking formula in plain Python on made-up messages."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parley.operators import search

MESSAGES = [
    ("a", "1", "Deploy failed: deploy AGAIN"), ("a", "1", "Deploy failed: deploy AGAIN"), ("a", "1", "rolled back"),
    ("b", "1", "Čaj, ČAJ a 東京 x²"), ("b", "2", "..."), ("b", "3", ""), ("b", None, "deploy"), ("c", "1", "the deploy, été"),
]


@pytest.fixture(scope="module")
def texts(spark):
    return search.message_words(spark.createDataFrame(MESSAGES, "channel string, ts string, readable string"))


def brute_force():
    words = defaultdict(list)
    for channel, ts, text in set(MESSAGES):
        if ts is not None:
            kept = "".join(c if c.isalnum() or c == "́" else " " for c in text)
            words[channel, ts] += kept.lower().split()
    mean = sum(map(len, words.values())) / len(words)
    spread = Counter(w for found in words.values() for w in set(found))
    return {
        (w, *message): math.log(1 + (len(words) - spread[w] + 0.5) / (spread[w] + 0.5)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * len(found) / mean))
        for message, found in words.items() for w, f in Counter(found).items()
    }


def test_weights(texts):
    got = {tuple(r)[:3]: r["weight"] for r in search.word_weights(texts).collect()}
    assert got == pytest.approx(brute_force())


def test_search_reads_the_written_index(spark, texts, tmp_out):
    search.write_index(search.word_weights(texts), f"{tmp_out}/index")
    want = Counter()
    for (word, *message), weight in brute_force().items():
        if word in ("deploy", "failed"):
            want[tuple(message)] += weight
    got = search.search(spark.read.parquet(f"{tmp_out}/index"), "FAILED deploy, deploy?").collect()
    assert [(r["channel"], r["ts"]) for r in got] == [m for m, _ in want.most_common()]
    assert [r["score"] for r in got] == pytest.approx([n for _, n in want.most_common()])
    assert not search.search(spark.read.parquet(f"{tmp_out}/index"), "?!").collect()


def test_files_hold_separate_ranges_of_words(spark, tmp_out):
    weights = spark.range(20_000).select(
        F.format_string("w%05d", F.col("id") % 5000).alias("word"), F.lit("a").alias("channel"),
        F.col("id").cast("string").alias("ts"), F.lit(1.0).alias("weight"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        search.write_index(weights, f"{tmp_out}/index")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(f"{tmp_out}/index").groupBy(F.input_file_name()).agg(F.min("word"), F.max("word")).collect()
    ranges = sorted((r[1], r[2]) for r in files)
    assert len(ranges) > 1 and all(last <= first for (_, last), (first, _) in zip(ranges, ranges[1:]))


def test_nothing_to_index(texts):
    assert search.word_weights(texts.limit(0)).count() == 0


def test_a_message_is_brought_together_once(spark, capsys):
    search.message_words(spark.createDataFrame(MESSAGES, "channel string, ts string, readable string")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_odd_messages(spark):
    # Made-up rows: a repeated row, missing texts, channels and times, and messages without words.
    rows = [("a", "1", "b a B"), ("a", "1", "b a B"), ("a", "1", None), ("a", "2", None), ("a", "3", "?"), ("a", None, "x"), (None, "1", "c c")]
    counted = search.message_words(spark.createDataFrame(rows, "channel string, ts string, readable string")).collect()
    assert {(r["channel"], r["ts"]): (r["length"], {w["word"]: w["f"] for w in r["words"]}) for r in counted} == {
        ("a", "1"): (3, {"a": 1, "b": 2}), ("a", "2"): (0, {}), ("a", "3"): (0, {}), (None, "1"): (2, {"c": 2}),
    }


def test_words_are_counted_without_grouping_all_of_a_task(spark, capsys):
    search.message_words(spark.createDataFrame(MESSAGES, "channel string, ts string, readable string")).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and plan.count("Aggregate(keys=") == 2  # the two halves of bringing a message's texts together
