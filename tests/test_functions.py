"""Column functions on hand-picked values, odd ones included."""

from __future__ import annotations

import pytest

from parley.functions import (
    epoch_micros,
    first_fenced_block,
    has_link,
    hour_of_day,
    month_start,
    split_lines,
    split_words,
    strip_snippet,
    unescape_angles,
)
from murmur import bucket_of, murmur3_32
from parley.operators.corpus import tokenize


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("r")).first()["r"]


@pytest.mark.parametrize(
    "ts,hour,micros",
    [
        ("1546300799.999900", 23, 1546300799999900),
        ("1546336800", 10, 1546336800000000),
        ("1546336800.5", 10, 1546336800500000),
        ("", None, None),
        ("not-a-ts", None, None),
        ("1546336800.1234567", None, None),
        ("-5", None, None),
        ("1546336800\n", None, None),
        (" 1546336800", None, None),
        (None, None, None),
    ],
)
def test_epoch_parsing(spark, ts, hour, micros):
    assert one(spark, hour_of_day, ts) == hour
    assert one(spark, epoch_micros, ts) == micros


def test_month_is_utc_whatever_the_session_zone(spark):
    # 2018-12-31 23:59:59.9999 UTC is still December, even in a UTC+14 session.
    assert str(one(spark, month_start, "1546300799.999900")) == "2018-12-01"


@pytest.mark.parametrize(
    "content,lines",
    [
        ("a\n\nb\n", ["a", "", "b"]),
        ("a\r\nb\rc", ["a", "b", "c"]),
        ("", []),
        ("\n", [""]),
        ("x\n\n", ["x", ""]),
        ("  \t\r\n", ["  \t"]),
    ],
)
def test_split_lines(spark, content, lines):
    assert one(spark, split_lines, content) == lines


def test_split_words_only_at_spaces(spark):
    assert one(spark, split_words, "hi  hi\nthere Hi ") == ["hi", "hi\nthere", "Hi"]


@pytest.mark.parametrize(
    "text,code",
    [
        ("```\nx &lt; y &amp; z\n``` ```second```", "\nx < y &amp; z\n"),
        ("```open", ""),
        ("``````", ""),
        ("````x```", "`x"),
        ("a ```b\nc``` d", "b\nc"),
    ],
)
def test_first_fenced_block(spark, text, code):
    assert one(spark, lambda c: unescape_angles(first_fenced_block(c)), text) == code


@pytest.mark.parametrize(
    "text,linked",
    [("see <http://x.y>", True), ("<http://x\n>", False), ("<https://a|b> ok", True), ("http>", False)],
)
def test_has_link(spark, text, linked):
    assert one(spark, has_link, text) is linked


def test_strip_snippet_matches_python_strip(spark):
    # Made-up values covering Unicode spaces and the U+001C..U+001F separators.
    values = ["  a b \n", " x ", "\x1c\x1fy\x1e", "\t", "", "z"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_snippet("v")).collect()]
    assert got == [v.strip() for v in values]


def test_buckets_match_hashing_tf(spark):
    from pyspark.ml.feature import HashingTF

    tokens = ["", "a", "abcd", "return", "é", "ab", "abc", "abcde", "日本語", "x" * 37]
    assert [bucket_of(t) for t in ["", "a", "abcd", "return", "é"]] == [249180, 107107, 58828, 261675, 33439]
    df = spark.createDataFrame([([t],) for t in tokens], "w array<string>")
    vecs = HashingTF(inputCol="w", outputCol="v").transform(df).collect()
    assert [int(r["v"].indices[0]) for r in vecs] == [bucket_of(t) for t in tokens]
    assert murmur3_32(b"") == 142593372


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([("  If  X\ty \n",), ("",), ("   ",)], "value string")
    assert [r["words"] for r in tokenize(df).collect()] == [["", "", "if", "", "x", "y"], [""], []]


def test_small_helpers(spark):
    from parley.operators.activity import chronological, top_k
    from parley.sources.corpus import union_corpora
    from parley.sources.predictions import row_json

    df = spark.createDataFrame([("a", 2), ("b", 3), ("c", 3), ("d", 1)], "k string, count long")
    assert [r["k"] for r in top_k(df, ["k"], 2).collect()] == ["b", "c"]
    hours = spark.createDataFrame([(3,), (None,), (1,)], "hour int")
    assert [r["hour"] for r in chronological(hours, "hour").collect()] == [None, 1, 3]
    py = spark.createDataFrame([("x",), ("x",)], "value string")
    sql = spark.createDataFrame([("y",)], "value string")
    assert sorted(map(tuple, union_corpora({"python": py, "sql": sql}).collect())) == [("python", "x"), ("python", "x"), ("sql", "y")]
    row = spark.createDataFrame([("sql", 'a "q" é\n<')], "language string, value string").select(row_json("language", "value")).first()[0]
    import json

    assert json.loads(row) == {"language": "sql", "value": 'a "q" é\n<'}


def test_term_frequencies_equal_the_hash_restatement(spark):
    from collections import Counter

    from parley.operators.corpus import term_frequencies, tokenize

    # Made-up lines with repeated, empty, accented and long tokens.
    values = ["a a  return", "", "   ", "é日本 x" * 3, "UPPER lower Upper", "x" * 50]
    lines = spark.createDataFrame([("p", i + 1, v) for i, v in enumerate(values)], "path string, line_no int, value string")
    got = Counter()
    for r in term_frequencies(lines).collect():
        got[(r["line_no"], r["bucket"])] += r["tf"]
    want = Counter()
    for r in tokenize(lines).collect():
        for t in r["words"]:
            want[(r["line_no"], bucket_of(t))] += 1.0
    assert got == want
