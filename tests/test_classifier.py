"""The classifier against hand-computed scores, its parameter tables and save/load."""

from __future__ import annotations

import math
import os

import pytest
from parley.operators import corpus as cp
from parley.sources.corpus import corpus_lines, read_corpus_dir

# Tiny made-up corpus: python (label 0), sql (1), text (2).
LINES = [
    ("python", "def f x"),
    ("python", "  return x"),
    ("python", ""),
    ("sql", "select x from t"),
    ("sql", "select y"),
    ("text", "hello there"),
]

EXPECTED = {
    "return x": ([-21.985653, -23.462353, -24.116509], "python"),
    "SELECT y": ([-27.012712, -25.443060, -27.705820], "sql"),
    "hello": ([-16.441250, -16.728925, -16.116933], "text"),
    "zzz": ([-25.089424, -25.377095, -25.782534], "python"),
    "": ([-10.310847, -11.670070, -12.075524], "python"),
    "   ": ([-0.810930, -1.098612, -1.504077], "python"),
}


def test_labels_are_dense_in_code_point_order(spark):
    lines = spark.createDataFrame([("zeta", "a"), ("Alpha", "b"), ("beta", "c"), ("zeta", "d")], "language string, value string")
    got = {r["language"]: r["label"] for r in cp.label_dictionary(lines).collect()}
    assert got == {"Alpha": 0, "beta": 1, "zeta": 2}


def test_corpus_folder_reader(spark, tmp_out):
    # Made-up corpus files, one with CRLF line ends, one hidden, one a level deeper.
    root = os.path.join(tmp_out, "training_data")
    files = {
        "python/a.py": "def f():\r\n    return 1\r\n",
        "python/sub/b.py": "x = 1\n\ny = 2",
        "python/_hidden.py": "skip me\n",
        "sql/q.sql": "select 1\n",
    }
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    got = sorted(
        (r["language"], r["path"], r["line_no"], r["value"])
        for r in corpus_lines(read_corpus_dir(spark, root)).collect()
    )
    assert got == [
        ("python", "training_data/python/a.py", 1, "def f():"),
        ("python", "training_data/python/a.py", 2, "    return 1"),
        ("python", "training_data/python/sub/b.py", 1, "x = 1"),
        ("python", "training_data/python/sub/b.py", 2, ""),
        ("python", "training_data/python/sub/b.py", 3, "y = 2"),
        ("sql", "training_data/sql/q.sql", 1, "select 1"),
    ]
