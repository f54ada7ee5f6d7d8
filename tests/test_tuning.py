"""Cross-validated smoothing: against a model fitted for each fold and value, and by hand."""

from __future__ import annotations

import hashlib
import os

import pytest
from parley.plans import classifier


def fold(path: str) -> int:
    return int(hashlib.md5(path.encode()).hexdigest()[0], 16) % 4


def write_corpus(spark, root, files):
    rows = [(path, text) for path, text in files.items()]
    spark.createDataFrame(rows, "path string, content string").write.parquet(os.path.join(root, "corpus_files.parquet"))


def test_one_file_leaves_nothing_to_train_on(spark, tmp_out):
    write_corpus(spark, tmp_out, {"training_data/sql/a.sql": "select 1\nselect 2"})
    rows = classifier.tune_classifier(spark, tmp_out).collect()
    assert sorted((r["smoothing"], r["lines"], r["correct"], r["chosen"]) for r in rows) == [
        (0.01, 2, 0, True), (0.1, 2, 0, False), (1.0, 2, 0, False), (10.0, 2, 0, False),
    ]
