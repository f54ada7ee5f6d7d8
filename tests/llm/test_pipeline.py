"""The pipeline's stages run in order on a folder of tables, and each takes effect."""

from __future__ import annotations

import os

import pytest

from parley.llm.tables import documents


def test_stages_keep_the_columns_and_filter(spark, sf001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = documents(spark, sf001)
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert all(a > b for a, b in zip(counts, counts[1:])) and counts[-1] > 0.5 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
