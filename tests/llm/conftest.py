"""A small table of documents with odd rows, for the corpus operators."""

from __future__ import annotations

import pytest

# Made-up texts: repeated rows and ids, nulls, white space only, one very long text.
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog by the old stone bridge near town.", "en", "a", 78),
    (1, "The quick brown fox jumps over the lazy dog by the old stone bridge near town.", "en", "a", 78),
    (2, None, None, None, None),
    (3, "", "en", "b", 0),
    (4, " \t\n\x0b ", "en", "b", 5),
    (None, "a text without an id", "en", "b", 20),
    (5, "one", "en", "c", 3),
    (6, "naïve café 世界\x1f\x85 end", "fr", "c", 20),
    (7, " ".join(f"w{i % 5000}" for i in range(60_000)), "en", "d", None),
    (7, "same id, another text", "en", "d", 21),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
