"""Word splitting and window hashes against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from parley.llm import words as W

TEXT = st.lists(st.one_of(st.none(), st.text(alphabet="ab A\n\t\x0b\x1f é世", max_size=30)), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXT)
def test_words_match_the_pattern(rows):
    batch = W.texts(pa.array(rows, type=pa.string()))
    got = W.words(batch)
    want = [re.findall(r"[^\x20\x09-\x0D]+", x or "") for x in rows]
    seen = [bytes(batch.data[s:e]).decode() for s, e in zip(got.start, got.end)]
    assert seen == [w for x in want for w in x]
    assert np.diff(got.first).tolist() == [len(x) for x in want]
    assert len(set(got.hash.tolist())) == len(set(seen))


@settings(max_examples=100, deadline=None)
@given(TEXT, st.integers(1, 5))
def test_windows_are_equal_for_equal_words_only(rows, n):
    got = W.words(W.texts(pa.array(rows, type=pa.string())), fold_case=True)
    w = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("A", "a", x or "")) for x in rows]
    flat = [y for x in w for y in x]
    runs = [tuple(flat[i : i + n]) for i in range(len(flat) - n + 1)]
    hashes = W.windows(got.hash, n)
    assert len(hashes) == len(runs)
    assert len(set(zip(runs, hashes.tolist()))) == len(set(runs)) == len(set(hashes.tolist()))
    rows_of = [i for i, x in enumerate(w) for _ in x]
    assert W.inside(got.first, n, len(runs)).tolist() == [rows_of[i] == rows_of[i + n - 1] for i in range(len(runs))]


def test_a_word_longer_than_a_block(monkeypatch):
    long = "x" * 3_000_000
    got = W.words(W.texts(pa.array([f"a {long} b {long}", "a"])))
    assert len(got.hash) == 5
    assert got.hash[1] == got.hash[3] and got.hash[0] == got.hash[4] != got.hash[2]
