"""License finds: phrases against plain Python, rules on sample texts, suppression."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parley.llm import licenses
from parley.llm import words as W
from tests.llm.conftest import ODD_ROWS


def brute_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        own = phrase.split()
        for i in range(len(words)):
            if words[i : i + len(own)] == own:
                places.append(i)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_match_plain_python(spark, tmp_path, odd_docs):
    rng = random.Random(4)
    parts = "gnu general public license apache License, MIT CC-BY cc by_4.0 İ é世 x\x00y\x7f ... gpl General\nPublic".split(" ")
    rows = [(100 + i, "".join(rng.choice(parts) + rng.choice([" ", " ", "-", "\n// ", "x"]) for _ in range(rng.randrange(60)))) for i in range(300)]
    rows.append((99, "CC BY " * 5000))
    rows += [x[:2] for x in ODD_ROWS]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = licenses.document_licenses(spark, str(tmp_path)).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    found = [tuple(r[c] for c in ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")) for r in got]
    assert sorted(found, key=key) == sorted(((i, *brute_phrases(x)) for i, x in rows), key=key)
    for r in got:
        labels = r["labels"].split(",")
        assert labels == sorted(set(labels)) and set(filter(None, r["base_labels"].split(","))) <= set(labels)
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])


SAMPLES = {
    "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.": {"apache", "apache-2.0"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
    "the GNU Lesser General Public License v2.1": {"lgpl-2.1"},
    "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc-4.0"},
    "Released under the MIT License.": {"mit"},
    "Text is here under CC-BY-SA 3.0 and code under GPLv2": {"cc-by", "cc-by-sa-3.0", "gpl-2.0"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software": {"mit"},
    "He has no license to drive, by the way, and the general public knows.": set(),
    "permit apache helicopters; summit license": set(),
}


@pytest.mark.parametrize("text", SAMPLES)
def test_labels_of_samples(text):
    _, found = licenses.scanner()(W.texts(pa.array([text])))
    assert {x.label for x in found.get(0, ()) if x.kept} == SAMPLES[text]


@settings(max_examples=3000, deadline=None)
@given(st.data())
def test_every_match_holds_its_rules_word(data):
    """Else a rule could be skipped where it applies."""
    rule = data.draw(st.sampled_from(licenses.rules()))
    match = data.draw(st.from_regex(re.compile(rule.pattern.pattern.decode().removesuffix("(?= )")), fullmatch=True))
    assert rule.word in match.split(" ")


def test_resolution_keeps_the_outermost():
    rng = random.Random(1)
    all_rules = licenses.rules()
    strength = list(licenses.KINDS)
    for _ in range(300):
        found = []
        for _ in range(rng.randrange(12)):
            a = rng.randrange(30)
            found.append((rng.choice(all_rules), a, a + rng.randrange(1, 12)))
        kept = []
        for rule, a, b in sorted((x for x in found if not x[0].phrase), key=lambda x: (strength.index(x[0].kind), x[1] - x[2])):
            if not any(c <= a and b <= d for _, c, d in kept):
                kept.append((rule, a, b))
        got = [x[:3] for x in licenses.resolve(found) if x[3] and not x[0].phrase]
        assert got == kept


def test_empty_table(no_docs):
    assert licenses.find_licenses(no_docs).count() == 0
