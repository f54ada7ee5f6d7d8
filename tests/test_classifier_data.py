"""Classifier jobs over the test tables against a NumPy restatement of the model's formulas."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from murmur import bucket_of
from parley.plans import classifier as jobs
from parley.sources.tables import read_table

V = 1 << 18
SPLIT = re.compile(r"[ \t\n\x0b\f\r]")


def tokens(text):
    words = SPLIT.split(text.lower())
    while words and words[-1] == "" and len(words) > 1:
        words.pop()
    if words == [""] and text != "":
        return []
    return words


def corpus(spark, root):
    lines = []
    for r in read_table(spark, root, "corpus_files").collect():
        path, content = r["path"], r["content"]
        parts = path.split("/")
        if not path.startswith("training_data/") or len(parts) < 3 or parts[-1][:1] in ("_", "."):
            continue
        body = re.sub(r"(\r\n|\r|\n)\Z", "", content)
        for i, line in enumerate([] if content == "" else re.split(r"\r\n|\r|\n", body)):
            lines.append((parts[1], path, i + 1, line))
    return lines


class NumpyBayes:
    def __init__(self, lines):
        self.languages = sorted({lang for lang, *_ in lines})
        k = len(self.languages)
        label = {lang: i for i, lang in enumerate(self.languages)}
        n = len(lines)
        tfs = [Counter(bucket_of(t) for t in tokens(v)) for *_, v in lines]
        df = Counter(b for tf in tfs for b in tf)
        self.idf = np.full(V, math.log(n + 1))
        for b, d in df.items():
            self.idf[b] = math.log((n + 1) / (d + 1))
        s = np.zeros((k, V))
        counts = Counter(label[lang] for lang, *_ in lines)
        for (lang, *_), tf in zip(lines, tfs):
            for b, c in tf.items():
                s[label[lang], b] += c * self.idf[b]
        self.theta = np.log((s + 1) / (s.sum(axis=1, keepdims=True) + V))
        self.prior = np.array([math.log((counts[c] + 1) / (n + k)) for c in range(k)])

    def scores(self, value):
        x = np.zeros(V)
        for b, c in Counter(bucket_of(t) for t in tokens(value)).items():
            x[b] = c * self.idf[b]
        return self.prior + self.theta @ x

    def predict(self, value):
        return self.languages[int(np.argmax(self.scores(value)))]


@pytest.fixture(scope="module")
def model_and_root(spark, sf001):
    return NumpyBayes(corpus(spark, sf001)), sf001


def test_tokens_helper():
    assert tokens("  If  X\ty \n") == ["", "", "if", "", "x", "y"]
    assert tokens("") == [""] and tokens("   ") == []


def test_scores_and_holdout(spark, model_and_root):
    model, root = model_and_root
    scores = jobs.snippet_language_scores(spark, root).collect()
    for r in scores[:300]:
        s = model.scores(r["value"])[model.languages.index(r["language"])]
        assert r["score"] == pytest.approx(s, rel=1e-9, abs=1e-9)
    lines = corpus(spark, root)

    def held(p):
        return hashlib.md5(p.encode()).hexdigest()[0] in "01"

    train = NumpyBayes([x for x in lines if not held(x[1])])
    want = defaultdict(lambda: [0, 0])
    for lang, path, _, value in lines:
        if held(path) and lang in train.languages:
            want[lang][0] += 1
            want[lang][1] += train.predict(value) == lang
    got = {r["language"]: (r["lines"], r["correct"], r["accuracy"]) for r in jobs.classifier_holdout_accuracy(spark, root).collect()}
    assert got == {k: (n, c, c / n) for k, (n, c) in want.items()}


def test_report_views(spark, model_and_root):
    _, root = model_and_root
    predictions = jobs.classify_snippets(spark, root)
    counts = Counter(r["language"] for r in predictions.collect())
    ranked = [(r["position"], r["language"], r["count"]) for r in jobs.rank_languages_of(jobs.language_counts_of(predictions)).collect()]
    order = sorted(counts.items(), key=lambda kv: (kv[0] == "text", -kv[1], kv[0]))
    assert ranked == [(i + 1, lang, n) for i, (lang, n) in enumerate(order)]
    groups = defaultdict(list)
    for r in predictions.collect():
        groups[r["language"]].append(r["value"].strip())
    got = {r["language"]: (r["count"], r["snippets"]) for r in jobs.snippets_by_language_of(predictions).collect()}
    assert got == {k: (len(v), sorted(v)[:100]) for k, v in groups.items()}
