"""A quality classifier learned from trusted positives and unlabelled text.

Labels of bad text are scarce and soon out of date, so the classifier uses
none: it learns from documents known to be good and from a sample of the whole
corpus, which mixes good and bad.  The share of good text in the corpus (the
class prior) is estimated first; then a linear model minimises the
non-negative unbiased risk of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (NeurIPS 2017).

The model sees form, not vocabulary: how often a kind of character (lower
case, capital, digit, symbol, ...) follows another, and how repetitive the
text is.  It reads whole texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.llm.tables import documents, id_and_text, likely_sampled
from parley.llm.textstats import count_texts

_KINDS = (b" \t\r\x0b\x0c", b"\n", b".,;:", b"!?", b"#*$%&|<>", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)))
#: The kind of each byte: its place in ``_KINDS``, or one of two further kinds for other ASCII and for the rest.
_KIND_OF = np.full(256, len(_KINDS), dtype=np.int16)
_KIND_OF[128:] = len(_KINDS) + 1
for _i, _chars in enumerate(_KINDS):
    _KIND_OF[list(_chars)] = _i
_N = len(_KINDS) + 2


def form_features(batch: W.Texts) -> np.ndarray:
    """One row of features for each text; an empty text has zeros."""
    counts = count_texts(batch)
    n_words = np.maximum(counts["n_words"], 1)
    kinds = _KIND_OF[batch.data]
    pairs = np.zeros((batch.rows, _N * _N))
    for i in range(batch.rows):
        own = kinds[batch.offsets[i] : batch.offsets[i + 1]]
        if len(own) > 1:
            pairs[i] = np.bincount(own[:-1] * _N + own[1:], minlength=_N * _N) / (len(own) - 1)
    shares = [
        counts["n_repeat_words"] / n_words,
        counts["n_distinct_words"] / n_words,
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["word_chars"] / n_words / 10,
    ]
    return np.column_stack([np.sqrt(pairs), *shares])


class QualityModel(NamedTuple):
    """Weights over standardised features; ``prior`` is the estimated share of good text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def margin(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights + self.bias

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features), -500, 500)))


def _descend(gradient, size: int, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam from zero over the whole sample at each step."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled, from scores that tell the two samples apart.

    Among the unlabelled of the highest scores nearly all are positives, so the
    least ratio of the samples' shares above a threshold bounds the prior.  A
    term for sampling error keeps small tails from deciding.
    """
    cuts = np.unique(np.quantile(positive, np.linspace(0, 0.95, 96)))
    p = (positive[None, :] >= cuts[:, None]).mean(axis=1)
    u = (unlabelled[None, :] >= cuts[:, None]).mean(axis=1)
    error = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(unlabelled)))
    best = np.argmin((u + error) / p)
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, steps: int = 400) -> QualityModel:
    """The model of least non-negative risk; ``prior`` is estimated unless it is known.

    Without positives or unlabelled texts nothing can be learned, and every text scores the prior or one half.
    """
    size = positive.shape[1]
    if not len(positive) or not len(unlabelled):
        p = prior or 0.5
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), float(np.log(p / (1 - p))), p)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    ready = lambda x: np.column_stack([np.clip((x - mean) / scale, -8, 8), np.ones(len(x))])
    xp, xu = ready(positive), ready(unlabelled)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    decay = np.append(np.full(size, 1e-3), 0.0)
    if prior is None:
        apart = _descend(
            lambda w: xp.T @ (sigmoid(xp @ w) - 1) / len(xp) + xu.T @ sigmoid(xu @ w) / len(xu) + decay * w, size + 1, steps // 2
        )
        prior = estimate_prior(xp @ apart, xu @ apart)

    def gradient(w: np.ndarray) -> np.ndarray:
        # Logistic loss: its slope is sigmoid - 1 for a text taken as good, sigmoid for one taken as bad.
        zp, zu = xp @ w, xu @ w
        as_bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        slope = xu.T @ sigmoid(zu) / len(xu) - prior * (xp.T @ sigmoid(zp)) / len(xp)
        if as_bad < 0:
            return -slope  # the bad part of the risk can't be negative: step back from the overfit
        return prior * (xp.T @ (sigmoid(zp) - 1)) / len(xp) + slope + decay * w

    w = _descend(gradient, size + 1, steps)
    return QualityModel(mean, scale, w[:-1], float(w[-1]), prior)


def sample_features(docs: DataFrame, rows: int, seed: int) -> np.ndarray:
    """Features of ``rows`` documents, or of all if there are fewer: those whose ids have the smallest hashes (null ids are left out)."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.portions(batches):
            found = form_features(W.texts(batch["text"])).astype("<f4")
            yield pa.RecordBatch.from_arrays([batch["order"], pa.array([x.tobytes() for x in found], type=pa.binary())], names=["order", "features"])

    picked = likely_sampled(docs, rows, seed).select("order", F.col("text").cast("binary").alias("text"))
    got = picked.mapInArrow(features, "order long, features binary").orderBy("order", "features").limit(rows).collect()
    width = _N * _N + 4
    return np.frombuffer(b"".join(r["features"] for r in got), dtype="<f4").reshape(-1, width).astype(float)


def train(docs: DataFrame, positives: DataFrame, sample_rows: int = 10_000) -> QualityModel:
    """A model from the documents whose ids ``positives`` lists and from the whole of ``docs``.

    At most ``sample_rows`` documents of either kind are used, which bounds the driver's memory.
    """
    ids = positives.select("doc_id").filter("doc_id is not null").distinct()
    own = docs.select("doc_id", "text")
    total = ids.count()
    share = min(1.0, 1.2 * sample_rows / max(total, 1))
    few = ids.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_003)) < share * 1_000_003)
    # The ids number at most 1.2 times the sample, give or take chance, so they can be broadcast.
    good = sample_features(own.join(F.broadcast(few), "doc_id", "left_semi"), sample_rows, 2)
    return fit(good, sample_features(own, sample_rows, 3))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, null and empty texts too."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.portions(batches):
            scores = model.score(form_features(W.texts(batch["text"])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for evaluation: a third, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def trusted_positives(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good, without those kept for evaluation."""
    return labels.filter(~held_out() & (F.col("quality") == 1)).select("doc_id")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores one half or more."""
    model = train(docs, trusted_positives(labels))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.portions(batches):
            keep = model.score(form_features(W.texts(batch["text"]))) >= 0.5
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(good, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score: doc_id, held_out, score, predicted (1 from a score of one half)."""
    docs = documents(spark, root)
    model = train(docs, trusted_positives(spark.read.parquet(f"{root}/labels.parquet")))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
