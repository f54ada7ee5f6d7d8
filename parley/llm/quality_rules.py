"""Weak supervision of document quality from rules that vote or abstain.

Each rule votes 1 (good), -1 (bad) or 0 (abstains) on a text's counts.  No
rule decides alone: expectation-maximisation over all documents estimates how
each rule votes on good and on bad texts, and a document is kept when the
posterior probability that it is good is one half or more.

Documents with equal votes are alike to the model, so it is fitted on the
counts of the vote patterns, of which there are at most ``3 ** len(RULES)``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.tables import documents, staged
from parley.llm.textstats import text_counts

#: For each rule, when it votes bad and, if it doesn't, when it votes good.
RULES = {
    "symbols": ("n_symbols * 10 > n_words", "n_symbols * 50 <= n_words"),
    "plain_words": ("n_plain_words * 10 < n_words * 7", "n_plain_words * 10 >= n_words * 9"),
    "short_words": ("n_words >= 50 and n_short_words * 10 < n_words", "n_short_words * 6 >= n_words"),
    "repeated_passages": ("n_repeat_words * 4 > n_words", "n_repeat_words * 50 <= n_words"),
    "repeated_lines": ("n_dup_lines * 10 > n_lines * 3", "n_lines >= 4 and n_dup_lines * 20 <= n_lines"),
    "word_length": ("word_chars < n_words * 3 or word_chars > n_words * 12", "word_chars between n_words * 4 and n_words * 9"),
    "capitals": ("n_capitals * 10 > n_letters * 3", "n_capitals * 10 <= n_letters"),
    "variety": ("n_words >= 50 and n_distinct_words * 5 < n_words", "n_words >= 50 and n_distinct_words * 4 > n_words"),
    "exclamations": ("n_exclamations * 5 > n_words", "n_exclamations * 50 <= n_words"),
}


def votes() -> dict[str, Column]:
    """A vote column for each rule over the counts of a text; a text without words gets none."""
    return {
        f"vote_{name}": F.when(F.col("n_words") == 0, 0).when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0)
        for name, (bad, good) in RULES.items()
    }


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Log odds that a text is good: the prior's, and for each rule those of its votes -1, 0 and 1.

    Two classes, rules independent within a class.  The estimate starts from
    texts without a bad vote as the good class, because bad texts come in kinds
    that few rules see each.  Each rule's vote frequencies are smoothed by one
    text of either class.
    """
    shown = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.95)
    prior, weights = 0.0, np.zeros((patterns.shape[1], 3))
    for _ in range(rounds if len(counts) else 0):
        sides = []
        for belief in (good, 1 - good):
            mass = counts * belief
            sides.append((mass.sum() + 1, (np.einsum("p,prv->rv", mass, shown) + 1) / (mass.sum() + 3)))
        (n_good, p_good), (n_bad, p_bad) = sides
        prior, weights = float(np.log(n_good / n_bad)), np.log(p_good / p_bad)
        odds = prior + np.einsum("prv,rv->p", shown, weights)
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return prior, weights


def quality_posterior(counts: DataFrame) -> DataFrame:
    """``counts`` with the rules' votes and ``p_good``, the posterior probability that a text is good."""
    voted = counts.withColumns(votes())
    names = [f"vote_{r}" for r in RULES]
    seen = voted.filter("n_words > 0").groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    patterns = np.array([[r[c] for c in names] for r in seen], dtype=int).reshape(len(seen), len(names))
    prior, weights = fit_votes(patterns, np.array([r["n"] for r in seen], dtype=float))
    odds = F.lit(prior)
    for name, (bad, none, good) in zip(names, weights.tolist()):
        odds = odds + F.when(F.col(name) < 0, bad).when(F.col(name) > 0, good).otherwise(none)
    return voted.withColumn("p_good", 1 / (1 + F.exp(-odds)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, its counts, ``base_failed``, ``kept``, ``p_good`` and each rule's vote.

    ``base_failed`` marks texts too short (under 20 words) or too repetitive
    (over 30 % of words in repeated passages) to be judged; these are never
    kept.  So a null or empty text fails.
    """
    judged = quality_posterior(staged(text_counts(docs), "text-counts"))
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("p_good") >= 0.5))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the weighted rules on every document."""
    return judge_quality(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good", *(f"vote_{r}" for r in RULES),
    )
