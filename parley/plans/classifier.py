"""Corpus, training and snippet-classification jobs over a workspace folder.

The training corpus is the ``corpus_files`` table; snippets come from the
``chat_events`` table.  Models and published predictions are written under
the session's shared checkpoint folder (a fresh path per run) unless a path
is given.  Run ``python -m parley.plans.classifier --help`` for the
command-line trainer.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.text import strip_snippet
from parley.operators import classifier as clf
from parley.operators import corpus as cp
from parley.operators import tuning
from parley.operators.snippets import code_snippets
from parley.session import build_session, scratch_path
from parley.sources.corpus import corpus_lines, read_corpus_dir
from parley.sources.predictions import read_predictions, write_predictions
from parley.sources.tables import read_events, read_table

TEXT_CLASS = "text"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return corpus_lines(read_table(spark, root, "corpus_files"))


def read_labeled_corpus(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root)


def label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return cp.label_dictionary(_lines(spark, root))


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    return cp.corpus_tokens(_lines(spark, root))


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return cp.term_frequencies(_lines(spark, root))


def fit_idf(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return cp.fit_idf(cp.term_frequencies(lines), lines.count())


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    tf = cp.term_frequencies(lines)
    return cp.tfidf_features(tf, cp.fit_idf(tf, lines.count()))


def _labelled_weights(lines: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    labelled = cp.with_labels(lines, labels)
    tf = cp.term_frequencies(labelled, keep=("label",))
    weights = cp.tfidf_features(tf, cp.fit_idf(tf, labelled.count()), keep=("label",))
    return labelled, weights


def fit_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    _, weights = _labelled_weights(lines, cp.label_dictionary(lines))
    return cp.fit_naive_bayes(weights)


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    return cp.corpus_stats(read_table(spark, root, "corpus_files"))


def train_and_save(lines: DataFrame, model_path: str, overwrite: bool = False) -> DataFrame:
    """Fit the classifier on ``lines``, save it, and return its per-class summary."""
    model = clf.train(lines)
    clf.save(model, model_path, overwrite=overwrite)
    return clf.fitted_summary(model, lines)


def train_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train on every corpus line, save under ``model_path`` and summarise the classes."""
    return train_and_save(_lines(spark, root), model_path or scratch_path(spark, "model"))


def model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Train, save, check that saving again is refused, load, and re-predict every line.

    Raises if any line's prediction changed across the save and load.
    """
    lines = _lines(spark, root)
    path = scratch_path(spark, "model")
    model = clf.train(lines)
    before = clf.predict(model, lines).select("path", "line_no", F.col("language").alias("before"))
    clf.save(model, path)
    try:
        clf.save(model, path)
    except FileExistsError:
        pass
    else:
        raise RuntimeError(f"saving over the model at {path} was not refused")
    loaded = clf.load(spark, path)
    out = scratch_path(spark, "round-trip")
    clf.predict(loaded, lines).select("path", "line_no", "language").write.parquet(out)
    after = spark.read.parquet(out)
    changed = (
        after.join(before, ["path", "line_no"], "full_outer")
        .filter(~F.col("language").eqNullSafe(F.col("before")))
        .limit(1)
        .count()
    )
    if changed:
        raise RuntimeError("predictions differ after saving and loading the model")
    return after


def tune_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Choose the smoothing by cross-validation over files, then train on every line and save that model.

    Returns the accuracy of each value tried.  A corpus without lines has no accuracy, and no model is saved.
    """
    corpus = _lines(spark, root)
    lines = corpus.withColumn("fold", tuning.fold_of(F.col("path")))
    # Read several times; written once, so that lines aren't hashed anew each time.
    counts = scratch_path(spark, "term-counts")
    cp.term_frequencies(lines, keep=("language", "fold")).write.parquet(counts)
    tried = tuning.cross_validate(lines.select("path", "line_no", "language", "fold"), spark.read.parquet(counts)).collect()
    best = next(r for r in tried if r["chosen"])
    if best["lines"]:
        clf.save(clf.train(corpus, smoothing=best["smoothing"]), model_path or scratch_path(spark, "model"))
    return spark.createDataFrame(tried, "smoothing double, lines long, correct long, accuracy double, chosen boolean")


def _is_held_out(path_col: str = "path") -> F.Column:
    return F.substring(F.md5(F.encode(F.col(path_col), "UTF-8")), 1, 1).isin("0", "1")


def classifier_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per-language accuracy on lines of files held out by an MD5 rule on the path."""
    lines = _lines(spark, root)
    model = clf.train(lines.filter(~_is_held_out()))
    held = lines.filter(_is_held_out()).join(
        F.broadcast(model.labels.select(F.col("language").alias("truth"))),
        F.col("language") == F.col("truth"),
    )
    scored = clf.predict(model, held.drop("language"))
    return (
        scored.groupBy(F.col("truth").alias("language"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("language") == F.col("truth")).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("lines"))
    )


def _model(spark: SparkSession, root: str) -> clf.LanguageModel:
    """Train on the workspace corpus, save, and load the saved copy for scoring."""
    path = scratch_path(spark, "model")
    clf.save(clf.train(_lines(spark, root)), path)
    return clf.load(spark, path)


def _snippets(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return code_snippets(read_events(spark, root), keep=keep).select(*keep, F.col("code").alias("value"))


def classify_snippets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label every snippet, publish ``(language, value)`` JSON and read it back.

    Scoring runs once, into the published files; the snippet counts per
    language are written next to them (``<out>_counts``), and the returned
    DataFrame reads the files instead of re-scoring.
    """
    model = _model(spark, root)
    out = out or scratch_path(spark, "predictions")
    write_predictions(clf.predict(model, _snippets(spark, root)), out)
    published = read_predictions(spark, out)
    language_counts_of(published).coalesce(1).write.mode("overwrite").parquet(out.rstrip("/") + "_counts")
    return published


def language_counts_of(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("language").count().orderBy(F.desc("count"), "language")


def language_counts(spark: SparkSession, root: str) -> DataFrame:
    return language_counts_of(classify_snippets(spark, root))


def rank_languages_of(counts: DataFrame, last: str = TEXT_CLASS) -> DataFrame:
    """Largest group first, ties by name, with the ``last`` class always at the end.

    The window runs over one row per language.
    """
    order = Window.orderBy((F.col("language") == last).asc(), F.desc("count"), "language")
    return counts.select(F.row_number().over(order).alias("position"), "language", "count")


def rank_languages(spark: SparkSession, root: str) -> DataFrame:
    return rank_languages_of(language_counts_of(classify_snippets(spark, root)))


def snippets_by_language_of(predictions: DataFrame, limit: int = 100) -> DataFrame:
    """Per language: the full count and the ``limit`` smallest stripped snippets, sorted.

    The row-number filter lets Spark keep only ``limit`` rows per language
    before the final shuffle, so no language's snippets are gathered whole.
    """
    stripped = predictions.select("language", strip_snippet("value").alias("value"))
    smallest = (
        stripped.withColumn("_n", F.row_number().over(Window.partitionBy("language").orderBy("value")))
        .filter(F.col("_n") <= limit)
        .groupBy("language")
        .agg(F.sort_array(F.collect_list("value")).alias("snippets"))
    )
    counts = predictions.groupBy("language").count()
    return counts.join(smallest, "language").select("language", "count", "snippets")


def snippets_by_language(spark: SparkSession, root: str) -> DataFrame:
    return snippets_by_language_of(classify_snippets(spark, root))


def export_predictions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish predictions as JSON Lines and return the rows read back from the files."""
    return classify_snippets(spark, root, out)


def languages_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Snippets per channel and predicted language."""
    scored = clf.predict(_model(spark, root), _snippets(spark, root, keep=("channel",)))
    return scored.groupBy("channel", "language").agg(F.count(F.lit(1)).alias("snippets"))


def snippet_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Raw per-class scores of each distinct snippet value."""
    values = _snippets(spark, root).distinct()
    return clf.language_scores(_model(spark, root), values)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Train the snippet language classifier.")
    parser.add_argument("corpus", help="folder holding training_data/<language>/ files")
    parser.add_argument("model", help="where to save the model")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing model")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("parley-train", args.master)
    lines = corpus_lines(read_corpus_dir(spark, args.corpus))
    train_and_save(lines, args.model, overwrite=args.overwrite).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
