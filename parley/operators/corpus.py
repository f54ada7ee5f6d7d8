"""Corpus statistics and the exploded features the classifier is built from.

The feature tables restate, one row per line and hash bucket, what the MLlib
stages of :mod:`parley.operators.classifier` compute inside vectors:
tokens (``Tokenizer``), bucket counts (``HashingTF``), inverse document
frequency (``IDF``) and the class log-likelihoods (``NaiveBayes``).  Bucket
counts come from ``HashingTF`` itself, unpacked from its sparse vectors on
the JVM; the rest are plain aggregations, so they scale with the corpus like
any other group-by.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.text import split_lines
from parley.sources.corpus import corpus_files_kept


NUM_FEATURES = 1 << 18  # HashingTF's default number of buckets


def vector_entries(vector: str) -> Column:
    """``struct<indices, values>`` of an MLlib vector column, read on the JVM.

    A dense vector (no indices) lists every position.
    """
    parsed = F.unwrap_udt(F.col(vector))
    indices = F.coalesce(parsed["indices"], F.sequence(F.lit(0), parsed["size"] - 1))
    return F.struct(indices.alias("indices"), parsed["values"].alias("values"))


def label_dictionary(lines: DataFrame) -> DataFrame:
    """Languages with at least one line, numbered densely from 0 in code-point order.

    The window runs over the distinct languages only (a handful of rows).
    """
    return (
        lines.select("language")
        .distinct()
        .withColumn("label", (F.row_number().over(Window.orderBy("language")) - 1).cast("int"))
    )


def with_labels(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the class label; the label table has one row per language, so it is broadcast."""
    return lines.join(F.broadcast(labels), "language", "inner")


def tokenize(df: DataFrame, input_col: str = "value", output_col: str = "words") -> DataFrame:
    """Lower-case and split at each ASCII whitespace character, as the model does."""
    return Tokenizer(inputCol=input_col, outputCol=output_col).transform(
        df.filter(F.col(input_col).isNotNull())
    )


def corpus_tokens(lines: DataFrame) -> DataFrame:
    return tokenize(lines).select("path", "line_no", "words")


def term_frequencies(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(path, line_no, bucket, tf)`` for every bucket a line's tokens fall into.

    Buckets and counts are ``HashingTF``'s own, taken per row from its sparse
    vectors (no shuffle); lines without tokens give no rows.
    """
    hashed = HashingTF(inputCol="words", outputCol="_tf", numFeatures=NUM_FEATURES).transform(tokenize(lines))
    entries = hashed.select(*keep, "path", "line_no", vector_entries("_tf").alias("e"))
    return entries.select(
        *keep, "path", "line_no", F.posexplode("e.indices").alias("_i", "bucket"), F.col("e.values").alias("_v")
    ).select(*keep, "path", "line_no", "bucket", F.element_at("_v", F.col("_i") + 1).alias("tf"))


def fit_idf(tf: DataFrame, n_lines: int) -> DataFrame:
    """``(bucket, doc_freq, idf)`` with ``idf = ln((N + 1) / (doc_freq + 1))``.

    Buckets absent from the table have ``idf = ln(N + 1)``.
    """
    return (
        tf.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
        .withColumn("idf", F.log((F.lit(n_lines) + 1) / (F.col("doc_freq") + 1)))
    )


def tfidf_features(tf: DataFrame, idf: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``weight = tf * idf`` per line and bucket, unnormalised.

    The IDF table has at most 2^18 rows (one per bucket), so broadcasting it
    is bounded whatever the corpus size.
    """
    return tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        *keep, "path", "line_no", "bucket", (F.col("tf") * F.col("idf")).alias("weight")
    )


def class_weights(weights: DataFrame) -> DataFrame:
    """``S(c, j)``: summed TF-IDF weight per class label and bucket."""
    return weights.groupBy("label", "bucket").agg(F.sum("weight").alias("weight"))


def fit_naive_bayes(weights: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``log_theta(c, j) = ln((S(c, j) + 1) / (sum_j S(c, j) + V))`` for buckets with S > 0."""
    s = class_weights(weights).filter(F.col("weight") > 0)
    totals = weights.groupBy("label").agg(F.sum("weight").alias("total"))
    return s.join(F.broadcast(totals), "label").select(
        "label",
        "bucket",
        F.log((F.col("weight") + 1) / (F.col("total") + num_features)).alias("log_theta"),
    )


def corpus_stats(corpus_files: DataFrame) -> DataFrame:
    """Files, lines and blank (empty or whitespace-only) lines per language."""
    files = corpus_files_kept(corpus_files).select(
        "language", "path", split_lines("content").alias("lines")
    )
    return (
        files.select(
            "language",
            F.size("lines").alias("n"),
            F.size(F.filter("lines", lambda x: x.rlike(r"^(?U)\s*\z"))).alias("blank"),
        )
        .groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("n").cast("bigint").alias("lines"),
            F.sum("blank").cast("bigint").alias("blank_lines"),
        )
    )
