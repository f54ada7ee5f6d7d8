"""Word frequencies over message text.

Words are the pieces between U+0020 spaces with empty pieces dropped; case,
punctuation, markup, tabs and newlines stay inside words.  All text counts
(any subtype, repeats included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.text import split_words
from parley.schema import require_columns


def words(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence in non-null text."""
    require_columns(events, "text", *keep)
    return events.filter(F.col("text").isNotNull()).select(
        *keep, F.explode(split_words("text")).alias("word")
    )


def word_counts(events: DataFrame) -> DataFrame:
    """Occurrences of every distinct word."""
    return words(events).groupBy("word").count()


def top_words_by_channel(events: DataFrame, k: int = 10) -> DataFrame:
    """Each channel's words ranked by count, ties kept: rank = 1 + words with more.

    The rank filter right after the window lets Spark cut each channel to its
    top ``k`` (plus ties) before the channel shuffle, so a busy channel never
    ships its whole vocabulary to one task.
    """
    ranked = (
        words(events, keep=("channel",))
        .groupBy("channel", "word")
        .count()
        .withColumn("rank", F.rank().over(Window.partitionBy("channel").orderBy(F.desc("count"))))
    )
    return ranked.filter(F.col("rank") <= k)


def approx_top_words(events: DataFrame, k: int = 20, max_items_tracked: int = 200_000) -> DataFrame:
    """Approximate ``k`` most frequent words in one pass of fixed-size sketches.

    Uses the frequent-items sketch behind ``approx_top_k``: each task keeps at
    most ``max_items_tracked`` words, and the sketches merge.  Counts are exact
    while the distinct words fit; beyond that a count is off by at most about
    ``3.5 / 2^ceil(log2(max_items_tracked / 0.75))`` of all words (about
    7e-6 of the total with the default), far below 1% of any word among the
    top twenty of natural text.
    """
    top = words(events).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return top.select(F.inline("top")).toDF("word", "count").select(
        "word", F.col("count").cast("double").alias("count")
    )


_WORDS = (
    "(SELECT channel, w AS word FROM (SELECT channel, unnest(string_split(text, ' ')) AS w "
    "FROM chat_events WHERE text IS NOT NULL) WHERE w <> '')"
)
WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM {_WORDS} GROUP BY word"
TOP_WORDS_BY_CHANNEL_SQL = (
    "SELECT channel, word, count, CAST(rank AS INTEGER) AS rank FROM (SELECT channel, word, count(*) AS count, "
    f"rank() OVER (PARTITION BY channel ORDER BY count(*) DESC) AS rank FROM {_WORDS} GROUP BY 1, 2) "
    "WHERE rank <= 10"
)
