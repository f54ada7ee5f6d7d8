"""A word index over messages, ranked by how telling each word is (BM25)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How soon repeats of a word stop counting, and how much long messages are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The runs of letters, marks and numbers of any script, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), F.lower)


def message_words(messages: DataFrame) -> DataFrame:
    """``(channel, ts, length, words)``: each message's number of words, and how often (``f``) it has each ``word``.

    All different readable texts of a message count; rows without a time are left out.
    Words are counted within their message, so a task holds one message's words at a time.
    """
    message = ["channel", "ts"]
    texts = messages.filter("ts is not null").groupBy(*message).agg(F.collect_set("readable").alias("texts"))
    found = texts.select(*message, F.sort_array(words_of(F.array_join("texts", "\n"))).alias("sorted"))
    # In sorted words, a word's repeats reach from its first place to the next word's first place.
    is_first = lambda word, i: ~word.eqNullSafe(F.get("sorted", i - 1))
    firsts = found.withColumn("firsts", F.array_compact(F.transform("sorted", lambda word, i: F.when(is_first(word, i), i))))
    length = F.size("sorted").cast("bigint")
    repeats = lambda first, i: F.coalesce(F.get("firsts", i + 1), length) - first
    counts = F.transform("firsts", lambda first, i: F.struct(F.get("sorted", first).alias("word"), repeats(first, i).alias("f")))
    return firsts.select(*message, length.alias("length"), counts.alias("words"))


def repeated_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: in how many messages each word occurs, of the words that occur in several."""
    words = texts.select(F.explode("words.word").alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def word_weights(texts: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """``(word, channel, ts, weight)`` from :func:`message_words`, which is read several times.

    ``repeated`` is the stored result of :func:`repeated_words`: Spark knows its size then, and
    need not shuffle every word of every message to look up a short list.  Two numbers, how many
    messages there are and their mean length, pass through the driver.
    """
    total = texts.agg(F.count(F.lit(1)).alias("messages"), F.avg("length").alias("mean")).first()
    repeated = repeated_words(texts) if repeated is None else repeated
    n = F.coalesce("n", F.lit(1))
    rarity = F.log(1 + (total["messages"] - n + 0.5) / (n + 0.5))
    # Without any word there is no row, and the mean isn't used.
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(total["mean"] or 1.0)
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * length)
    found = texts.select("channel", "ts", "length", F.inline("words"))
    return found.join(repeated, "word", "left").select("word", "channel", "ts", weight.alias("weight"))


def write_index(weights: DataFrame, path: str) -> None:
    """Store the index in the order of its words, so that looking one up reads only the blocks that hold it.

    A frequent word's messages are spread over as many files as they need.
    """
    order = ["word", "channel", "ts"]
    weights.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def search(index: DataFrame, query: str, k: int = 10) -> DataFrame:
    """``(channel, ts, score)`` of the ``k`` messages that match the query's words best."""
    words = index.sparkSession.range(1).select(F.array_distinct(words_of(F.lit(query)))).first()[0]
    return (
        index.filter(F.col("word").isin(words)).groupBy("channel", "ts").agg(F.sum("weight").alias("score"))
        .orderBy(F.desc("score"), "channel", "ts").limit(k)
    )
