"""What people write about, month by month and channel by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import topics as tp
from parley.operators.archive import readable_archive
from parley.session import scratch_path
from parley.sources.tables import read_events, read_users


def message_topics(spark: SparkSession, root: str, topics: int = 12) -> DataFrame:
    """``(month, channel, topic, words, messages, share, change)`` over all readable messages.

    ``words`` are the topic's weightiest; ``share`` is its part of the channel's
    messages of that month and ``change`` the difference to the month before.
    """
    staged = scratch_path(spark, "topic-texts")
    tp.topic_texts(readable_archive(read_events(spark, root), read_users(spark, root))).write.partitionBy("group").parquet(staged)
    texts = spark.read.parquet(staged)
    model = tp.fit_topics(texts, topics=topics)
    # One row a topic.
    return tp.topic_shares(model, texts).join(F.broadcast(tp.topic_words(model)), "topic").select(
        "month", "channel", "topic", "words", "messages", "share", "change"
    )
