"""Messages that several people react to within an hour, while both still arrive.

State is kept per message: its authors, and who reacted when within the first
hour.  So the result is the same for every order of arrival.  A reaction that
arrives late can only make a message popular earlier; then it is announced again,
and readers take the earliest announcement.

A message's state is never dropped, as a reaction may arrive at any time.  It is
kept on disk, in Spark's RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.time import epoch_micros

PEOPLE = 5
WITHIN_US = 3_600_000_000

REACTION_LOG = "channel string, message_ts string, reaction string, user string, reacted_at timestamp"
_FOUND = "channel string, ts string, user string, popular_us long"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: In place of a reaction's time, for a row that is a message with its author.
_MESSAGE = -1


def arrivals(events: DataFrame, reactions: DataFrame) -> DataFrame:
    """``(channel, ts, user, at)``: messages with their authors, and the reactions of their first hour."""
    sent, at = epoch_micros("ts"), F.unix_micros("reacted_at")
    messages = events.filter(sent.isNotNull()).select("channel", "ts", "user", F.lit(_MESSAGE).cast("long").alias("at"))
    early = reactions.withColumnRenamed("message_ts", "ts").filter(
        F.col("user").isNotNull() & at.between(sent, sent + WITHIN_US)
    )
    return messages.unionByName(early.select("channel", "ts", "user", at.alias("at")))


def popular_messages(events: DataFrame, reactions: DataFrame) -> DataFrame:
    """The stream of announcements: channel, ts, user (the author), popular_us.

    A popular message is announced again, mostly with the same time, when more of its rows arrive.
    """
    is_message = F.col("at") == _MESSAGE
    known = arrivals(events, reactions).groupBy("channel", "ts").agg(
        # A message's author may be null, which only a struct keeps.
        F.collect_set(F.when(is_message, F.struct("user"))).alias("authors"),
        F.collect_set(F.when(~is_message, F.struct("at", "user"))).alias("reacted"),
    )
    others = F.filter(F.array_sort("reacted"), lambda r: ~r["user"].eqNullSafe(F.col("user")))
    people = F.col("others.user")
    fifth = F.get(F.array_distinct(people), F.lit(PEOPLE - 1))
    return (
        known.filter(F.size("reacted") >= PEOPLE)
        .select("channel", "ts", "reacted", F.explode("authors.user").alias("user"))
        .select("channel", "ts", "user", others.alias("others"))
        .select("channel", "ts", "user", F.get("others.at", F.array_position(people, fifth).cast("int") - 1).alias("popular_us"))
        .filter("popular_us is not null")
    )


def announced(spark: SparkSession, out: str) -> DataFrame:
    """``(channel, ts, user, popular_at)``: the messages announced so far, with corrections applied."""
    return (
        spark.read.schema(f"{_FOUND}, batch_id long").parquet(out)
        .groupBy("channel", "ts", "user").agg(F.timestamp_micros(F.min("popular_us")).alias("popular_at"))
    )


def stream_popular_messages(events: DataFrame, reactions: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Announce what the files that arrived since the last run make popular; return all announced messages.

    Each micro-batch writes its own part of ``out``, which a repeated batch replaces.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out)
        )

    spark = events.sparkSession
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        query = (
            popular_messages(events, reactions).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(_STATE_STORE, before)
    query.awaitTermination()
    return announced(spark, out)
