"""How people come back, how long they stay and how fast messages draw reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.time import epoch_micros, month_start
from parley.operators.activity import text_messages, user_events

PAUSE_SECONDS = 30 * 60


def user_sessions(events: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """``(user, started_at, ended_at, events, channels)``: an author's events without a longer pause between them.

    Events of one author within a stretch as long as the pause always belong
    together, so they are summed up first, and only one row a stretch is put
    in order, however busy an author is.  Events without a time are left out.
    """
    pause = pause_seconds * 1_000_000
    timed = user_events(events).select("user", "channel", epoch_micros("ts").alias("t")).filter("t is not null")
    stretches = timed.groupBy("user", F.floor(F.col("t") / pause).alias("stretch")).agg(
        F.min("t").alias("first"),
        F.max("t").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.collect_set("channel").alias("channels"),
    )
    in_order = Window.partitionBy("user").orderBy("first")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True))
    return (
        stretches.withColumn("opens", opens.cast("int"))
        .withColumn("session", F.sum("opens").over(in_order))
        .groupBy("user", "session")
        .agg(
            F.timestamp_micros(F.min("first")).alias("started_at"),
            F.timestamp_micros(F.max("last")).alias("ended_at"),
            F.sum("events").alias("events"),
            F.size(F.array_distinct(F.flatten(F.collect_list("channels")))).cast("bigint").alias("channels"),
        )
        .drop("session")
    )


def user_retention(events: DataFrame) -> DataFrame:
    """``(cohort, months_after, users, share)``: how many of a month's newcomers are active in later months.

    A user's cohort is the first UTC month with an event of theirs.
    """
    months = user_events(events).select("user", month_start("ts").alias("month")).filter("month is not null").distinct()
    number = lambda month: F.year(month) * 12 + F.month(month)
    active = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user")))
    counts = active.groupBy("cohort", (number("month") - number("cohort")).alias("months_after")).agg(
        F.count(F.lit(1)).alias("users")
    )
    # Every newcomer is active in the cohort's own month, so its count is the cohort's size.
    size = F.max("users").over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_after", "users", (F.col("users") / size).alias("share"))


def reaction_delays(events: DataFrame, reactions: DataFrame) -> DataFrame:
    """``(channel, messages, reacted, median_seconds)``: how many messages draw reactions, and how soon.

    ``reactions`` has one row a reaction: channel, message_ts, reacted_at.  A
    message is a channel and time; reactions from before it are ignored.
    """
    messages = text_messages(events).select("channel", "ts", epoch_micros("ts").alias("sent")).filter("sent is not null").distinct()
    log = reactions.select(
        "channel", F.col("message_ts").alias("ts"), F.unix_micros("reacted_at").alias("reacted")
    ).filter("reacted is not null").distinct()
    delay = F.when(F.col("reacted") >= F.col("sent"), F.col("reacted") - F.col("sent"))
    first = messages.join(log, ["channel", "ts"], "left").groupBy("channel", "ts").agg(F.min(delay).alias("delay"))
    # The median lies in one minute or two: messages are counted by minute, and only those minutes' are ranked,
    # so that no task sorts all messages of a busy channel.
    first = first.withColumn("minute", F.floor(F.col("delay") / 60_000_000))
    channel = Window.partitionBy("channel")
    earlier = channel.orderBy(F.asc_nulls_last("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = first.groupBy("channel", "minute").agg(F.count(F.lit(1)).alias("here")).select(
        "channel",
        "minute",
        "here",
        F.coalesce(F.sum(F.when(F.col("minute").isNotNull(), F.col("here"))).over(channel), F.lit(0)).alias("n"),
        F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"),
    )
    is_middle = lambda low, high: (2 * low <= F.col("n") + 2) & (2 * high >= F.col("n"))
    central = minutes.filter("minute is not null").filter(is_middle(F.col("before") + 1, F.col("before") + F.col("here")))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("channel", "minute").orderBy("delay"))
    medians = (
        first.join(central, ["channel", "minute"]).withColumn("k", rank).filter(is_middle(F.col("k"), F.col("k")))
        .groupBy("channel").agg((F.avg("delay") / 1_000_000).alias("median_seconds"))
    )
    totals = minutes.groupBy("channel").agg(F.sum("here").alias("messages"), F.max("n").alias("reacted"))
    return totals.join(medians, "channel", "left")
