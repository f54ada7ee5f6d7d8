"""Who reacted when: the exported reaction lists and the live feed as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["channel", "message_ts", "reaction", "user"]


def listed_reactions(events: DataFrame) -> DataFrame:
    """``(channel, message_ts, reaction, user)`` of every reaction that a message lists, repeats included."""
    pairs = F.arrays_zip(F.col("reactions.name"), F.col("reactions.users"))
    return (
        events.select("channel", F.col("ts").alias("message_ts"), F.inline(pairs))
        .select("channel", "message_ts", F.col("name").alias("reaction"), F.explode("users").alias("user"))
        .dropna()
    )


def reaction_history(events: DataFrame, log: DataFrame) -> DataFrame:
    """``(channel, message_ts, reaction, user, reacted_at, status)``, one row a reaction.

    ``standing`` reactions are in both sources and ``unlogged`` ones only in a
    message's list.  A reaction that only the log has was ``withdrawn``, or has
    ``no_message``.  ``reacted_at`` is its earliest time in the log.
    """
    listed = listed_reactions(events).withColumns({"reacted_at": F.lit(None).cast("timestamp"), "listed": F.lit(True)})
    logged = log.select(*KEY, "reacted_at").dropna(subset=KEY).withColumn("listed", F.lit(False))
    merged = listed.unionByName(logged).groupBy(*KEY).agg(
        F.min("reacted_at").alias("reacted_at"), F.bool_or("listed").alias("listed"), F.bool_and("listed").alias("unlogged")
    )
    messages = events.select("channel", F.col("ts").alias("message_ts")).dropna().distinct().withColumn("found", F.lit(True))
    status = (
        F.when(F.col("unlogged"), "unlogged").when(F.col("listed"), "standing")
        .when(F.col("found"), "withdrawn").otherwise("no_message")
    )
    return merged.join(messages, ["channel", "message_ts"], "left").select(*KEY, "reacted_at", status.alias("status"))


REACTION_HISTORY_SQL = """
WITH listed AS (
  SELECT DISTINCT e.channel, e.ts AS message_ts, r.name AS reaction, u.person AS user
  FROM chat_events e, UNNEST(e.reactions) AS t(r), UNNEST(r.users) AS u(person)
  WHERE e.channel IS NOT NULL AND e.ts IS NOT NULL AND r.name IS NOT NULL AND u.person IS NOT NULL),
logged AS (
  SELECT channel, message_ts, reaction, user, min(reacted_at) AS reacted_at FROM reaction_log
  WHERE channel IS NOT NULL AND message_ts IS NOT NULL AND reaction IS NOT NULL AND user IS NOT NULL GROUP BY ALL)
SELECT channel, message_ts, reaction, user, g.reacted_at,
  CASE WHEN l.channel IS NOT NULL AND g.channel IS NOT NULL THEN 'standing' WHEN l.channel IS NOT NULL THEN 'unlogged'
    WHEN EXISTS (SELECT 1 FROM chat_events e WHERE e.channel = g.channel AND e.ts = g.message_ts) THEN 'withdrawn'
    ELSE 'no_message' END AS status
FROM listed l FULL JOIN logged g USING (channel, message_ts, reaction, user)
"""
