"""Channels that people with similar habits use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.activity import text_messages
from parley.operators.duckdb_sql import MESSAGE


def channel_uses(events: DataFrame, channels: DataFrame) -> DataFrame:
    """``(user, channel)``, once each: who writes text messages in a channel or is a member of it."""
    writers = text_messages(events).select("user", "channel")
    members = channels.select(F.explode("members").alias("user"), F.col("name").alias("channel"))
    return writers.unionByName(members).dropna().distinct()


def channel_suggestions(events: DataFrame, channels: DataFrame, k: int = 5) -> DataFrame:
    """``(user, rank, channel, score)``: up to ``k`` open channels that each person doesn't use yet.

    A channel scores the sum of its cosine similarities, by the people who use
    them, to the channels the person uses.  People with the same channels get
    the same suggestions, so pairs are formed and scored once for each
    different set of channels, not for each person.
    """
    people = channel_uses(events, channels).groupBy("user").agg(F.sort_array(F.collect_set("channel")).alias("uses"))
    habits = people.groupBy("uses").agg(F.count(F.lit(1)).alias("people"))
    each = habits.select("people", F.explode("uses").alias("used"), "uses")
    pairs = each.select("used", F.explode("uses").alias("other"), "people").groupBy("used", "other").agg(
        F.sum("people").alias("both")
    )
    size = pairs.filter(F.col("used") == F.col("other"))
    open_channels = channels.filter(~F.col("is_archived")).select(F.col("name").alias("other")).dropna().distinct()
    similar = (
        pairs.join(open_channels, "other")
        .join(size.select("used", F.col("both").alias("n_used")), "used")
        .join(size.select("other", F.col("both").alias("n_other")), "other")
        .select("used", "other", (F.col("both") / F.sqrt(F.col("n_used") * F.col("n_other"))).alias("cosine"))
    )
    scores = (
        each.select("uses", "used").join(similar, "used")
        .filter(~F.array_contains("uses", F.col("other")))
        .groupBy("uses", F.col("other").alias("channel")).agg(F.round(F.sum("cosine"), 9).alias("score"))
        .filter("score > 0")
    )
    best = Window.partitionBy("uses").orderBy(F.desc("score"), "channel")
    suggested = scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return people.join(suggested, "uses").select("user", "rank", "channel", "score")


CHANNEL_SUGGESTIONS_SQL = f"""
WITH uses AS (
  SELECT user, channel FROM chat_events WHERE {MESSAGE} AND user IS NOT NULL AND channel IS NOT NULL
  UNION SELECT m, name FROM chat_channels, UNNEST(members) AS t(m) WHERE m IS NOT NULL AND name IS NOT NULL),
sizes AS (SELECT channel, count(*) AS n FROM uses GROUP BY channel),
shared AS (SELECT b.channel AS b, c.channel AS c, count(*) AS n FROM uses b JOIN uses c USING (user) GROUP BY ALL),
scores AS (
  SELECT u.user, s.c AS channel, round(sum(s.n / sqrt(nb.n * nc.n)), 9) AS score
  FROM uses u JOIN shared s ON s.b = u.channel JOIN sizes nb ON nb.channel = s.b JOIN sizes nc ON nc.channel = s.c
  WHERE s.c IN (SELECT name FROM chat_channels WHERE NOT is_archived)
    AND NOT EXISTS (SELECT 1 FROM uses o WHERE o.user = u.user AND o.channel = s.c)
  GROUP BY ALL)
SELECT user, CAST(rank AS INTEGER) AS rank, channel, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user ORDER BY score DESC, channel) AS rank FROM scores WHERE score > 0)
WHERE rank <= 5
"""
