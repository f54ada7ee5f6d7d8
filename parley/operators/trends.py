"""Why activity rises or falls from one month to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.time import month_start
from parley.operators.duckdb_sql import MONTH


def _both_months(month: Column, now: Column, later: Column, side: str) -> Column:
    """A month's count as two rows: its own events, and what the next month is compared with."""
    none = F.lit(0).cast("bigint")
    row = lambda m, part, events, before: F.struct(
        m.alias("month"), F.lit(side).alias("side"), part.alias("part"), events.alias("events"), before.alias("before")
    )
    n = F.col("n")
    return F.inline(F.array(row(month, now, n, none), row(F.add_months(month, 1), later, none, n)))


def month_changes(events: DataFrame) -> DataFrame:
    """``(month, side, part, events, change)``: each month's events against the month before, from two sides.

    Side ``channel`` splits them by channel.  Side ``people`` splits them by
    author: ``new``, ``back`` after a pause, ``stayed``, ``left``, and ``none``
    without an author.  Either side's changes add up to the whole change.
    Events without a time are left out.
    """
    month = F.col("month")
    counts = (
        events.select("channel", "user", month_start("ts").alias("month")).filter("month is not null")
        .groupBy("month", "channel", "user").agg(F.count(F.lit(1)).alias("n"))
    )
    by_channel = counts.groupBy("month", "channel").agg(F.sum("n").alias("n"))
    by_author = counts.groupBy("month", "user").agg(F.sum("n").alias("n"))
    # One row an author and month.
    history = Window.partitionBy("user").orderBy("month")
    last, following = F.lag("month").over(history), F.lead("month").over(history)
    authors = by_author.select(
        "month",
        "n",
        F.when(F.col("user").isNull(), "none").when(last.isNull(), "new")
        .when(last == F.add_months(month, -1), "stayed").otherwise("back").alias("now"),
        F.when(F.col("user").isNull(), "none").when(following == F.add_months(month, 1), "stayed").otherwise("left").alias("later"),
    )
    parts = (
        by_channel.select(_both_months(month, F.col("channel"), F.col("channel"), "channel"))
        .unionByName(authors.select(_both_months(month, F.col("now"), F.col("later"), "people")))
        .groupBy("month", "side", "part").agg(F.sum("events").alias("events"), F.sum("before").alias("before"))
    )
    # The first month has none before it, and the month after the last one is not over: two rows, one a side.
    span = parts.groupBy("side").agg(F.min("month").alias("first"), F.max("month").alias("end"))
    return (
        parts.join(F.broadcast(span), "side").filter((month > F.col("first")) & (month < F.col("end")))
        .select("month", "side", "part", "events", (F.col("events") - F.col("before")).alias("change"))
    )


MONTH_CHANGES_SQL = f"""
WITH e AS (SELECT channel, user, {MONTH} AS month FROM chat_events WHERE {MONTH} IS NOT NULL),
months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m - INTERVAL 1 MONTH AS DATE) AS before
  FROM (SELECT min(month) AS first, max(month) AS last FROM e), generate_series(first + INTERVAL 1 MONTH, last, INTERVAL 1 MONTH) AS t(m)),
near AS (
  SELECT m.month, e.channel, e.user, e.month = m.month AS now,
    EXISTS (SELECT 1 FROM e p WHERE p.user = e.user AND p.month = m.before) AS was,
    EXISTS (SELECT 1 FROM e p WHERE p.user = e.user AND p.month < m.month) AS ever,
    EXISTS (SELECT 1 FROM e p WHERE p.user = e.user AND p.month = m.month) AS still
  FROM months m JOIN e ON e.month IN (m.month, m.before)),
sides AS (
  SELECT month, 'channel' AS side, channel AS part, now FROM near
  UNION ALL
  SELECT month, 'people', CASE WHEN user IS NULL THEN 'none' WHEN NOT still THEN 'left' WHEN was THEN 'stayed'
    WHEN ever THEN 'back' ELSE 'new' END, now FROM near)
SELECT month, side, part, count(*) FILTER (now) AS events,
  count(*) FILTER (now) - count(*) FILTER (NOT now) AS change
FROM sides GROUP BY ALL
"""
