"""Activity counts: by channel, author, hour of day, month and file date.

``events`` is the loaded events table (one row per exported message object,
repeats included).  A *message* is an event whose ``subtype`` is null or
``me_message``; every other subtype (joins, bot posts, topics, …) is an
event but not a message.  Times come from :mod:`parley.functions.time`, so
hours and months are UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.time import epoch_micros, event_time, hour_of_day, month_start, utc_day
from parley.operators.duckdb_sql import DAY, HOUR, MESSAGE, MONTH, SECS
from parley.schema import require_columns

TEXT_SUBTYPES = ("me_message",)


def text_messages(events: DataFrame, subtypes: Sequence[str] = TEXT_SUBTYPES) -> DataFrame:
    """Keep events whose subtype is null or listed; text and user are not looked at."""
    require_columns(events, "subtype")
    return events.filter(F.col("subtype").isNull() | F.col("subtype").isin(*subtypes))


def user_events(events: DataFrame) -> DataFrame:
    """Keep events that have an author, of any subtype."""
    require_columns(events, "user")
    return events.filter(F.col("user").isNotNull())


def user_names(users: DataFrame) -> DataFrame:
    """The ``(id, name)`` lookup of the user list."""
    require_columns(users, "id", "name")
    return users.select("id", "name")


def with_user_name(df: DataFrame, users: DataFrame, key: str, name: str = "name") -> DataFrame:
    """Inner-join an aggregated id column to the user list, adding ``name``.

    Ids without a user row drop out.  ``df`` should already be aggregated by
    ``key``; the join then has one row per id on each side and Spark picks a
    broadcast or a sort-merge join from the measured sizes.
    """
    names = user_names(users).withColumnRenamed("id", "_id").withColumnRenamed("name", name)
    return df.join(names, F.col(key) == F.col("_id"), "inner").drop("_id")


def top_k(df: DataFrame, keys: Sequence[str], k: int = 20, count: str = "count") -> DataFrame:
    """The ``k`` rows with the largest ``count``, ties broken by ``keys`` (a top-k, not a sort)."""
    return df.orderBy(F.desc(count), *keys).limit(k)


def chronological(df: DataFrame, key: str) -> DataFrame:
    """Ascending by a time key, the null key first."""
    return df.orderBy(F.asc_nulls_first(key))


def ratio(numerator: str, denominator: str) -> F.Column:
    """True division of two counts; null when the denominator is 0."""
    return F.try_divide(F.col(numerator), F.col(denominator))


def table_counts(events: DataFrame, users: DataFrame, channels: DataFrame) -> DataFrame:
    """Row totals of the loaded tables: ``(table_name, count)``."""

    def total(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(name).alias("table_name"), "count"
        )

    return total(events, "events").unionByName(total(users, "users")).unionByName(
        total(channels, "channels")
    )


def events_by_channel(events: DataFrame) -> DataFrame:
    """All events per channel, busiest first."""
    return events.groupBy("channel").count().orderBy(F.desc("count"), "channel")


def messages_by_channel(events: DataFrame) -> DataFrame:
    """Text messages per channel, busiest first."""
    return text_messages(events).groupBy("channel").count().orderBy(F.desc("count"), "channel")


def messages_by_user(events: DataFrame, users: DataFrame) -> DataFrame:
    """Text messages per known author id, with the author's name; busiest first."""
    counts = text_messages(events).filter(F.col("user").isNotNull()).groupBy("user").count()
    return (
        with_user_name(counts, users, "user")
        .select("user", "name", "count")
        .orderBy(F.desc("count"), "user")
    )


def events_by_hour(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """All events by UTC hour of day; rows without a time form the null hour."""
    return (
        events.select(hour_of_day("ts", tz).alias("hour"))
        .groupBy("hour")
        .count()
        .orderBy(F.asc_nulls_first("hour"))
    )


def user_events_by_hour(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Events that have an author, by UTC hour of day (null hour included)."""
    return events_by_hour(user_events(events), tz)


def user_hours(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct ``(hour, user)`` presence pairs over events with an author."""
    return user_events(events).select(hour_of_day("ts", tz).alias("hour"), "user").distinct()


def active_users_by_hour(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct authors ever seen in each UTC hour of day (null hour included)."""
    return (
        user_events(events)
        .groupBy(hour_of_day("ts", tz).alias("hour"))
        .agg(F.count_distinct("user").alias("count"))
        .orderBy(F.asc_nulls_first("hour"))
    )


def events_per_user_by_hour(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per UTC hour: distinct authors, their events, and events per author.

    One aggregation over one scan; rows without a time are left out.
    """
    return (
        user_events(events)
        .select(hour_of_day("ts", tz).alias("hour"), "user")
        .filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count_distinct("user").alias("active_users"),
            F.count(F.lit(1)).alias("events"),
        )
        .withColumn("events_per_user", ratio("events", "active_users"))
        .orderBy("hour")
    )


def events_by_month(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """All events by first day of their UTC month; null month for no time."""
    return (
        events.select(month_start("ts", tz).alias("month"))
        .groupBy("month")
        .count()
        .orderBy(F.asc_nulls_first("month"))
    )


def events_by_date(events: DataFrame) -> DataFrame:
    """Events per export file date (the ``date`` text), to size date partitions."""
    return events.groupBy("date").count().orderBy("date")


def monthly_active_users(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct authors and their events per UTC month, over rows with a time."""
    return (
        user_events(events)
        .select(month_start("ts", tz).alias("month"), "user")
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count_distinct("user").alias("users"), F.count(F.lit(1)).alias("events"))
        .orderBy("month")
    )


def messages_by_channel_month(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Monthly text-message series per channel; gaps are not filled."""
    return (
        text_messages(events)
        .groupBy("channel", month_start("ts", tz).alias("month"))
        .count()
        .orderBy("channel", F.asc_nulls_first("month"))
    )


def messages_by_user_channel(events: DataFrame) -> DataFrame:
    """Text messages per author id and channel, unknown ids included."""
    return (
        text_messages(events)
        .filter(F.col("user").isNotNull())
        .groupBy("user", "channel")
        .count()
    )


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """First and last event time and event count of every author."""
    return (
        user_events(events)
        .select("user", epoch_micros("ts").alias("_us"))
        .filter(F.col("_us").isNotNull())
        .groupBy("user")
        .agg(
            F.min("_us").alias("_first"),
            F.max("_us").alias("_last"),
            F.count(F.lit(1)).alias("events"),
        )
        .select(
            "user",
            F.timestamp_micros("_first").alias("first_seen"),
            F.timestamp_micros("_last").alias("last_seen"),
            "events",
        )
    )


def events_missing_ts(events: DataFrame) -> DataFrame:
    """Audit rows whose raw ``ts`` is null (empty or junk text does not qualify)."""
    return events.filter(F.col("ts").isNull()).select("channel", "date", "user", "subtype", "text")


def late_events(events: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Events filed under a day at least ``min_lag_days`` away from their own UTC day."""
    lagged = events.select(
        "channel",
        "date",
        "ts",
        utc_day("ts").alias("event_day"),
    ).withColumn("lag_days", F.date_diff(F.col("date").try_cast("date"), F.col("event_day")))
    return lagged.filter(F.abs(F.col("lag_days")) >= min_lag_days)


def event_times(events: DataFrame) -> DataFrame:
    """Events with their parsed time, for ad-hoc queries."""
    return events.withColumn("event_time", event_time("ts"))


EVENTS_BY_CHANNEL_SQL = "SELECT channel, count(*) AS count FROM chat_events GROUP BY channel"
MESSAGES_BY_CHANNEL_SQL = (
    f"SELECT channel, count(*) AS count FROM chat_events WHERE {MESSAGE} GROUP BY channel"
)
MESSAGES_BY_USER_SQL = (
    "SELECT m.user, u.name, m.count FROM (SELECT user, count(*) AS count FROM chat_events "
    f"WHERE {MESSAGE} AND user IS NOT NULL GROUP BY user) m JOIN chat_users u ON m.user = u.id"
)
EVENTS_BY_HOUR_SQL = f"SELECT {HOUR} AS hour, count(*) AS count FROM chat_events GROUP BY 1"
USER_EVENTS_BY_HOUR_SQL = (
    f"SELECT {HOUR} AS hour, count(*) AS count FROM chat_events WHERE user IS NOT NULL GROUP BY 1"
)
ACTIVE_USERS_BY_HOUR_SQL = (
    f"SELECT {HOUR} AS hour, count(DISTINCT user) AS count FROM chat_events "
    "WHERE user IS NOT NULL GROUP BY 1"
)
USER_HOURS_SQL = f"SELECT DISTINCT {HOUR} AS hour, user FROM chat_events WHERE user IS NOT NULL"
EVENTS_PER_USER_BY_HOUR_SQL = (
    f"SELECT {HOUR} AS hour, count(DISTINCT user) AS active_users, count(*) AS events, "
    f"count(*) / count(DISTINCT user) AS events_per_user FROM chat_events "
    f"WHERE user IS NOT NULL AND {HOUR} IS NOT NULL GROUP BY 1"
)
EVENTS_BY_MONTH_SQL = f"SELECT {MONTH} AS month, count(*) AS count FROM chat_events GROUP BY 1"
EVENTS_BY_DATE_SQL = "SELECT date, count(*) AS count FROM chat_events GROUP BY date"
MONTHLY_ACTIVE_USERS_SQL = (
    f"SELECT {MONTH} AS month, count(DISTINCT user) AS users, count(*) AS events "
    f"FROM chat_events WHERE user IS NOT NULL AND {SECS} IS NOT NULL GROUP BY 1"
)
MESSAGES_BY_CHANNEL_MONTH_SQL = (
    f"SELECT channel, {MONTH} AS month, count(*) AS count FROM chat_events "
    f"WHERE {MESSAGE} GROUP BY 1, 2"
)
MESSAGES_BY_USER_CHANNEL_SQL = (
    "SELECT user, channel, count(*) AS count FROM chat_events "
    f"WHERE {MESSAGE} AND user IS NOT NULL GROUP BY 1, 2"
)
USER_FIRST_LAST_SEEN_SQL = (
    "SELECT user, make_timestamp(min(us)) AS first_seen, make_timestamp(max(us)) AS last_seen, "
    "count(*) AS events FROM (SELECT user, "
    f"{SECS} * 1000000 + TRY_CAST(CASE WHEN contains(ts, '.') THEN rpad(split_part(ts, '.', 2), 6, '0') "
    "ELSE '0' END AS BIGINT) AS us FROM chat_events WHERE user IS NOT NULL) "
    "WHERE us IS NOT NULL GROUP BY user"
)
EVENTS_MISSING_TS_SQL = (
    "SELECT channel, date, user, subtype, text FROM chat_events WHERE ts IS NULL"
)
TABLE_COUNTS_SQL = (
    "SELECT 'events' AS table_name, count(*) AS count FROM chat_events UNION ALL "
    "SELECT 'users', count(*) FROM chat_users UNION ALL "
    "SELECT 'channels', count(*) FROM chat_channels"
)
LATE_EVENTS_SQL = (
    f"SELECT * FROM (SELECT channel, date, ts, {DAY} AS event_day, "
    "CAST(TRY_CAST(date AS DATE) - event_day AS INTEGER) AS lag_days FROM chat_events) "
    "WHERE abs(lag_days) >= 2"
)


def approx_active_users_by_hour(events: DataFrame, rsd: float = 0.01, tz: str = "UTC") -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per UTC hour (null hour included)."""
    return user_events(events).groupBy(hour_of_day("ts", tz).alias("hour")).agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("users")
    )


def approx_monthly_active_users(events: DataFrame, rsd: float = 0.01, tz: str = "UTC") -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per UTC month, rows with a time only."""
    return (
        user_events(events)
        .select(month_start("ts", tz).alias("month"), "user")
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("user", rsd).cast("double").alias("users"))
    )


def thread_activity(events: DataFrame) -> DataFrame:
    """Per thread parent (channel, thread_ts): replies, distinct repliers, first and last reply time.

    A reply is an event with a ``thread_ts`` different from its own ``ts``;
    the parent itself (``ts == thread_ts``) is not counted.
    """
    require_columns(events, "channel", "thread_ts", "ts", "user")
    replies = events.filter(
        F.col("thread_ts").isNotNull() & ~F.col("ts").eqNullSafe(F.col("thread_ts"))
    ).select("channel", "thread_ts", "user", epoch_micros("ts").alias("_us"))
    return replies.groupBy("channel", "thread_ts").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_distinct("user").alias("repliers"),
        F.timestamp_micros(F.min("_us")).alias("first_reply"),
        F.timestamp_micros(F.max("_us")).alias("last_reply"),
    )


def edits_by_user(events: DataFrame) -> DataFrame:
    """Per author: text messages, how many were edited, and the edited share."""
    require_columns(events, "edited")
    return (
        text_messages(events)
        .filter(F.col("user").isNotNull())
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("edited").isNotNull()).alias("edited"))
        .withColumn("edited_share", F.col("edited") / F.col("messages"))
    )


THREAD_ACTIVITY_SQL = (
    "SELECT channel, thread_ts, count(*) AS replies, count(DISTINCT user) AS repliers, "
    "make_timestamp(min(us)) AS first_reply, make_timestamp(max(us)) AS last_reply FROM (SELECT channel, thread_ts, user, "
    f"{SECS} * 1000000 + TRY_CAST(CASE WHEN contains(ts, '.') THEN rpad(split_part(ts, '.', 2), 6, '0') "
    "ELSE '0' END AS BIGINT) AS us FROM chat_events WHERE thread_ts IS NOT NULL AND ts IS DISTINCT FROM thread_ts) "
    "GROUP BY channel, thread_ts"
)
EDITS_BY_USER_SQL = (
    "SELECT user, count(*) AS messages, count(edited) AS edited, count(edited) / count(*) AS edited_share "
    f"FROM chat_events WHERE {MESSAGE} AND user IS NOT NULL GROUP BY user"
)


def bot_activity(events: DataFrame) -> DataFrame:
    """Posts per integration (``bot_id``) and channel, with their share of the channel's events.

    Events are counted once per (channel, bot_id), nulls included; the
    channel total is a window sum over those few aggregated rows.
    """
    require_columns(events, "bot_id", "channel")
    per_bot = events.groupBy("channel", "bot_id").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("channel"))
    return (
        per_bot.withColumn("share", F.col("posts") / total)
        .filter(F.col("bot_id").isNotNull())
        .select("bot_id", "channel", "posts", "share")
    )


def channel_member_activity(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Per listed channel: members, members who wrote a text message there, and silent members."""
    require_columns(channels, "name", "members")
    members = channels.select(
        F.col("name").alias("channel"), F.explode_outer(F.array_distinct("members")).alias("user")
    )
    writers = (
        text_messages(events)
        .filter(F.col("user").isNotNull())
        .select("channel", "user")
        .distinct()
        .withColumn("wrote", F.lit(True))
    )
    joined = members.join(writers, ["channel", "user"], "left")
    return joined.groupBy("channel").agg(
        F.count("user").alias("members"),
        F.count_if(F.col("wrote").isNotNull()).alias("active_members"),
        F.count_if(F.col("user").isNotNull() & F.col("wrote").isNull()).alias("silent_members"),
    )


BOT_ACTIVITY_SQL = (
    "SELECT bot_id, channel, posts, share FROM (SELECT channel, bot_id, count(*) AS posts, "
    "count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share FROM chat_events GROUP BY 1, 2) "
    "WHERE bot_id IS NOT NULL"
)
CHANNEL_MEMBER_ACTIVITY_SQL = (
    "SELECT m.channel, count(m.user) AS members, count(w.user) AS active_members, "
    "count(m.user) - count(w.user) AS silent_members FROM (SELECT name AS channel, "
    "unnest(CASE WHEN len(list_distinct(members)) = 0 OR members IS NULL THEN [NULL] ELSE list_distinct(members) END) AS user "
    "FROM chat_channels) m LEFT JOIN (SELECT DISTINCT channel, user FROM chat_events "
    f"WHERE {MESSAGE} AND user IS NOT NULL) w ON m.channel = w.channel AND m.user = w.user GROUP BY m.channel"
)
