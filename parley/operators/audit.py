"""Data-quality audits of the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.activity import text_messages
from parley.schema import EVENT_COLUMNS


def column_null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column and the row total, from one scan of the table.

    Empty strings, empty arrays and structs of null fields are not null.
    """
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', n{i}" for i, c in enumerate(cols))
    return wide.select(
        F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, nulls)"), F.col("__rows").alias("rows")
    )


def deduplicate_events(events: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """One row per distinct event row with ``copies``, the rows equal to it.

    Rows are equal when every column is, nulls matching nulls and nested
    values compared element by element.
    """
    return events.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def silent_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Listed users who never wrote a text message, with their ``deleted`` flag."""
    writers = (
        text_messages(events)
        .filter(F.col("user").isNotNull())
        .select(F.col("user").alias("id"))
        .distinct()
    )
    return users.join(writers, "id", "left_anti").select("id", "name", "deleted")


def duplicate_user_names(users: DataFrame) -> DataFrame:
    """Names carried by two or more user rows, with the sorted list of their ids."""
    return (
        users.groupBy("name")
        .agg(F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("id")).alias("ids"))
        .filter(F.col("users") >= 2)
    )


COLUMN_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count(\"{c}\") AS BIGINT) AS nulls, "
    "count(*) AS rows FROM chat_events"
    for c in EVENT_COLUMNS
)
DEDUPLICATE_EVENTS_SQL = (
    "SELECT channel, date, ts, \"user\", subtype, text, reactions, thread_ts, client_msg_id, edited, bot_id, "
    "count(*) AS copies FROM chat_events GROUP BY ALL"
)
SILENT_USERS_SQL = (
    "SELECT id, name, deleted FROM chat_users WHERE id NOT IN (SELECT user FROM chat_events "
    "WHERE (subtype IS NULL OR subtype = 'me_message') AND user IS NOT NULL) OR id IS NULL"
)
DUPLICATE_USER_NAMES_SQL = (
    "SELECT name, count(*) AS users, list_sort(list(id)) AS ids FROM chat_users "
    "GROUP BY name HAVING count(*) >= 2"
)
