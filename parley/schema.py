"""Core schemas of the loaded tables and column checks.

The loaded ``events`` table always carries at least the message columns
below; raw exports may add more.  Operators check the columns they need up
front, because a missing column could otherwise resolve to an unrelated
SQL function (``user`` is also ``current_user()``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

REACTION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("users", T.ArrayType(T.StringType())),
        T.StructField("count", T.LongType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("reactions", T.ArrayType(REACTION)),
        T.StructField("thread_ts", T.StringType()),
        T.StructField("client_msg_id", T.StringType()),
        T.StructField(
            "edited",
            T.StructType(
                [T.StructField("user", T.StringType()), T.StructField("ts", T.StringType())]
            ),
        ),
        T.StructField("bot_id", T.StringType()),
    ]
)

EVENT_COLUMNS = tuple(f.name for f in EVENTS.fields)

USERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)


def require_columns(df: DataFrame, *columns: str) -> None:
    """Fail early, naming the missing columns, instead of resolving them oddly."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise ValueError(f"missing columns {missing}; have {sorted(have)}")
