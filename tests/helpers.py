"""Comparison helpers: Spark rows against DuckDB rows, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T
from pyspark.sql import functions as F

TABLES = (
    "chat_events",
    "chat_users",
    "chat_channels",
    "export_files",
    "corpus_files",
    "source_files",
    "reaction_log",
)


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect rows, with timestamps as UTC ISO text whatever the session zone."""
    ts_cols = {
        i
        for i, f in enumerate(df.schema.fields)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
    }
    cols = [
        F.unix_micros(F.col(f"`{f.name}`")).alias(f.name) if i in ts_cols else F.col(f"`{f.name}`")
        for i, f in enumerate(df.schema.fields)
    ]
    epoch = dt.datetime(1970, 1, 1)
    out = []
    for r in df.select(*cols).collect():
        out.append(
            tuple(
                (epoch + dt.timedelta(microseconds=v)).strftime("%Y-%m-%dT%H:%M:%S.%f")
                if i in ts_cols and v is not None
                else v
                for i, v in enumerate(r)
            )
        )
    return out


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> list[tuple]:
    rows = con.execute(sql).fetchall()
    out = []
    for r in rows:
        out.append(tuple(v.strftime("%Y-%m-%dT%H:%M:%S.%f") if isinstance(v, dt.datetime) else v for v in r))
    return out


def same_multiset(a: list[tuple], b: list[tuple], digits: int = 9) -> tuple[bool, str]:
    ca = Counter(norm(r, digits) for r in a)
    cb = Counter(norm(r, digits) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).items())[:5]
    only_b = list((cb - ca).items())[:5]
    return False, f"spark-only {only_a}\nsql-only {only_b}\nsizes {sum(ca.values())} vs {sum(cb.values())}"
