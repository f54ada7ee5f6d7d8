"""Parquet tables of a loaded workspace.

A workspace folder holds one Parquet table per name (``<root>/<name>.parquet``).
The readers only open the files; Catalyst prunes columns and pushes filters
into the scan when an operator uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

EVENTS = "chat_events"
USERS = "chat_users"
CHANNELS = "chat_channels"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENTS)


def read_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, USERS)


def read_channels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHANNELS)


def write_table(df: DataFrame, path: str) -> int:
    """Replace the Parquet table at ``path`` and return the rows written.

    The count is observed while writing, so the data is read once.
    """
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
