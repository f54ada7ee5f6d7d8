"""Writing a loaded workspace as an export without people's ids and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators.pseudonyms import anonymous_channels, anonymous_events, anonymous_users
from parley.schema import EVENTS
from parley.session import scratch_path
from parley.sources import export as ex
from parley.sources.tables import read_channels, read_events, read_table, read_users, table_path

DROP = "anonymous"


def _folder_name(name: Column) -> Column:
    """``/`` can't stand in a folder's name and becomes ``%2F``; names that hold such a code stay distinct."""
    return F.replace(F.replace(name, F.lit("%2"), F.lit("%252")), F.lit("/"), F.lit("%2F"))


def _original_name(folder: Column) -> Column:
    return F.replace(F.replace(folder, F.lit("%2F"), F.lit("/")), F.lit("%252"), F.lit("%2"))


def _json_array(rows: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(F.collect_list(rows), ",\n"), F.lit("]")).alias("content")


def export_files(events: DataFrame, users: DataFrame, channels: DataFrame, drop: str) -> DataFrame:
    """``(path, content, landed_at)``: one JSON array per channel and date, ``users.json`` and ``channels.json``.

    A file is one row, so a channel's day must fit into a task's memory, as it must when it is read.
    """
    folder = f"exports/{drop}"
    message = F.to_json(F.struct(*[c for c in events.columns if c not in ("channel", "date")]))
    days = events.select("channel", "date", message.alias("message")).groupBy("channel", "date").agg(_json_array(F.col("message")))
    path = F.concat(F.lit(f"{folder}/"), _folder_name(F.col("channel")), F.lit("/"), _folder_name(F.col("date")), F.lit(".json"))
    files = days.select(path.alias("path"), "content")
    for name, table in (("users", users), ("channels", channels)):
        content = table.agg(_json_array(F.to_json(F.struct(*table.columns))))
        files = files.unionByName(content.select(F.lit(f"{folder}/{name}.json").alias("path"), "content"))
    return files.withColumn("landed_at", F.current_timestamp())


def exported_events(files: DataFrame) -> DataFrame:
    """The event rows of a written export, with the channels' and dates' own names."""
    return ex.day_events(files).withColumns(
        {"channel": _original_name(F.col("channel")), "date": _original_name(F.col("date"))}
    ).select(*EVENTS.fieldNames())


def anonymous_export(spark: SparkSession, root: str, key: str = "example", out: str | None = None) -> DataFrame:
    """Write the workspace under ``out`` as export files with pseudonyms; return its events as read back.

    The same key gives the same pseudonyms, so exports of different days fit
    together; keep it secret, as who has it can test which person is which.
    ``ingest_export`` loads the folder like any other with raw drops.
    """
    out = out or scratch_path(spark, "anonymous-export")
    files = export_files(
        anonymous_events(read_events(spark, root).select(*EVENTS.fieldNames()), key),
        anonymous_users(read_users(spark, root), key),
        anonymous_channels(read_channels(spark, root), key),
        DROP,
    )
    files.write.parquet(table_path(out, "export_files"))
    return exported_events(read_table(spark, out, "export_files"))
