"""Merging new export drops into loaded tables.

``reload_days`` replaces whole channel-days of a date-partitioned events
table with the latest valid day file of each channel-day in the new drops,
rewriting only the dates concerned.  ``upsert_users`` merges the
drops' user lists by id.  ``refresh_report`` keeps per-channel-day summaries
next to the events table and re-derives the workspace report after updating
only the summaries of replaced channel-days.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.plans.ingest import write_partitioned
from parley.plans.report import day_summaries, over_all_dates, report_from_summaries
from parley.schema import EVENT_COLUMNS
from parley.session import scratch_path
from parley.sources import export as ex
from parley.sources.tables import read_events, read_table, read_users

HISTORY = "history"
# Merged events table: the event columns plus ``source``, partitioned by date.
MERGED_COLUMNS = ("channel",) + tuple(c for c in EVENT_COLUMNS if c not in ("date", "channel")) + ("source", "date")
MERGED_SCHEMA = (
    "channel string, ts string, user string, subtype string, text string, "
    "reactions array<struct<name:string,users:array<string>,count:bigint>>, thread_ts string, "
    "client_msg_id string, edited struct<user:string,ts:string>, bot_id string, source string, date string"
)
SUMMARY_SCHEMA = "channel string, metric string, key string, count bigint, date string"
BY_DATE = ("date",)


@dataclass
class Reload:
    winners: DataFrame  # (channel, date, path, landed_at, size): the file replacing each channel-day
    malformed: DataFrame  # (path, landed_at) of day files that are not JSON arrays


def load_history(events: DataFrame, path: str) -> None:
    """Create the merged events table from already loaded events (``source`` = history)."""
    write_partitioned(events.withColumn("source", F.lit(HISTORY)).select(*MERGED_COLUMNS), path, by=BY_DATE)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MERGED_SCHEMA).parquet(path)


def winning_files(files: DataFrame) -> Reload:
    """The latest valid day file (ties: greatest path) for every channel-day, and the malformed ones."""
    days = ex.with_document(ex.classify_paths(files).filter(F.col("kind") == ex.DAY))
    meta = days.select(
        F.col("file_channel").alias("channel"),
        F.col("file_date").alias("date"),
        "path",
        "landed_at",
        F.size("elements").alias("size"),
        "valid",
    )
    order = Window.partitionBy("channel", "date").orderBy(F.desc("landed_at"), F.desc("path"))
    winners = (
        meta.filter("valid")
        .withColumn("_n", F.row_number().over(order))
        .filter(F.col("_n") == 1)
        .drop("_n", "valid")
    )
    return Reload(winners, meta.filter(~F.col("valid")).select("path", "landed_at"))


def _ddl(data_type: T.DataType) -> str:
    """A type in DDL with every field name quoted (names such as ``user`` are keywords)."""
    if isinstance(data_type, T.StructType):
        return "struct<" + ",".join(f"`{f.name}`:{_ddl(f.dataType)}" for f in data_type.fields) + ">"
    if isinstance(data_type, T.ArrayType):
        return f"array<{_ddl(data_type.elementType)}>"
    if isinstance(data_type, T.MapType):
        return f"map<{_ddl(data_type.keyType)},{_ddl(data_type.valueType)}>"
    return data_type.simpleString()


def _clear_dates(spark: SparkSession, table_path: str, schema: str, dates: list[str]) -> None:
    """Empty the given date partitions through a temporary external table.

    A static ``INSERT OVERWRITE … PARTITION`` of no rows is how Spark replaces
    a partition with nothing; dynamic overwrite cannot, since it only
    replaces partitions it writes rows to.
    """
    if not dates:
        return
    fields = spark.createDataFrame([], schema).schema.fields
    columns = ", ".join(f"`{f.name}` {_ddl(f.dataType)}" for f in fields)
    name = f"parley_reload_{uuid.uuid4().hex}"
    location = table_path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (date) LOCATION '{location}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = ", ".join(f"NULL AS `{f.name}`" for f in fields if f.name != "date")
        for date in dates:
            literal = "'" + date.replace("\\", "\\\\").replace("'", "\\'") + "'"
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (date={literal}) "
                f"SELECT {empty} FROM VALUES (1) AS t(x) WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replaced_dates(replaced: DataFrame) -> list[str]:
    """The dates of the ``replaced`` channel-days, at most one per date folder of the table.

    As plain values they let a scan skip the folders of all other dates before it starts.
    """
    return [r["date"] for r in replaced.select("date").distinct().collect()]


def replace_channel_days(
    spark: SparkSession, table_path: str, schema: str, new_rows: DataFrame, replaced: DataFrame, stage: str
) -> None:
    """Replace the ``replaced`` (date, channel) rows of a date-partitioned table by ``new_rows``.

    Only the dates holding a replaced channel-day are rewritten: their other
    channels' rows are carried over unchanged, staged under ``stage`` (the
    table cannot be overwritten while it is read), and written back with
    dynamic partition overwrite.  Every other date partition is untouched.
    A date left with no rows is emptied.
    """
    table = spark.read.schema(schema).parquet(table_path)
    dates = replaced_dates(replaced)
    carried = table.filter(F.col("date").isin(dates)).join(replaced.select("date", "channel"), ["date", "channel"], "left_anti")
    carried.select(*table.columns).unionByName(new_rows.select(*table.columns)).write.parquet(stage)
    staged = spark.read.schema(schema).parquet(stage)
    write_partitioned(staged, table_path, by=BY_DATE)
    # Dates whose every channel-day was replaced by an empty file have no rows left.
    filled = set(replaced_dates(staged))
    _clear_dates(spark, table_path, schema, [date for date in dates if date not in filled])


def reload_days(files: DataFrame, table_path: str, malformed_path: str | None = None, stage: str | None = None) -> Reload:
    """Replace every channel-day carried by ``files`` in the merged events table.

    The latest valid day file of a channel-day replaces all of its rows; an
    empty array empties it.  Malformed day files are skipped and, with
    ``malformed_path``, listed there.
    """
    spark = files.sparkSession
    found = winning_files(files)
    # Stored, as every later step asks for it: finding the winners parses all files.
    chosen = scratch_path(spark, "winning-files")
    found.winners.write.parquet(chosen)
    reload = Reload(spark.read.parquet(chosen), found.malformed)
    new_rows = ex.day_events(files.join(reload.winners.select("path"), "path", "left_semi"))
    new_rows = new_rows.withColumn("source", F.col("path")).select(*MERGED_COLUMNS)
    replace_channel_days(
        spark, table_path, MERGED_SCHEMA, new_rows, reload.winners, stage or scratch_path(spark, "reload-stage")
    )
    if malformed_path:
        reload.malformed.write.mode("overwrite").parquet(malformed_path)
    return reload


def reload_changes_of(files: DataFrame, events: DataFrame) -> DataFrame:
    """What a reload of ``files`` would change in ``events``, for each channel-day it replaces.

    Columns: channel, date, path (the replacing file), added, removed, changed
    and unchanged.  A message is a distinct ``ts`` of a channel-day; it is
    changed when its texts differ.
    """
    winners = winning_files(files).winners.select("channel", "date", "path")
    by = ["channel", "date", "ts"]

    def messages(rows: DataFrame, texts: str) -> DataFrame:
        found = F.sort_array(F.collect_set(F.struct("text")))  # in a struct, as a null text counts too
        return rows.filter(F.col("ts").isNotNull()).groupBy(*by).agg(found.alias(texts))

    new = messages(ex.day_events(files.join(winners.select("path"), "path", "left_semi")), "new")
    old = messages(events.join(winners.select("channel", "date"), ["channel", "date"], "left_semi"), "old")
    kinds = {"added": "old is null", "removed": "new is null", "changed": "old != new", "unchanged": "old = new"}
    counts = new.join(old, by, "full").groupBy("channel", "date").agg(*(F.count_if(F.expr(e)).alias(k) for k, e in kinds.items()))
    return winners.join(counts, ["channel", "date"], "left").select(
        "channel", "date", "path", *(F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in kinds)
    )


def reload_changes(spark: SparkSession, root: str) -> DataFrame:
    """Preview a reload of the ``export_files`` drops; the loaded events stay as they are."""
    return reload_changes_of(read_table(spark, root, "export_files"), read_events(spark, root))


def reload_export_days(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Load the history into a date-partitioned table, reload the drops' channel-days, read the result."""
    dst = dst or scratch_path(spark, "events")
    load_history(read_events(spark, root), dst)
    reload_days(read_table(spark, root, "export_files"), dst, malformed_path=dst + "_malformed")
    return read_merged(spark, dst).select("channel", "date", "ts", "user", "subtype", "text", "source")


def upsert_users(users: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Merge the drops' user lists into ``users`` by id and write the result to ``path``.

    Among candidates for one id the latest file wins (ties: greatest path,
    then the later element); ids without a candidate keep their row.
    """
    user_files = ex.classify_paths(files).filter(F.col("kind") == ex.USERS_FILE)
    candidates = ex.elements(user_files, keep=("path", "landed_at")).select(
        "path", "landed_at", "position", *ex.user_rows(F.col("element"))
    ).filter(F.col("id").isNotNull())
    order = Window.partitionBy("id").orderBy(F.desc("landed_at"), F.desc("path"), F.desc("position"))
    winners = (
        candidates.withColumn("_n", F.row_number().over(order))
        .filter(F.col("_n") == 1)
        .select("id", "name", "deleted", F.col("path").alias("source"))
    )
    kept = users.join(winners.select("id"), "id", "left_anti").select(
        "id", "name", "deleted", F.lit(HISTORY).alias("source")
    )
    kept.unionByName(winners).write.mode("overwrite").parquet(path)
    return users.sparkSession.read.parquet(path)


def upsert_users_from_export(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    return upsert_users(read_users(spark, root), read_table(spark, root, "export_files"), dst or scratch_path(spark, "users"))


def refresh_summaries(spark: SparkSession, table_path: str, summary_path: str, reload: Reload) -> None:
    """Recompute the day summaries of the replaced channel-days only.

    The replaced channel-days are read back from the events table (only from
    the partitions of their dates) and their summaries replace the old ones;
    other channel-days keep theirs.
    """
    replaced = reload.winners.select("date", "channel")
    events = read_merged(spark, table_path).filter(F.col("date").isin(replaced_dates(replaced)))
    events = events.join(replaced, ["date", "channel"], "left_semi")
    replace_channel_days(
        spark, summary_path, SUMMARY_SCHEMA, day_summaries(events), replaced, scratch_path(spark, "summary-stage")
    )


def refresh_report_after_reload(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Report over the reloaded events, maintained through per-channel-day summaries."""
    base = dst or scratch_path(spark, "workspace")
    events_path, summary_path = f"{base}/events", f"{base}/day_summaries"
    history = read_events(spark, root)
    load_history(history, events_path)
    write_partitioned(day_summaries(history), summary_path, by=BY_DATE)
    reload = reload_days(read_table(spark, root, "export_files"), events_path, stage=f"{base}/stage-events")
    refresh_summaries(spark, events_path, summary_path, reload)
    # The report's sections share one pass over the many small files of the summaries.
    summaries = over_all_dates(spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path)).persist()
    try:
        report = report_from_summaries(summaries, read_users(spark, root))
        report.coalesce(1).write.mode("overwrite").parquet(f"{base}/report")
    finally:
        summaries.unpersist()
    return spark.read.parquet(f"{base}/report")
