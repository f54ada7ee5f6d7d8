"""Loading raw export drops into Parquet tables, and inspecting raw exports.

Command line::

    python -m parley.plans.ingest <exports folder> <destination folder>

loads every drop under the folder into the destination's tables
``chat_events``, ``chat_users`` and ``chat_channels``, which all reports read,
and prints the rows loaded per drop and table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.operators import export_checks
from parley.session import build_session, scratch_path
from parley.sources import export as ex
from parley.sources.tables import CHANNELS, EVENTS, USERS, read_events, read_table, table_path, write_table

TABLES = {"events": EVENTS, "users": USERS, "channels": CHANNELS}
_KIND_OF_TABLE = {"events": ex.DAY, "users": ex.USERS_FILE, "channels": ex.CHANNELS_FILE}


def parsed_elements(files: DataFrame) -> DataFrame:
    """One row per array element of a drop's files, and one with a null ``position`` for a file without any."""
    parsed = ex.with_document(ex.classify_paths(files).filter(F.col("drop").isNotNull()))
    wanted = F.when(F.col("kind") != ex.OTHER, F.col("elements"))
    return parsed.select(
        "drop", "path", "kind", "file_channel", "file_date", "valid", F.posexplode_outer(wanted).alias("position", "element")
    )


def drop_status(parsed: DataFrame) -> DataFrame:
    """``(drop, ok)``: a drop is loadable only if all its day, user and channel files parse as arrays."""
    return parsed.groupBy("drop").agg(F.bool_and((F.col("kind") == ex.OTHER) | F.col("valid")).alias("ok"))


def _table_rows(loaded: DataFrame, table: str) -> DataFrame:
    rows = loaded.filter((F.col("kind") == _KIND_OF_TABLE[table]) & F.col("position").isNotNull())
    el = F.col("element")
    if table == "events":
        cols = [
            F.col("file_channel").alias("channel"),
            F.col("file_date").alias("date"),
            *ex.event_columns(el),
        ]
    elif table == "users":
        cols = [*ex.user_rows(el), F.col("position")]
    else:
        cols = ex.channel_rows(el)
    return rows.select("drop", *cols, el.alias("payload"))


def ingest_files(files: DataFrame, dst: str) -> DataFrame:
    """Load every drop whose files are all valid arrays; report rows per drop and table.

    A drop with any malformed day, user or channel file loads nothing and
    is reported as ``failed``.  Each table is replaced as a whole; counts are
    read back from the written tables.  Files are parsed once, into a staged table.
    """
    spark = files.sparkSession
    stage = scratch_path(spark, "parsed-export")
    parsed_elements(files).write.parquet(stage)
    parsed = spark.read.parquet(stage)
    # One row per drop: a small, bounded list of drop names.
    status = [(r["drop"], bool(r["ok"])) for r in drop_status(parsed).collect()]
    good = [d for d, ok in status if ok]
    loaded = parsed.filter(F.col("drop").isin(good))
    counts = None
    for table, name in TABLES.items():
        path = table_path(dst, name)
        write_table(_table_rows(loaded, table), path)
        c = spark.read.parquet(path).groupBy("drop").count().withColumn("table_name", F.lit(table))
        counts = c if counts is None else counts.unionByName(c)
    status_df = spark.createDataFrame(status, "drop string, ok boolean")
    per_table = status_df.select(
        "drop", "ok", F.explode(F.array(*[F.lit(t) for t in TABLES])).alias("table_name")
    )
    return per_table.join(counts, ["drop", "table_name"], "left").select(
        "drop",
        "table_name",
        F.when(F.col("ok"), F.coalesce("count", F.lit(0))).cast("bigint").alias("rows"),
        F.when(F.col("ok"), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
    )


def ingest_export(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Load the drops of the workspace's ``export_files`` table into ``dst``."""
    return ingest_files(read_table(spark, root, "export_files"), dst or scratch_path(spark, "ingest"))


def check_exports(spark: SparkSession, root: str) -> DataFrame:
    """List what is wrong with the files of the workspace's ``export_files`` table; loads nothing."""
    return export_checks.check_exports(read_table(spark, root, "export_files"))


def infer_schema_of(files: DataFrame) -> DataFrame:
    """``(field, occurrences, data_type)`` over all elements of valid day files.

    ``data_type`` merges the types of the field's non-null values the way
    Spark's variant schema inference does, spelled as a table column type
    (``STRUCT<…>`` for objects).  Scalars of conflicting types (a ``ts`` that
    is text in some files and a number in others) widen to ``STRING``;
    conflicting nested values stay ``VARIANT``.  ``channel`` and ``date``,
    which the load adds, count every element.
    """
    els = ex.elements(ex.classify_paths(files).filter(F.col("kind") == ex.DAY))
    pairs = els.select(
        F.explode(F.try_variant_get("element", "$", "map<string,variant>")).alias("field", "value")
    ).filter(~F.col("field").isin("channel", "date"))
    value_type = F.schema_of_variant("value")
    nested = value_type.startswith("OBJECT") | value_type.startswith("ARRAY")
    fields = pairs.groupBy("field").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.schema_of_variant_agg(F.when(~F.is_variant_null("value"), F.col("value"))).alias("merged"),
        F.count_if(nested).alias("nested_values"),
    )
    widened = F.when((F.col("merged") == "VARIANT") & (F.col("nested_values") == 0), F.lit("STRING")).otherwise(
        F.col("merged")
    )
    fields = fields.select(
        "field", "occurrences", F.regexp_replace(widened, r"\bOBJECT<", "STRUCT<").alias("data_type")
    )
    added = els.agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.explode(F.array(F.lit("channel"), F.lit("date"))).alias("field"),
        "occurrences",
        F.lit("STRING").alias("data_type"),
    )
    return fields.unionByName(added)


def infer_export_schema(spark: SparkSession, root: str) -> DataFrame:
    return infer_schema_of(read_table(spark, root, "export_files"))


def field_samples_of(files: DataFrame, n: int = 11) -> DataFrame:
    """The first ``n`` values of every top-level field of the day files, in path and array order.

    ``channel`` and ``date`` take the path's values.  The row-number filter
    keeps at most ``n`` rows per field in each task before the shuffle; only
    values that stay become JSON text.
    """
    els = ex.elements(
        ex.classify_paths(files).filter(F.col("kind") == ex.DAY),
        keep=("path", "file_channel", "file_date"),
    )
    payload = els.select(
        "path",
        F.col("position").alias("element"),
        F.explode(F.try_variant_get("element", "$", "map<string,variant>")).alias("field", "value"),
    ).filter(~F.col("field").isin("channel", "date"))
    payload = payload.select("field", "path", "element", "value")
    added = els.select(
        "path",
        F.col("position").alias("element"),
        F.explode(
            F.array(
                F.struct(F.lit("channel").alias("field"), F.col("file_channel").cast("variant").alias("v")),
                F.struct(F.lit("date").alias("field"), F.col("file_date").cast("variant").alias("v")),
            )
        ).alias("s"),
    ).select(F.col("s.field").alias("field"), "path", "element", F.col("s.v").alias("value"))
    order = Window.partitionBy("field").orderBy("path", "element")
    return (
        payload.unionByName(added)
        .withColumn("position", F.row_number().over(order))
        .filter(F.col("position") <= n)
        .select("field", F.col("position").cast("int").alias("position"), "path", F.col("element").cast("int").alias("element"), F.to_json("value").alias("value_json"))
    )


def export_field_samples(spark: SparkSession, root: str) -> DataFrame:
    return field_samples_of(read_table(spark, root, "export_files"))


# Schema for reading a date- and channel-partitioned events table back with
# both partition values kept as text ('007' stays '007').
PARTITIONED_EVENTS_SCHEMA = (
    "ts string, user string, subtype string, text string, "
    "reactions array<struct<name:string,users:array<string>,count:bigint>>, thread_ts string, "
    "client_msg_id string, edited struct<user:string,ts:string>, bot_id string, date string, channel string"
)


def write_partitioned(
    events: DataFrame, path: str, by: tuple[str, ...] = ("date", "channel"), mode: str = "overwrite"
) -> None:
    """Write events partitioned by ``by``; with mode overwrite only the partitions present are replaced.

    One shuffle brings the rows of a table partition together.  Adaptive
    execution splits a large partition over several tasks, so a hot date or
    channel is written as several files, and merges small ones into one task.
    """
    (
        events.hint("rebalance", *by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: str = PARTITIONED_EVENTS_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def partition_events_by_date(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Write events partitioned by date and channel and count the rows read back per partition."""
    dst = dst or scratch_path(spark, "events-by-date")
    write_partitioned(read_events(spark, root), dst)
    return read_partitioned(spark, dst).groupBy("channel", "date").agg(F.count(F.lit(1)).alias("rows"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Load raw export drops into Parquet tables.")
    parser.add_argument("source", help="the exports folder holding one folder per drop")
    parser.add_argument("destination", help="workspace folder for the loaded tables")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("parley-ingest", args.master)
    ingest_files(ex.read_export_tree(spark, args.source), args.destination).orderBy("drop", "table_name").show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
