"""Streaming loads of raw export files as they land.

The source is a landing folder that receives export files
(``exports/<drop>/<channel>/<day>.json`` and root files) over time; the
file stream source hands them over in modification-time order, with the
modification time as ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.sources import export as ex
from parley.sources.paths import relative_path
from parley.streaming.counts import ANY_AGE, publish_complete, run_once
from parley.streaming.state import previous_state, write_state

#: Files of a micro-batch.  Each batch takes seconds however small it is, so a backlog must not be cut too finely.
FILES_PER_BATCH = 10_000


def export_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """``(path, content, landed_at)`` of day files arriving under ``landing`` (the ``exports`` folder).

    The pattern also reaches channel folders whose names start with ``_``, and
    files are taken however old their time stamps are.  It names folders, as listing
    each file by itself takes far longer; JSON files beside or below the channel
    folders come along, and ``classify_paths`` tells them apart.
    """
    ex.allow_repeated_keys(spark)
    # Spark would list up to 10,000 files in a task each, which takes longer than reading them.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)
    reader = spark.readStream.format("text").option("wholetext", True).option("maxFileAge", ANY_AGE)
    reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(f"{landing.rstrip('/')}/*/*")
    return files.select(
        relative_path(F.col("_metadata.file_path"), landing).alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


STREAMED_EVENT_SCHEMA = (
    "path string, position int, channel string, date string, ts string, user string, "
    "subtype string, text string, batch_id bigint"
)
QUARANTINE_SCHEMA = "path string, landed_at timestamp, batch_id bigint"


def _append_events(events_path: str, quarantine_path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        files = ex.with_document(ex.classify_paths(batch).filter(F.col("kind") == ex.DAY)).persist()
        try:
            rows = ex.day_events(files.filter("valid").drop("elements", "valid")).select(
                "path", "position", "channel", "date", "ts", "user", "subtype", "text"
            )
            # Each batch writes its own partition; a replayed batch replaces it.
            for df, path in (
                (rows, events_path),
                (files.filter(~F.col("valid")).select("path", "landed_at"), quarantine_path),
            ):
                (
                    df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(path)
                )
        finally:
            files.unpersist()

    return sink


def stream_ingest_export(
    spark: SparkSession,
    landing: str,
    events_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Append the elements of newly landed day files to ``events_path``, quarantining malformed files.

    Progress lives in ``checkpoint``: a restart continues after the last
    committed batch, and a batch replayed after a failure overwrites its own
    output partition, so every file is loaded exactly once.
    """
    q = (
        export_stream(spark, landing, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_append_events(events_path, quarantine_path))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return spark.read.schema(STREAMED_EVENT_SCHEMA).parquet(events_path).drop("batch_id")


TOTALS_SCHEMA = "channel string, count bigint, batch_id bigint"


def _is_message(element: Column) -> Column:
    subtype = ex.field(element, "subtype")
    return subtype.isNull() | (subtype == "me_message")


def _count_messages(out: str, quarantine_path: str, totals_path: str):
    publish = publish_complete(out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = ex.with_document(ex.classify_paths(batch).filter(F.col("kind") == ex.DAY))
        # One short row a file, so that each file is read and parsed once.
        files = days.select(
            "path", "landed_at", "valid", F.col("file_channel").alias("channel"),
            F.size(F.filter("elements", _is_message)).cast("bigint").alias("count"),
        ).persist()
        try:
            (
                files.filter(~F.col("valid"))
                .select("path", "landed_at", F.lit(batch_id).cast("bigint").alias("batch_id"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(quarantine_path)
            )
            counts = files.filter("valid and count > 0").select("channel", "count")
            before = previous_state(spark, totals_path, TOTALS_SCHEMA, batch_id)
            counts = counts if before is None else counts.unionByName(before)
            write_state(counts.groupBy("channel").agg(F.sum("count").alias("count")), totals_path, batch_id)
        finally:
            files.unpersist()
        totals = previous_state(spark, totals_path, TOTALS_SCHEMA, batch_id + 1)
        # Without any message so far there is no version yet.
        publish(spark.createDataFrame([], "channel string, count bigint") if totals is None else totals, batch_id)

    return sink


def stream_messages_by_channel(
    spark: SparkSession,
    landing: str,
    out: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Running text-message counts per channel directory from landed day files.

    Each file is read once, both for the counts and for the quarantine of malformed
    files; progress and totals so far lie in ``checkpoint``.
    A message is an element whose subtype is absent, null or ``me_message``.
    """
    files = export_stream(spark, landing, max_files_per_trigger)
    sink = _count_messages(out, quarantine_path, f"{checkpoint}/totals")
    run_once(files, f"{checkpoint}/files", sink, mode="append")
    return spark.read.parquet(out)


def main(argv: list[str] | None = None) -> int:
    """Load newly landed export files once, e.g. from a scheduler: ``python -m parley.streaming.exports``."""
    import argparse

    from parley.session import build_session

    parser = argparse.ArgumentParser(description="Load newly landed export day files into an events table.")
    parser.add_argument("landing", help="the landing exports/ folder")
    parser.add_argument("events", help="events table to append to")
    parser.add_argument("quarantine", help="table listing malformed files")
    parser.add_argument("checkpoint", help="stream progress folder; keep it between runs")
    parser.add_argument("--max-files-per-trigger", type=int, default=FILES_PER_BATCH)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("parley-stream-ingest", args.master)
    loaded = stream_ingest_export(
        spark, args.landing, args.events, args.quarantine, args.checkpoint, args.max_files_per_trigger
    )
    print(f"events table now holds {loaded.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
