"""Per-channel counts in one-hour event-time windows from landing export files.

Day files arrive in batches of equal ``landed_at``.  The watermark of a
batch is the largest event time of all earlier batches minus a delay (48
hours); an element earlier than its batch's watermark is late and dropped.
This is applied per ``landed_at`` group inside each micro-batch, so the
result does not depend on how the stream source cuts micro-batches.

State between micro-batches (the arrival bookkeeping and the still-open
windows) is kept under ``state`` in two slots, which even and odd batches
write in turn; a replayed micro-batch reads the slot of the batch before it
and rewrites its own, so restarts are exact and the state stays small.
A window is emitted to ``out`` once its end is at or before the lowest
watermark any later element can get, i.e. once it can no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.time import epoch_micros
from parley.sources import export as ex
from parley.streaming.exports import FILES_PER_BATCH, export_stream
from parley.streaming.state import previous_state as _previous
from parley.streaming.state import write_state as _write_state

HOUR_US = 3_600_000_000
DELAY_US = 48 * HOUR_US

META_SCHEMA = "last_landed_us bigint, max_before_us bigint, max_last_us bigint, batch_id bigint"
WINDOW_SCHEMA = "channel string, window_us bigint, count bigint, batch_id bigint"


def _write_version(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _max(a, b):
    return b if a is None else a if b is None else max(a, b)


def _windows_sink(out: str, state: str, delay_us: int):
    meta_path, open_path = f"{state}/meta", f"{state}/windows"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = ex.classify_paths(batch).filter(F.col("kind") == ex.DAY)
        els = ex.elements(days, keep=("file_channel", "landed_at")).select(
            F.col("file_channel").alias("channel"),
            F.unix_micros("landed_at").alias("landed_us"),
            epoch_micros(ex.ts_text(F.col("element"))).alias("event_us"),
        ).filter(F.col("event_us").isNotNull()).persist()
        try:
            prev_meta = _previous(spark, meta_path, META_SCHEMA, batch_id)
            m = prev_meta.first() if prev_meta is not None else None
            last, before, last_max = (m["last_landed_us"], m["max_before_us"], m["max_last_us"]) if m else (None, None, None)
            # One row per landed_at group of this micro-batch: a few numbers for each of its files at most.
            groups = els.groupBy("landed_us").agg(F.max("event_us").alias("mx")).orderBy("landed_us").collect()
            marks = []
            for g in groups:
                if last is None or g["landed_us"] > last:
                    before, last, last_max = _max(before, last_max), g["landed_us"], None
                marks.append((g["landed_us"], None if before is None else before - delay_us))
                last_max = _max(last_max, g["mx"])
            mark_df = spark.createDataFrame(marks, "landed_us bigint, watermark_us bigint")
            kept = els.join(mark_df, "landed_us").filter(
                F.col("watermark_us").isNull() | (F.col("event_us") >= F.col("watermark_us"))
            )
            fresh = kept.groupBy("channel", (F.floor(F.col("event_us") / HOUR_US) * HOUR_US).alias("window_us")).count()
            prev_open = _previous(spark, open_path, WINDOW_SCHEMA, batch_id)
            merged = fresh if prev_open is None else fresh.unionByName(prev_open)
            merged = merged.groupBy("channel", "window_us").agg(F.sum("count").alias("count"))
            # The lowest watermark a later element can still get.
            floor_us = None if before is None else before - delay_us
            final = F.lit(False) if floor_us is None else (F.col("window_us") + HOUR_US <= floor_us)
            merged = merged.withColumn("final", final).persist()
            _write_version(merged.filter("final").drop("final"), out, batch_id)
            _write_state(merged.filter(~F.col("final")).drop("final"), open_path, batch_id)
            meta = spark.createDataFrame([(last, before, last_max)], "last_landed_us bigint, max_before_us bigint, max_last_us bigint")
            _write_state(meta, meta_path, batch_id)
            merged.unpersist()
        finally:
            els.unpersist()

    return sink


def stream_hourly_windows(
    spark: SparkSession,
    landing: str,
    out: str,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    delay_us: int = DELAY_US,
) -> DataFrame:
    """Run over the files landed so far; return emitted windows plus those still open.

    Columns: ``channel``, ``window_start`` (timestamp), ``count``.
    """
    q = (
        export_stream(spark, landing, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_windows_sink(out, state, delay_us))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    emitted = spark.read.schema(WINDOW_SCHEMA).parquet(out).drop("batch_id")
    latest_open = _previous(spark, f"{state}/windows", WINDOW_SCHEMA, 1 << 62)
    result = emitted if latest_open is None else emitted.unionByName(latest_open)
    return result.select("channel", F.timestamp_micros("window_us").alias("window_start"), "count")
