"""Running counts over an events table that grows by appended Parquet files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parley.functions.time import hour_of_day
from parley.operators.reactions import reaction_edges
from parley.schema import EVENTS


#: For the file source's ``maxFileAge``: a file that lands late is read however old its time stamp is.
ANY_AGE = "36500d"


def events_stream(
    spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` matching ``glob`` as event rows."""
    reader = spark.readStream.schema(EVENTS).option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def publish_complete(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink replacing ``table_path`` with the complete result of each batch.

    Re-running a batch after a failure writes the same complete result again,
    so the published table is always the state after some whole batch.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return sink


def run_once(query_df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "complete") -> None:
    """Run a streaming aggregation over everything available now, then stop."""
    q: StreamingQuery = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def hourly_counts(events: DataFrame) -> DataFrame:
    """Running events per UTC hour of day (null hour included); works on streams."""
    return events.groupBy(hour_of_day("ts").alias("hour")).count()


def reaction_usage(events: DataFrame) -> DataFrame:
    """Running edges per emoji; works on streams."""
    return reaction_edges(events).groupBy("reaction").count()


def stream_events_by_hour(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Update hourly counts from the files that arrived since the last run; return the published counts."""
    run_once(hourly_counts(events_stream(spark, source_dir, glob, max_files_per_trigger)), checkpoint, publish_complete(out))
    return spark.read.parquet(out)


def stream_reaction_counts(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Update emoji counts from the files that arrived since the last run; return the published counts."""
    run_once(reaction_usage(events_stream(spark, source_dir, glob, max_files_per_trigger)), checkpoint, publish_complete(out))
    return spark.read.parquet(out)
