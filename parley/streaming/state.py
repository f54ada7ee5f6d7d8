"""Small tables that a stream keeps between its batches.

Even and odd batches write two slots in turn.  A batch that is repeated after a failure
reads the slot of the batch before it and rewrites its own, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_state(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the older of the two versions under ``path``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .withColumn("slot", F.lit(batch_id % 2))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(path)
    )


def previous_state(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame | None:
    """The latest version written before ``batch_id``; ``schema`` includes ``batch_id``."""
    try:
        versions = spark.read.schema(f"{schema}, slot int").parquet(path).filter(F.col("batch_id") < batch_id).drop("slot")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":  # nothing written yet
            return None
        raise
    last = versions.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return versions.filter(F.col("batch_id") == last).drop("batch_id")
