"""The published snippet predictions: UTF-8 JSON objects ``{language, value}``.

Predictions are written as distributed JSON Lines (one file per task, no
collection on the driver).  The reader also accepts a single JSON array of
such objects, the older published form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREDICTION_SCHEMA = "language string, value string"


def row_json(*cols: str) -> F.Column:
    """One JSON object per row with the given columns."""
    return F.to_json(F.struct(*cols))


def write_predictions(predictions: DataFrame, path: str, mode: str = "errorifexists") -> None:
    predictions.select("language", "value").write.mode(mode).option("encoding", "UTF-8").json(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions back from JSON Lines files or one JSON array file."""
    first = spark.read.text(path).filter(F.trim("value") != "").limit(1).collect()
    is_array = bool(first) and first[0]["value"].lstrip().startswith("[")
    reader = spark.read.schema(PREDICTION_SCHEMA).option("encoding", "UTF-8")
    if is_array:
        reader = reader.option("multiLine", True)
    return reader.json(path)
