"""Reading the corpus tables and staging intermediate results.

Intermediate tables are written as Parquet below the session's shared
checkpoint folder and read back: that cuts the lineage, so a lost executor
repeats one step and not the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.session import scratch_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The table ``documents`` (doc_id, text, lang, source, n_chars) of a folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two columns, ``doc_id`` (long) and ``text`` as UTF-8 bytes, whatever else ``docs`` holds."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")
    )


def likely_sampled(docs: DataFrame, rows: int, seed: int) -> DataFrame:
    """The rows of ``docs`` (doc_id, ...) of smallest hash ``order``, some more than ``rows`` of them; null ids are left out.

    ``ORDER BY order LIMIT rows`` then gives an even sample, whatever the order of the table.
    """
    known = docs.filter("doc_id is not null").withColumn("order", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)))
    share = min(1.0, (1.1 * rows + 100) / max(known.count(), 1))
    return known.filter(F.col("order") < int(share * (1 << 40)))
