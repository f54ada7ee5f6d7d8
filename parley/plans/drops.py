"""Reports and snippet languages of freshly loaded export drops.

Command line::

    python -m parley.plans.drops <exports folder> <workspace folder> [--model <saved model>]

loads every drop into the workspace's tables, replacing those of an earlier
load, and prints each drop's report from the written tables.  With a saved
model, which is only loaded and never trained here, it also publishes the
languages of the drops' code snippets.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.time import hour_of_day
from parley.operators import classifier as clf
from parley.operators.activity import text_messages
from parley.operators.snippets import code_snippets
from parley.plans.ingest import ingest_files
from parley.plans.report import TOP
from parley.session import build_session, scratch_path
from parley.sources.export import read_export_tree
from parley.sources.tables import read_events, read_table, read_users


def _section(counts: DataFrame, section: str, key: str, order: list, name: F.Column | None = None) -> DataFrame:
    return counts.select(
        "drop",
        F.lit(section).alias("section"),
        F.row_number().over(Window.partitionBy("drop").orderBy(*order)).alias("position"),
        F.col(key).cast("string").alias("key"),
        (F.lit(None).cast("string") if name is None else name).alias("name"),
        F.col("count").cast("bigint").alias("count"),
    )


def drop_reports(loads: DataFrame, events: DataFrame, users: DataFrame) -> DataFrame:
    """The sections of the workspace report for each loaded drop: drop, section, position, key, name, count.

    ``loads`` is the rows loaded per drop and table; ``events`` and ``users``
    are the tables written.  The last of a drop's user entries of one id gives
    the name.
    """
    totals = loads.filter("status = 'loaded' and table_name in ('events', 'users')").withColumnRenamed("rows", "count")
    messages = text_messages(events)
    names = users.filter("id is not null").groupBy("drop", F.col("id").alias("user")).agg(F.max_by("name", "position").alias("name"))
    authors = messages.groupBy("drop", "user").count().join(names, ["drop", "user"])
    largest = lambda key: [F.desc("count"), F.col(key)]
    return (
        _section(totals, "totals", "table_name", [F.col("table_name")])
        .union(_section(messages.groupBy("drop", "channel").count(), "channels", "channel", largest("channel")).filter(F.col("position") <= TOP))
        .union(_section(authors, "authors", "user", largest("user"), F.col("name")).filter(F.col("position") <= TOP))
        .union(_section(events.groupBy("drop", hour_of_day("ts").alias("hour")).count(), "hours", "hour", [F.asc_nulls_first("hour")]))
    )


def load_and_report(files: DataFrame, workspace: str) -> DataFrame:
    """Load the drops of ``files`` into ``workspace`` and report on the written tables."""
    spark = files.sparkSession
    loads = ingest_files(files, workspace)
    return drop_reports(loads, read_events(spark, workspace), read_users(spark, workspace))


def export_report(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Load and report on the drops of the ``export_files`` table."""
    return load_and_report(read_table(spark, root, "export_files"), workspace or scratch_path(spark, "workspace"))


def publish_snippet_languages(events: DataFrame, model_path: str, out: str) -> DataFrame:
    """Label the code snippets of loaded ``events`` with a saved model: drop, channel, date, language, value.

    Below ``out`` it writes the labelled ``snippets``, each drop's
    ``predictions`` as JSON with language and value, and ``language_counts``.
    Without a saved model it raises FileNotFoundError and publishes nothing.
    """
    spark = events.sparkSession
    model = clf.load(spark, model_path)
    columns = ("drop", "channel", "date")
    snippets = code_snippets(events, keep=columns).select(*columns, F.col("code").alias("value"))
    clf.predict(model, snippets).select(*columns, "language", "value").write.parquet(f"{out}/snippets")
    labelled = spark.read.parquet(f"{out}/snippets")
    labelled.select("drop", "language", "value").write.partitionBy("drop").option("encoding", "UTF-8").json(f"{out}/predictions")
    labelled.groupBy("drop", "language").count().write.parquet(f"{out}/language_counts")
    return labelled


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Load export drops and report on each.")
    parser.add_argument("source", help="the exports folder holding one folder per drop")
    parser.add_argument("workspace", help="workspace folder for the loaded tables")
    parser.add_argument("--model", default=None, help="a saved classifier; adds snippet counts per language")
    parser.add_argument("--out", default=None, help="where to publish the snippets' languages")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("parley-drops", args.master)
    load_and_report(read_export_tree(spark, args.source), args.workspace).orderBy("drop", "section", "position").show(1000, truncate=False)
    if args.model:
        out = args.out or scratch_path(spark, "snippet-languages")
        publish_snippet_languages(read_events(spark, args.workspace), args.model, out)
        spark.read.parquet(f"{out}/language_counts").orderBy("drop", F.desc("count"), "language").show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
