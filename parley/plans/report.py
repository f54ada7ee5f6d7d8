"""The workspace summary report and its incrementally maintained day summaries.

The report has four sections, each ranked by ``position`` from 1:

* ``totals``: events and users;
* ``channels``: the 20 channels with most text messages;
* ``authors``: the 20 known authors with most text messages, with names;
* ``hours``: events per UTC hour of day, null hour first.

Command line::

    python -m parley.plans.report <workspace folder> [--model <saved model>]

prints the sections (plus predicted snippet languages when a model is given).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.time import hour_of_day
from parley.operators.activity import with_user_name
from parley.session import build_session, scratch_path
from parley.sources.tables import read_events, read_users

REPORT_SCHEMA = "section string, position int, key string, name string, count bigint"
TOP = 20


def _ranked(counts: DataFrame, section: str, key: str, name: str | None = None) -> DataFrame:
    order = Window.orderBy(F.desc("count"), F.col(key))
    return counts.select(
        F.lit(section).alias("section"),
        F.row_number().over(order).cast("int").alias("position"),
        F.col(key).cast("string").alias("key"),
        (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
        F.col("count").cast("bigint").alias("count"),
    ).filter(F.col("position") <= TOP)


def report_from_counts(
    events_total: DataFrame,
    users: DataFrame,
    channel_messages: DataFrame,
    author_messages: DataFrame,
    hour_events: DataFrame,
) -> DataFrame:
    """Assemble the sections from per-key counts.

    The top-20 windows have no partition key, but they rank one row per
    channel or author and Spark keeps only the top rows of each task before
    the single-task merge.
    """
    totals = events_total.select(
        F.lit("totals").alias("section"),
        F.lit(1).alias("position"),
        F.lit("events").alias("key"),
        F.lit(None).cast("string").alias("name"),
        F.col("count").cast("bigint").alias("count"),
    ).unionByName(
        users.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit("totals").alias("section"),
            F.lit(2).alias("position"),
            F.lit("users").alias("key"),
            F.lit(None).cast("string").alias("name"),
            F.col("count").cast("bigint").alias("count"),
        )
    )
    channels = _ranked(channel_messages, "channels", "channel")
    authors = _ranked(with_user_name(author_messages, users, "user"), "authors", "user", "name")
    hours = hour_events.select(
        F.lit("hours").alias("section"),
        F.row_number().over(Window.orderBy(F.asc_nulls_first("hour"))).cast("int").alias("position"),
        F.col("hour").cast("string").alias("key"),
        F.lit(None).cast("string").alias("name"),
        F.col("count").cast("bigint").alias("count"),
    )
    return totals.unionByName(channels).unionByName(authors).unionByName(hours)


def workspace_report_of(events: DataFrame, users: DataFrame, tz: str = "UTC") -> DataFrame:
    """The report over an events table, sharing one narrow projection of it (hours in ``tz``)."""
    slim = events.select(
        "channel", "user", F.col("subtype").isNull() | (F.col("subtype") == "me_message"), hour_of_day("ts", tz)
    ).toDF("channel", "user", "is_message", "hour")
    messages = slim.filter("is_message")
    return report_from_counts(
        slim.agg(F.count(F.lit(1)).alias("count")),
        users,
        messages.groupBy("channel").count(),
        messages.filter(F.col("user").isNotNull()).groupBy("user").count(),
        slim.groupBy("hour").count(),
    )


def run_report(
    events: DataFrame, users: DataFrame, out: str, predictions: DataFrame | None = None, tz: str = "UTC"
) -> DataFrame:
    """Compute the report over one cached projection of events, write it to ``out``, read it back.

    With ``predictions`` a ``languages`` section (snippets per predicted
    language) is added.
    """
    slim = events.select("channel", "user", "subtype", "ts").persist()
    try:
        report = workspace_report_of(slim, users, tz)
        if predictions is not None:
            report = report.unionByName(
                _ranked(predictions.groupBy("language").count(), "languages", "language")
            )
        report.coalesce(1).write.mode("overwrite").parquet(out)
    finally:
        slim.unpersist()
    return events.sparkSession.read.parquet(out)


def workspace_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_report(read_events(spark, root), read_users(spark, root), out or scratch_path(spark, "report"))


# Per channel-day partial counts from which the report can be re-derived.
# metric: events (key null), messages (key null), author (key user id),
# hour (key hour text, null for no time).
def day_summaries(events: DataFrame) -> DataFrame:
    """Partial counts per (date, channel), the unit a reload replaces."""
    is_msg = F.col("subtype").isNull() | (F.col("subtype") == "me_message")
    rows = events.select(
        "date",
        "channel",
        F.explode(
            F.array(
                F.struct(F.lit("events").alias("metric"), F.lit(None).cast("string").alias("key")),
                F.when(is_msg, F.struct(F.lit("messages").alias("metric"), F.lit(None).cast("string").alias("key"))),
                F.when(
                    is_msg & F.col("user").isNotNull(),
                    F.struct(F.lit("author").alias("metric"), F.col("user").alias("key")),
                ),
                F.struct(F.lit("hour").alias("metric"), hour_of_day("ts").cast("string").alias("key")),
            )
        ).alias("m"),
    ).filter(F.col("m").isNotNull())
    return rows.groupBy("date", "channel", F.col("m.metric").alias("metric"), F.col("m.key").alias("key")).agg(
        F.count(F.lit(1)).alias("count")
    ).select("channel", "metric", "key", "count", "date")


def over_all_dates(summaries: DataFrame) -> DataFrame:
    """Day summaries added up over their dates, which the report does not tell apart."""
    return summaries.groupBy("channel", "metric", "key").agg(F.sum("count").alias("count"))


def report_from_summaries(summaries: DataFrame, users: DataFrame) -> DataFrame:
    def total(metric: str, key: str | None = None) -> DataFrame:
        rows = summaries.filter(F.col("metric") == metric)
        if key is None:
            return rows.agg(F.sum("count").alias("count"))
        return rows.groupBy(F.col("key").alias(key)).agg(F.sum("count").alias("count"))

    return report_from_counts(
        total("events").select(F.coalesce("count", F.lit(0)).alias("count")),
        users,
        summaries.filter(F.col("metric") == "messages").groupBy("channel").agg(F.sum("count").alias("count")),
        total("author", "user"),
        total("hour", "hour").withColumn("hour", F.col("hour").cast("int")),
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Print the workspace summary report.")
    parser.add_argument("workspace", help="folder holding chat_events.parquet and chat_users.parquet")
    parser.add_argument(
        "--model", default=None, help="a saved classifier (default: <workspace>/model if present); adds predicted languages"
    )
    parser.add_argument("--out", default=None, help="where to write the report table")
    parser.add_argument("--tz", default="UTC", help="time zone of the hourly profile")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("parley-report", args.master)
    events, users = read_events(spark, args.workspace), read_users(spark, args.workspace)
    from parley.operators import classifier as clf
    from parley.operators.snippets import code_snippets

    predictions = None
    model = None
    if args.model:
        model = clf.load(spark, args.model)
    else:
        try:
            model = clf.load(spark, args.workspace.rstrip("/") + "/model")
        except FileNotFoundError:  # no saved model in the workspace: report without languages
            model = None
    if model is not None:
        predictions = clf.predict(model, code_snippets(events).select(F.col("code").alias("value")))
    report = run_report(events, users, args.out or scratch_path(spark, "report"), predictions, args.tz)
    report.orderBy("section", "position").show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
