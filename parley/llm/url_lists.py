"""URL filtering by the lists that were in force when a page was fetched.

Blocklists change: a host is listed, taken off, listed again.  Judging old
captures by today's list drops pages that were fine and keeps pages that were
not.  So the dated entries become intervals of validity, and each capture
meets the entries of its host, and of the domains above it, as of its fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.tables import staged


def list_intervals(entries: DataFrame) -> DataFrame:
    """``entries`` (host, category, listed_on, action) as intervals: host, category, valid_from, valid_to.

    ``action`` is 'add' or 'remove'.  An entry holds from its day on, until the
    day it is removed (null: still listed); the removal wins over an addition
    of the same day.  Rows without a host, category or day are ignored.
    """
    days = (
        entries.filter("host is not null and category is not null and listed_on is not null and action in ('add', 'remove')")
        # One row a day bounds what the window below sees of any one host.
        .groupBy(_host_name(F.col("host")).alias("host"), "category", F.col("listed_on").cast("date").alias("day"))
        .agg(F.bool_and(F.col("action") == "add").alias("listed"))
    )
    history = Window.partitionBy("host", "category").orderBy("day")
    return (
        days.withColumn("before", F.lag("listed", 1, False).over(history))
        .filter("listed != before")
        .withColumn("valid_to", F.lead("day").over(history))
        .filter("listed")
        .select("host", "category", F.col("day").alias("valid_from"), "valid_to")
    )


def _host_name(host: Column) -> Column:
    return F.rtrim(F.lower(host), F.lit("."))


def _domains(host: Column) -> Column:
    """A host and the domains above it: a.b.c gives a.b.c, b.c and c."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with url and fetched_at) and for each the list ``categories`` in force and ``blocked``.

    A URL without a readable host, or a capture without a time, meets no entry.
    Lists are matched to the distinct hosts first, so that a host with very
    many captures costs one row there, and one plain join here.
    """
    own = captures.withColumn("_host", _host_name(F.try_parse_url("url", F.lit("HOST"))))
    hosts = own.select("_host").filter("_host is not null").distinct().withColumn("host", F.explode(_domains(F.col("_host"))))
    listed = staged(
        hosts.join(list_intervals(entries), "host").groupBy("_host")
        .agg(F.collect_list(F.struct("category", "valid_from", "valid_to")).alias("_intervals")),
        "listed-hosts",
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))  # in UTC, whatever the session's zone
    active = F.filter("_intervals", lambda x: (x["valid_from"] <= day) & (x["valid_to"].isNull() | (day < x["valid_to"])))
    found = F.array_sort(F.array_distinct(F.transform(active, lambda x: x["category"])))
    return (
        own.join(listed, "_host", "left")
        .withColumn("categories", F.coalesce(found, F.array().cast("array<string>")))
        .withColumn("blocked", F.size("categories") > 0)
        .drop("_host", "_intervals")
    )
