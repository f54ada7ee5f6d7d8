"""What is wrong with raw export files, listed before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.time import EPOCH_PATTERN
from parley.sources import export as ex


def _finding(problem: str, elements: Column, user: Column | None = None) -> Column:
    return F.struct(
        F.lit(problem).alias("problem"),
        elements.cast("bigint").alias("elements"),
        (F.lit(None).cast("string") if user is None else user).alias("user"),
    )


def check_exports(files: DataFrame) -> DataFrame:
    """``(drop, path, problem, elements)``: one row per file and kind of problem, none for clean files.

    ``invalid`` files are not one JSON array, and make their drop's load fail.
    Other problems count elements: ``not_object``; in day files also
    ``no_time``, ``repeated`` times, and an ``unknown_user`` that the drop's
    user list lacks.  Each file is parsed once; authors are counted per file
    before they are looked up.
    """
    parsed = ex.with_document(ex.classify_paths(files).filter(F.col("kind").isin(ex.DAY, ex.USERS_FILE, ex.CHANNELS_FILE)))
    is_object = lambda x: F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False))
    objects = parsed.select("drop", "path", "kind", "valid", "elements", F.filter("elements", is_object).alias("objects"))
    times = F.filter(F.transform("objects", ex.ts_text), lambda t: F.coalesce(t.rlike(EPOCH_PATTERN), F.lit(False)))
    authors = F.filter(F.transform("objects", lambda x: ex.field(x, "user")), lambda u: u.isNotNull())
    of_any = F.array(_finding("not_object", F.size("elements") - F.size("objects")))
    of_days = F.concat(
        F.array(
            _finding("no_time", F.size("objects") - F.size("times")),
            _finding("repeated", F.size("times") - F.size(F.array_distinct("times"))),
        ),
        F.transform(authors, lambda u: _finding("unknown_user", F.lit(1), u)),
    )
    findings = (
        F.when(~F.col("valid"), F.array(_finding("invalid", F.lit(None))))
        .when(F.col("kind") == ex.DAY, F.concat(of_any, of_days))
        .otherwise(of_any)
    )
    found = (
        objects.withColumn("times", times).select("drop", "path", F.inline(findings))
        .filter("elements > 0 or elements is null")
        .groupBy("drop", "path", "problem", "user").agg(F.sum("elements").alias("elements"))
    )
    known = (
        objects.filter(F.col("kind") == ex.USERS_FILE)
        .select("drop", F.explode("objects").alias("object"))
        .select("drop", ex.field(F.col("object"), "id").alias("user")).dropna().distinct()
    )
    return found.join(known, ["drop", "user"], "left_anti").groupBy("drop", "path", "problem").agg(
        F.sum("elements").alias("elements")
    )
