"""Removal of lines that follow a template recurring across documents.

Lines are parsed by a log-template tree of fixed depth (He et al., "Drain: An
Online Log Parsing Approach with Fixed Depth Tree", ICWS 2017).  Words with
digits count as variable fields.  A line's leaf is given by its number of words
and its leading words.  A leaf's first line is a template; a line that agrees
with it in most stretches of words follows it, with the differing stretches as
variable fields.  The leaf's other lines are parted by one more step of the tree: lines that agree
in most stretches have one of three bands of stretches in common, and
the first line of a band is a template, too.  A line that follows none is a template of its own.  In lines with
fewer words than stretches, the leading words, equal in a whole leaf, don't count.

A template found in several documents is boilerplate.  Its lines stay in the
first of these documents, so that no content vanishes from the corpus, and are
dropped from the others.

Everything is a DataFrame expression.  What is shuffled for the templates are
hashes of a fixed size, whatever the length of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.tables import documents, staged

LEADING_WORDS = 3
#: Stretches of words into which a line is cut to compare it with a template.
STRETCHES = 8
#: Bands of stretches; lines that differ in fewer stretches than there are bands have one in common.
BANDS = 3


def _words(line: Column) -> Column:
    """The line's words; a word with a digit is a variable field."""
    fields = F.when(
        line.rlike("[0-9]"), F.regexp_replace(line, r"[^\x20\x09-\x0D]*[0-9][^\x20\x09-\x0D]*", "<*>")
    ).otherwise(line)
    return F.array_remove(F.split(F.translate(fields, "\t\r\f\x0b", "    "), " "), "")


def _stretches(words: Column, n: Column) -> Column:
    cut = lambda i: F.floor(n * i / STRETCHES).cast("int")
    return F.array(*(F.hash(F.slice(words, cut(i) + 1, cut(i + 1) - cut(i))) for i in range(STRETCHES)))


def line_paths(rows: DataFrame, min_words: int) -> DataFrame:
    """For each line of ``rows`` (key, place, text) with ``min_words`` or more: its leaf, number of words and stretches."""
    lines = rows.select("key", "place", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    words = lines.select("key", "place", "line", _words(F.col("content")).alias("words")).withColumn("n", F.size("words"))
    return words.filter(F.col("n") >= min_words).select(
        "key",
        "place",
        "line",
        F.xxhash64("n", F.slice("words", 1, LEADING_WORDS)).alias("leaf"),
        "n",
        _stretches(F.col("words"), F.col("n")).alias("stretches"),
    )


def _agree(template: Column | str, agreement: int) -> Column:
    """Whether a line (n, stretches) follows ``template``."""
    equal = sum((F.get("stretches", F.lit(i)) == F.get(template, F.lit(i))).cast("int") for i in range(STRETCHES))
    # A short line has empty stretches, which are always equal; of its words after the leading ones, the same share must agree.
    differing = F.when(F.col("n") < STRETCHES, F.floor((F.col("n") - LEADING_WORDS) * (STRETCHES - agreement) / STRETCHES))
    return STRETCHES - equal <= F.coalesce(differing, F.lit(STRETCHES - agreement))


def further_templates(lines: DataFrame, agreement: int) -> DataFrame:
    """``leaf``, ``stretches`` and the ``template`` they follow, for lines that don't follow their leaf's first one.

    Lines of equal stretches are summed up first.  Of a band's lines, only the first can be a template.
    """
    patterns = lines.groupBy("leaf", "n", "stretches").agg(
        F.min(F.struct("place", "line")).alias("at"), F.min("place").alias("low"), F.max("place").alias("high")
    )
    size = -(-STRETCHES // BANDS)
    bands = patterns.select(
        "*", F.explode(F.array(*(F.xxhash64("leaf", F.lit(b), F.slice("stretches", b * size + 1, size)) for b in range(BANDS)))).alias("band")
    )
    first = (
        bands.groupBy("band").agg(F.min(F.struct("at", "stretches")).alias("first"), F.min("low").alias("low"), F.max("high").alias("high"))
        .filter("low < high").select("band", "first")
    )
    followed = staged(
        bands.join(first, "band").filter(_agree("first.stretches", agreement)).groupBy("leaf", "stretches").agg(F.min("first").alias("first"))
        .select("leaf", "stretches", F.col("first.stretches").alias("template")),
        "further-templates",
    )
    # A template may itself follow an earlier one, which then stands for both.
    earlier = followed.select("leaf", F.col("stretches").alias("template"), F.col("template").alias("earlier"))
    return followed.join(earlier, ["leaf", "template"], "left").select("leaf", "stretches", F.coalesce("earlier", "template").alias("template"))


def recurring_lines(rows: DataFrame, min_documents: int, min_words: int, agreement: int) -> DataFrame:
    """``key`` and ``lines``, the places of the lines to drop, for each row with any."""
    paths = staged(line_paths(rows, min_words), "line-paths")
    leaves = staged(
        paths.groupBy("leaf").agg(F.min("place").alias("low"), F.max("place").alias("high")).filter("low < high").select("leaf"),
        "recurring-leaves",
    )
    paths = staged(paths.join(leaves, "leaf"), "recurring-paths")
    first = staged(
        paths.groupBy("leaf").agg(F.min(F.struct("place", "line", "stretches")).alias("first")).select("leaf", F.col("first.stretches").alias("template")),
        "templates",
    )
    judged = staged(
        paths.join(first, "leaf").withColumn("template", F.when(_agree("template", agreement), F.col("template"))), "judged-lines"
    )
    others = judged.filter("template is null").drop("template")
    others = others.join(further_templates(others, agreement), ["leaf", "stretches"], "left")
    found = staged(
        judged.filter("template is not null").unionByName(others)
        .select("key", "place", "line", F.xxhash64("leaf", F.coalesce("template", "stretches")).alias("template")),
        "template-lines",
    )
    common = staged(
        found.groupBy("template", "place").agg(F.lit(1).alias("one"))
        .groupBy("template").agg(F.count("one").alias("n"), F.min("place").alias("first"))
        .filter(F.col("n") >= min_documents),
        "recurring-templates",
    )
    dropped = found.join(common, "template").filter("place > first")
    return dropped.groupBy("key").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 3, min_words: int = 3, agreement: int = 6
) -> DataFrame:
    """``docs`` with recurring lines cut out of ``text``, and ``lines_dropped`` and ``share_dropped`` (of characters).

    ``min_documents`` documents make a template recurring; shorter lines than
    ``min_words`` are no templates; a line follows a template when
    ``agreement`` of its ``STRETCHES`` stretches are equal, or in a shorter line
    that share of the words after the leading ones.  Null and empty
    texts have no lines and stay as they are.  Rows without an id come last in the order of
    documents, and count as one.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    key = F.xxhash64(place, "text")
    rows = docs.select(key.alias("key"), place.alias("place"), "text").filter("text != ''")
    cuts = staged(recurring_lines(rows, min_documents, min_words, agreement), "recurring-lines")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_lines")
    text = F.array_join(F.transform(kept, lambda i: F.get("_all", i)), "\n")
    return (
        docs.withColumn("_key", key)
        # A merge join at every size: the cuts grow with the documents.
        .join(cuts.select(F.col("key").alias("_key"), F.col("lines").alias("_lines")).hint("merge"), "_key", "left")
        .withColumn("_all", F.when(F.col("_lines").isNotNull(), lines))
        .withColumn("_new", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(text))
        .select(
            *(F.col("_new").alias("text") if c == "text" else F.col(c) for c in docs.columns),
            F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).alias("lines_dropped"),
            F.when(F.length("text") > 0, 1 - F.length("_new") / F.length("text")).otherwise(0.0).alias("share_dropped"),
        )
    )


def drop_boilerplate(docs: DataFrame, most: float = 0.8) -> DataFrame:
    """``docs`` without recurring lines, ``n_chars`` counted anew.

    A document of which more than ``most`` recurs is a copy or a mere notice, and goes whole.
    """
    clean = drop_recurring_lines(docs).filter(F.col("share_dropped") <= most)
    length = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that recur across documents."""
    return drop_recurring_lines(documents(spark, root)).select("doc_id", "lines_dropped", "share_dropped", "text")
