"""The labelled training corpus: one example per line of each file.

A corpus is a tree ``training_data/<language>/<file>`` (files may sit one
directory deeper).  It can come as a table of ``(path, content)`` rows or
as a real folder read with Spark's whole-text file source.  Files whose
name starts with ``_`` or ``.`` are skipped, as Spark's file sources do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import split_lines
from parley.schema import require_columns
from parley.sources.paths import relative_path

CORPUS_PREFIX = "training_data/"


def read_corpus_dir(spark: SparkSession, root: str) -> DataFrame:
    """``(path, content)`` of every file under ``root``, with paths as ``training_data/…``.

    ``root`` is the folder holding the language folders; each file is read
    whole by one task.
    """
    # The pattern also reaches language folders whose names start with "_".
    files = spark.read.option("recursiveFileLookup", True).text(f"{root.rstrip('/')}/*", wholetext=True)
    rel = relative_path(F.col("_metadata.file_path"), root.rstrip("/") + "/.")
    return files.select(F.concat(F.lit(CORPUS_PREFIX), rel).alias("path"), F.col("value").alias("content"))


def union_corpora(corpora: dict[str, DataFrame], column: str = "value") -> DataFrame:
    """Tag each language's lines with its name and concatenate them, duplicates kept."""
    tagged = [df.select(F.lit(language).alias("language"), F.col(column).alias("value")) for language, df in corpora.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def corpus_files_kept(corpus_files: DataFrame, prefix: str = CORPUS_PREFIX) -> DataFrame:
    """Corpus files under ``prefix`` with a language folder, hidden names skipped."""
    require_columns(corpus_files, "path", "content")
    name = F.element_at(F.split("path", "/"), -1)
    return corpus_files.filter(
        F.col("path").startswith(prefix)
        & (F.size(F.split(F.substring(F.col("path"), len(prefix) + 1, 1 << 30), "/")) >= 2)
        & ~name.startswith("_")
        & ~name.startswith(".")
    ).withColumn("language", F.split(F.substring(F.col("path"), len(prefix) + 1, 1 << 30), "/")[0])


def corpus_lines(corpus_files: DataFrame, prefix: str = CORPUS_PREFIX) -> DataFrame:
    """``(language, path, line_no, value)``: every line, blank ones included, untrimmed."""
    return corpus_files_kept(corpus_files, prefix).select(
        "language", "path", F.posexplode(split_lines("content")).alias("pos", "value")
    ).select("language", "path", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


# The same lines in DuckDB: split at LF, CRLF or CR after dropping one final terminator.
_LINES = (
    "(SELECT split_part(path, '/', 2) AS language, path, "
    "CASE WHEN content = '' THEN []::VARCHAR[] ELSE regexp_split_to_array("
    "regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END AS lines "
    "FROM corpus_files WHERE starts_with(path, 'training_data/') "
    "AND len(string_split(path, '/')) >= 3 AND NOT regexp_matches(path, '/[_.][^/]*$'))"
)
READ_LABELED_CORPUS_SQL = (
    "SELECT language, path, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, "
    f"unnest(lines) AS value FROM {_LINES}"
)
LABEL_DICTIONARY_SQL = (
    "SELECT language, CAST(row_number() OVER (ORDER BY language) - 1 AS INTEGER) AS label "
    f"FROM (SELECT DISTINCT language FROM ({READ_LABELED_CORPUS_SQL}))"
)
CORPUS_STATS_SQL = (
    "SELECT language, count(*) AS files, CAST(sum(len(lines)) AS BIGINT) AS lines, "
    "CAST(sum(len(list_filter(lines, lambda x: regexp_full_match(x, '\\s*')))) AS BIGINT) AS blank_lines "
    f"FROM {_LINES} GROUP BY language"
)
