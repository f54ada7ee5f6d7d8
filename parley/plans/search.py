"""Building and asking the archive's word index.

Command line::

    python -m parley.plans.search build <workspace folder> <index folder>
    python -m parley.plans.search find <index folder> <words>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from parley.operators import search
from parley.operators.archive import readable_archive
from parley.session import build_session, scratch_path
from parley.sources.tables import read_events, read_users


def search_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Index every readable message under ``out`` and return the index as written."""
    out, staged = out or scratch_path(spark, "search-index"), scratch_path(spark, "message-words")
    search.message_words(readable_archive(read_events(spark, root), read_users(spark, root))).write.parquet(staged)
    texts, repeated = spark.read.parquet(staged), scratch_path(spark, "repeated-words")
    search.repeated_words(texts).write.parquet(repeated)
    search.write_index(search.word_weights(texts, spark.read.parquet(repeated)), out)
    return spark.read.parquet(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Build a word index over the archive, or search it.")
    parser.add_argument("--master", default=None)
    actions = parser.add_subparsers(dest="action", required=True)
    build = actions.add_parser("build")
    build.add_argument("workspace")
    build.add_argument("index")
    find = actions.add_parser("find")
    find.add_argument("index")
    find.add_argument("words", nargs="+")
    args = parser.parse_args(argv)
    spark = build_session("parley-search", args.master)
    if args.action == "build":
        search_index(spark, args.workspace, args.index)
    else:
        search.search(spark.read.parquet(args.index), " ".join(args.words)).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
