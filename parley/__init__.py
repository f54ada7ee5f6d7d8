"""parley: team-chat export analytics on Apache Spark.

The package turns raw chat-workspace exports (a tree of JSON day files) into
Parquet tables and computes activity, reaction, vocabulary and code-snippet
analytics over them.  Every operator is a function from DataFrames to a
DataFrame, so the same code runs in local mode or on a cluster; jobs that
write tables or train models live in :mod:`parley.plans` and
:mod:`parley.streaming`.
"""

__version__ = "0.1.0"
