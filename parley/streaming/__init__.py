"""Structured Streaming jobs.

Each job reads a folder with Spark's file stream source (new files are
picked up in modification-time order), keeps its progress and state in a
checkpoint folder so that a restart neither skips nor repeats a file, and
publishes results to Parquet tables.  ``run_once`` drives a job over the
data available now and stops, which is also how a scheduled job runs.
"""
