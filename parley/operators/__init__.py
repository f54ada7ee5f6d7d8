"""Table operators: functions from DataFrames to a DataFrame.

Nothing here starts a job; callers decide when to act.  Aggregations group
by ids before any join with a dimension table, so a hot author or channel is
absorbed by Spark's partial (map-side) aggregation and never reaches a join
as a skewed key.
"""
