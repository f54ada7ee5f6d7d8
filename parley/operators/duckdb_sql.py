"""DuckDB fragments shared by the SQL statements that restate operators.

Each operator module keeps the SQL of what it computes next to its code;
tests run those statements in DuckDB over the same Parquet tables and
compare the results with Spark's.  These fragments read ``ts`` exactly as
:mod:`parley.functions.time` does.
"""

# Whole epoch seconds of ts, or null.
SECS = (
    "(CASE WHEN regexp_full_match(ts, '[0-9]+(\\.[0-9]{1,6})?') "
    "AND TRY_CAST(split_part(ts, '.', 1) AS BIGINT) <= 253402300799 "
    "THEN TRY_CAST(split_part(ts, '.', 1) AS BIGINT) END)"
)
HOUR = f"CAST(floor(({SECS} % 86400) / 3600) AS INTEGER)"
DAY = f"(DATE '1970-01-01' + CAST(floor({SECS} / 86400) AS INTEGER))"
MONTH = f"CAST(date_trunc('month', {DAY}) AS DATE)"
MESSAGE = "(subtype IS NULL OR subtype = 'me_message')"
# One row per reaction edge: author, emoji, reactor.
EDGES = (
    "(SELECT e.user AS reactee, r.name AS reaction, u.reactor, e.ts "
    "FROM chat_events e, UNNEST(e.reactions) AS t(r), UNNEST(r.users) AS u(reactor) "
    "WHERE e.user IS NOT NULL AND r.name IS NOT NULL AND u.reactor IS NOT NULL)"
)
