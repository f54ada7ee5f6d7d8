"""Emoji reactions as a who-reacted-to-whom edge list, and its summaries.

An edge is ``(reactee, reaction, reactor)``: the message author, the emoji
name and one person in that reaction's ``users`` list.  Every event row
counts (any subtype, repeats included); an edge with a null author, emoji or
reactor is dropped, and the reported ``count`` field is ignored.

All summaries aggregate by id first and only then join the user list, so a
prolific reactor is reduced by partial aggregation before any shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.time import month_start
from parley.operators.activity import with_user_name
from parley.operators.duckdb_sql import EDGES, MONTH
from parley.schema import require_columns


def reaction_edges(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten reactions into ``(reactee, reaction, reactor)`` rows.

    ``keep`` carries extra event columns (such as ``ts``) onto every edge.
    Only the ``name`` and ``users`` fields of the reactions are read, so the
    Parquet scan prunes the nested ``count``.
    """
    require_columns(events, "user", "reactions", *keep)
    pairs = F.arrays_zip(F.col("reactions.name"), F.col("reactions.users"))
    return (
        events.filter(F.col("user").isNotNull() & F.col("reactions").isNotNull())
        .select(*keep, F.col("user").alias("reactee"), F.inline(pairs))
        .filter(F.col("name").isNotNull())
        .select(*keep, "reactee", F.col("name").alias("reaction"), F.explode("users").alias("reactor"))
        .filter(F.col("reactor").isNotNull())
    )


def reaction_counts(edges: DataFrame) -> DataFrame:
    """Uses of each emoji, most used first."""
    return edges.groupBy("reaction").count().orderBy(F.desc("count"), "reaction")


def reactor_reaction_counts(edges: DataFrame) -> DataFrame:
    """Edges per ``(reactor id, emoji)``, unknown reactors included."""
    return edges.groupBy("reactor", "reaction").agg(F.count(F.lit(1)).alias("reaction_count"))


def with_pair_names(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Name both ids of ``(reactee_id, reactor_id, …)`` rows; pairs with an unknown id drop out."""
    named = with_user_name(pairs, users, "reactee_id", "reactee")
    return with_user_name(named, users, "reactor_id", "reactor")


def reaction_pairs(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Directed edge counts per ``(reactee id, reactor id)``, both ids known, with names."""
    counts = edges.groupBy(
        F.col("reactee").alias("reactee_id"), F.col("reactor").alias("reactor_id")
    ).count()
    return with_pair_names(counts, users).select("reactee_id", "reactor_id", "reactee", "reactor", "count").orderBy(
        F.desc("count"), "reactee_id", "reactor_id"
    )


def reactions_received(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Edges per known author id, with the author's name."""
    counts = edges.groupBy(F.col("reactee").alias("reactee_id")).count()
    return (
        with_user_name(counts, users, "reactee_id", "reactee")
        .select("reactee_id", "reactee", "count")
        .orderBy(F.desc("count"), "reactee_id")
    )


def reactions_given(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Edges per known reactor id, with the reactor's name."""
    counts = edges.groupBy(F.col("reactor").alias("reactor_id")).count()
    return (
        with_user_name(counts, users, "reactor_id", "reactor")
        .select("reactor_id", "reactor", "count")
        .orderBy(F.desc("count"), "reactor_id")
    )


def top_reactions(edges: DataFrame) -> DataFrame:
    """Each reactor's most used emoji, all ties kept, with ``rank`` 1."""
    ranked = reactor_reaction_counts(edges).withColumn(
        "rank",
        F.dense_rank().over(Window.partitionBy("reactor").orderBy(F.desc("reaction_count"))),
    )
    return ranked.filter(F.col("rank") == 1).select(
        "reactor", F.col("reaction").alias("top_reaction"), "reaction_count", "rank"
    )


def reactor_profiles(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Known reactors' favourite emoji (ties kept) and total reactions given.

    The total comes from a window sum over the same per-emoji counts, so the
    edges are aggregated once.
    """
    per_reactor = Window.partitionBy("reactor")
    ranked = (
        reactor_reaction_counts(edges)
        .withColumn("count", F.sum("reaction_count").over(per_reactor))
        .withColumn("_best", F.max("reaction_count").over(per_reactor))
        .filter(F.col("reaction_count") == F.col("_best"))
        .select(F.col("reactor").alias("reactor_id"), F.col("reaction").alias("top_reaction"), "count")
    )
    return (
        with_user_name(ranked, users, "reactor_id", "reactor")
        .select("reactor_id", "reactor", "top_reaction", "count")
        .orderBy(F.desc("count"), "reactor_id", "top_reaction")
    )


def self_reactions(edges: DataFrame) -> DataFrame:
    """Per author, how often they reacted to their own messages."""
    return (
        edges.filter(F.col("reactor") == F.col("reactee"))
        .groupBy(F.col("reactee").alias("user"))
        .count()
    )


def reaction_reciprocity(edges: DataFrame) -> DataFrame:
    """Unordered pairs of distinct ids with edges in both directions.

    Directed counts are folded onto the ordered key ``(least, greatest)``
    and split by direction in one aggregation, avoiding a self-join.
    """
    directed = (
        edges.filter(F.col("reactor") != F.col("reactee"))
        .groupBy("reactor", "reactee")
        .count()
    )
    a = F.least("reactor", "reactee")
    forward = F.col("reactor") == a
    return (
        directed.groupBy(a.alias("user_a"), F.greatest("reactor", "reactee").alias("user_b"))
        .agg(
            F.sum(F.when(forward, F.col("count")).otherwise(0)).alias("a_to_b"),
            F.sum(F.when(~forward, F.col("count")).otherwise(0)).alias("b_to_a"),
        )
        .filter((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
    )


def reactions_by_month(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Edges by UTC month of the reacted message (null month without a time)."""
    return (
        reaction_edges(events, keep=("ts",))
        .groupBy(month_start("ts", tz).alias("month"))
        .count()
        .orderBy(F.asc_nulls_first("month"))
    )


def approx_distinct_reactors_by_emoji(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reactors per emoji (fixed memory per group)."""
    return edges.groupBy("reaction").agg(
        F.approx_count_distinct("reactor", rsd).cast("double").alias("reactors")
    )


def unknown_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Author and reactor ids used in events but missing from the user list.

    Reactor ids count every occurrence in a ``users`` list, whether or not
    the author or emoji is null.
    """
    require_columns(events, "user", "reactions")
    authors = (
        events.filter(F.col("user").isNotNull())
        .groupBy(F.col("user").alias("id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("role", F.lit("author"))
    )
    reactors = (
        events.filter(F.col("reactions").isNotNull())
        # A null users list must not hide the other lists of the row from flatten.
        .select(
            F.explode(
                F.flatten(F.transform("reactions.users", lambda u: F.coalesce(u, F.array().cast("array<string>"))))
            ).alias("id")
        )
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("role", F.lit("reactor"))
    )
    known = users.select("id")
    return (
        authors.unionByName(reactors)
        .join(known, "id", "left_anti")
        .select("id", "role", "rows")
    )


REACTION_EDGES_SQL = f"SELECT reactee, reaction, reactor FROM {EDGES}"
REACTION_COUNTS_SQL = f"SELECT reaction, count(*) AS count FROM {EDGES} GROUP BY reaction"
REACTOR_REACTION_COUNTS_SQL = (
    f"SELECT reactor, reaction, count(*) AS reaction_count FROM {EDGES} GROUP BY 1, 2"
)
REACTION_PAIRS_SQL = (
    "SELECT p.reactee_id, p.reactor_id, a.name AS reactee, b.name AS reactor, p.count FROM "
    f"(SELECT reactee AS reactee_id, reactor AS reactor_id, count(*) AS count FROM {EDGES} "
    "GROUP BY 1, 2) p JOIN chat_users a ON p.reactee_id = a.id JOIN chat_users b ON p.reactor_id = b.id"
)
REACTIONS_RECEIVED_SQL = (
    "SELECT p.reactee_id, u.name AS reactee, p.count FROM (SELECT reactee AS reactee_id, "
    f"count(*) AS count FROM {EDGES} GROUP BY 1) p JOIN chat_users u ON p.reactee_id = u.id"
)
REACTIONS_GIVEN_SQL = (
    "SELECT p.reactor_id, u.name AS reactor, p.count FROM (SELECT reactor AS reactor_id, "
    f"count(*) AS count FROM {EDGES} GROUP BY 1) p JOIN chat_users u ON p.reactor_id = u.id"
)
TOP_REACTIONS_SQL = (
    "SELECT reactor, reaction AS top_reaction, reaction_count, CAST(1 AS INTEGER) AS rank FROM "
    f"(SELECT reactor, reaction, count(*) AS reaction_count, max(count(*)) OVER (PARTITION BY reactor) "
    f"AS best FROM {EDGES} GROUP BY 1, 2) WHERE reaction_count = best"
)
REACTOR_PROFILES_SQL = (
    "SELECT c.reactor AS reactor_id, u.name AS reactor, c.reaction AS top_reaction, c.total AS count "
    "FROM (SELECT reactor, reaction, count(*) AS n, max(count(*)) OVER (PARTITION BY reactor) AS best, "
    f"sum(count(*)) OVER (PARTITION BY reactor) AS total FROM {EDGES} GROUP BY 1, 2) c "
    "JOIN chat_users u ON c.reactor = u.id WHERE c.n = c.best"
)
SELF_REACTIONS_SQL = (
    f"SELECT reactee AS user, count(*) AS count FROM {EDGES} WHERE reactor = reactee GROUP BY 1"
)
REACTION_RECIPROCITY_SQL = (
    "SELECT a.reactor AS user_a, a.reactee AS user_b, a.n AS a_to_b, b.n AS b_to_a FROM "
    f"(SELECT reactor, reactee, count(*) AS n FROM {EDGES} GROUP BY 1, 2) a JOIN "
    f"(SELECT reactor, reactee, count(*) AS n FROM {EDGES} GROUP BY 1, 2) b "
    "ON a.reactor = b.reactee AND a.reactee = b.reactor WHERE a.reactor < a.reactee"
)
REACTIONS_BY_MONTH_SQL = f"SELECT {MONTH} AS month, count(*) AS count FROM {EDGES} GROUP BY 1"
UNKNOWN_USERS_SQL = (
    "SELECT id, role, rows FROM (SELECT user AS id, 'author' AS role, count(*) AS rows FROM chat_events "
    "WHERE user IS NOT NULL GROUP BY 1 UNION ALL SELECT u.reactor AS id, 'reactor' AS role, count(*) "
    "FROM chat_events e, UNNEST(e.reactions) AS t(r), UNNEST(r.users) AS u(reactor) "
    "WHERE u.reactor IS NOT NULL GROUP BY 1) x WHERE id NOT IN (SELECT id FROM chat_users WHERE id IS NOT NULL)"
)


def reaction_components(edges: DataFrame) -> DataFrame:
    """Groups of people linked by reactions in either direction: ``(user, component, size)``."""
    from parley.operators.graph import connected_components

    links = edges.select(F.col("reactor").alias("a"), F.col("reactee").alias("b"))
    return connected_components(links).select(F.col("id").alias("user"), "component", "size")


def reaction_pagerank(edges: DataFrame) -> DataFrame:
    """PageRank of the who-reacts-to-whom graph, edges pointing from reactor to author."""
    from parley.operators.graph import pagerank

    directed = edges.select(F.col("reactor").alias("src"), F.col("reactee").alias("dst"))
    return pagerank(directed).select(F.col("id").alias("user"), "score")


# A user mention in message markup: <@U123> or <@U123|label>.
MENTION_PATTERN = r"<@([A-Z0-9]+)(?:\|[^>]*)?>"


def mentions_received(events: DataFrame, users: DataFrame) -> DataFrame:
    """Mentions of each user id in any event text, with the name when the id is listed."""
    require_columns(events, "text")
    ids = events.filter(F.col("text").contains("<@")).select(
        F.explode(F.regexp_extract_all("text", F.lit(MENTION_PATTERN), 1)).alias("user")
    )
    counts = ids.groupBy("user").agg(F.count(F.lit(1)).alias("mentions"))
    names = users.select(F.col("id").alias("user"), "name")
    return counts.join(names, "user", "left").select("user", "name", "mentions")


def reaction_count_mismatches(events: DataFrame) -> DataFrame:
    """Per emoji: reaction elements, and those whose reported count differs from their user list."""
    require_columns(events, "reactions")
    elements = events.filter(F.col("reactions").isNotNull()).select(F.explode("reactions").alias("r"))
    listed = F.size(F.coalesce("r.users", F.array().cast("array<string>")))
    differs = ~F.col("r.count").eqNullSafe(listed.cast("bigint"))
    return (
        elements.filter(F.col("r.name").isNotNull())
        .groupBy(F.col("r.name").alias("reaction"))
        .agg(F.count(F.lit(1)).alias("elements"), F.count_if(differs).alias("mismatched"))
    )


MENTIONS_RECEIVED_SQL = (
    "SELECT m.user, u.name, m.mentions FROM (SELECT user, count(*) AS mentions FROM (SELECT "
    "unnest(regexp_extract_all(text, '<@([A-Z0-9]+)(?:\\|[^>]*)?>', 1)) AS user FROM chat_events "
    "WHERE contains(text, '<@')) GROUP BY user) m LEFT JOIN chat_users u ON m.user = u.id"
)
REACTION_COUNT_MISMATCHES_SQL = (
    "SELECT r.name AS reaction, count(*) AS elements, "
    "count(*) FILTER (WHERE r.count IS DISTINCT FROM CAST(coalesce(len(r.users), 0) AS BIGINT)) AS mismatched "
    "FROM chat_events e, UNNEST(e.reactions) AS t(r) WHERE r IS NOT NULL AND r.name IS NOT NULL GROUP BY r.name"
)
