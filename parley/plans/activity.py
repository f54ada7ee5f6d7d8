"""Activity, reaction, vocabulary, snippet and audit reports over a workspace folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.operators import activity as act
from parley.operators import archive, audit, engagement, reactions, snippets, suggestions, trends, words
from parley.operators import reaction_history as history
from parley.session import scratch_path
from parley.sources.tables import read_channels, read_events, read_table, read_users


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return act.table_counts(read_events(spark, root), read_users(spark, root), read_channels(spark, root))


def events_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return act.events_by_channel(read_events(spark, root))


def messages_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return act.messages_by_channel(read_events(spark, root))


def messages_by_user(spark: SparkSession, root: str) -> DataFrame:
    return act.messages_by_user(read_events(spark, root), read_users(spark, root))


def events_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return act.events_by_hour(read_events(spark, root))


def user_events_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return act.user_events_by_hour(read_events(spark, root))


def active_users_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return act.active_users_by_hour(read_events(spark, root))


def events_per_user_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return act.events_per_user_by_hour(read_events(spark, root))


def events_by_month(spark: SparkSession, root: str) -> DataFrame:
    return act.events_by_month(read_events(spark, root))


def user_hours(spark: SparkSession, root: str) -> DataFrame:
    return act.user_hours(read_events(spark, root))


def events_by_date(spark: SparkSession, root: str) -> DataFrame:
    return act.events_by_date(read_events(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return act.monthly_active_users(read_events(spark, root))


def messages_by_channel_month(spark: SparkSession, root: str) -> DataFrame:
    return act.messages_by_channel_month(read_events(spark, root))


def messages_by_user_channel(spark: SparkSession, root: str) -> DataFrame:
    return act.messages_by_user_channel(read_events(spark, root))


def user_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return act.user_first_last_seen(read_events(spark, root))


def events_missing_ts(spark: SparkSession, root: str) -> DataFrame:
    return act.events_missing_ts(read_events(spark, root))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return act.late_events(read_events(spark, root))


def column_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.column_null_counts(read_events(spark, root))


def deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return audit.deduplicate_events(read_events(spark, root))


def silent_users(spark: SparkSession, root: str) -> DataFrame:
    return audit.silent_users(read_events(spark, root), read_users(spark, root))


def duplicate_user_names(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_user_names(read_users(spark, root))


def unknown_users(spark: SparkSession, root: str) -> DataFrame:
    return reactions.unknown_users(read_events(spark, root), read_users(spark, root))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    return words.word_counts(read_events(spark, root))


def top_words_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return words.top_words_by_channel(read_events(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return words.approx_top_words(read_events(spark, root))


def code_snippets(spark: SparkSession, root: str) -> DataFrame:
    return snippets.code_snippets(read_events(spark, root))


def channel_snippet_counts(spark: SparkSession, root: str) -> DataFrame:
    return snippets.channel_snippet_counts(read_events(spark, root))


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reaction_edges(read_events(spark, root))


def reaction_edges(spark: SparkSession, root: str) -> DataFrame:
    return _edges(spark, root)


def reaction_counts(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reaction_counts(_edges(spark, root))


def reaction_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reaction_pairs(_edges(spark, root), read_users(spark, root))


def reactions_received(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reactions_received(_edges(spark, root), read_users(spark, root))


def reactions_given(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reactions_given(_edges(spark, root), read_users(spark, root))


def reactor_reaction_counts(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reactor_reaction_counts(_edges(spark, root))


def top_reactions(spark: SparkSession, root: str) -> DataFrame:
    return reactions.top_reactions(_edges(spark, root))


def reactor_profiles(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reactor_profiles(_edges(spark, root), read_users(spark, root))


def self_reactions(spark: SparkSession, root: str) -> DataFrame:
    return reactions.self_reactions(_edges(spark, root))


def reaction_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reaction_reciprocity(_edges(spark, root))


def reactions_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reactions_by_month(read_events(spark, root))


def approx_distinct_reactors_by_emoji(spark: SparkSession, root: str) -> DataFrame:
    return reactions.approx_distinct_reactors_by_emoji(_edges(spark, root))


def approx_active_users_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return act.approx_active_users_by_hour(read_events(spark, root))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return act.approx_monthly_active_users(read_events(spark, root))


def reaction_components(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reaction_components(_edges(spark, root))


def reaction_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reaction_pagerank(_edges(spark, root))


def thread_activity(spark: SparkSession, root: str) -> DataFrame:
    return act.thread_activity(read_events(spark, root))


def edits_by_user(spark: SparkSession, root: str) -> DataFrame:
    return act.edits_by_user(read_events(spark, root))


def bot_activity(spark: SparkSession, root: str) -> DataFrame:
    return act.bot_activity(read_events(spark, root))


def channel_member_activity(spark: SparkSession, root: str) -> DataFrame:
    return act.channel_member_activity(read_events(spark, root), read_channels(spark, root))


def mentions_received(spark: SparkSession, root: str) -> DataFrame:
    return reactions.mentions_received(read_events(spark, root), read_users(spark, root))


def reaction_count_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return reactions.reaction_count_mismatches(read_events(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return engagement.user_sessions(read_events(spark, root))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    return engagement.user_retention(read_events(spark, root))


def reaction_delays(spark: SparkSession, root: str) -> DataFrame:
    return engagement.reaction_delays(read_events(spark, root), read_table(spark, root, "reaction_log"))


def readable_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the readable messages to ``out`` and return them as written."""
    out = out or scratch_path(spark, "readable-archive")
    archive.readable_archive(read_events(spark, root), read_users(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def channel_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.channel_suggestions(read_events(spark, root), read_channels(spark, root))


def explain_month_changes(spark: SparkSession, root: str) -> DataFrame:
    return trends.month_changes(read_events(spark, root))


def reaction_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the merged reactions to ``out`` and return them as written."""
    out = out or scratch_path(spark, "reaction-history")
    history.reaction_history(read_events(spark, root), read_table(spark, root, "reaction_log")).write.parquet(out)
    return spark.read.parquet(out)
