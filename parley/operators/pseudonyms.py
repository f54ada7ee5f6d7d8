"""Events, users and channels with pseudonyms in place of people's ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.operators.archive import MENTION


def pseudonym(person: Column, key: str) -> Column:
    """``U`` and 16 hexadecimal digits of the digest of ``<key>:<id>``; null stays null.

    Without the key nobody can tell whose it is by trying known ids.  Query plans hold
    the key: where Spark's event log is on, cover it with ``spark.redaction.string.regex``.
    """
    digest = F.sha2(F.concat(F.lit(f"{key}:"), person), 256)
    return F.concat(F.lit("U"), F.upper(F.substring(digest, 1, 16)))


def without_mentions(text: Column, key: str) -> Column:
    """The text with each ``<@ID>`` or ``<@ID|label>`` as ``<@pseudonym>``; all else unchanged."""
    pieces = F.regexp_extract_all(text, F.lit(rf"{MENTION}|<|[^<]+"), F.lit(0))
    person = lambda piece: F.regexp_extract(piece, f"^{MENTION}", 1)
    rename = lambda piece: F.when(
        person(piece) != "", F.concat(F.lit("<@"), pseudonym(person(piece), key), F.lit(">"))
    ).otherwise(piece)
    return F.when(F.contains(text, F.lit("<@")), F.array_join(F.transform(pieces, rename), "")).otherwise(text)


def _people(ids: Column, key: str) -> Column:
    return F.transform(ids, lambda person: pseudonym(person, key))


def anonymous_events(events: DataFrame, key: str) -> DataFrame:
    """Authors, editors, reacting people and mentions get pseudonyms; all other columns stay."""
    return events.withColumns(
        {
            "user": pseudonym(F.col("user"), key),
            "text": without_mentions(F.col("text"), key),
            "reactions": F.transform("reactions", lambda r: r.withField("users", _people(r["users"], key))),
            "edited": F.col("edited").withField("user", pseudonym(F.col("edited.user"), key)),
        }
    )


def anonymous_users(users: DataFrame, key: str) -> DataFrame:
    """``(id, name)``, both the pseudonym; nothing else of a profile is kept."""
    return users.select(pseudonym(F.col("id"), key).alias("id"), pseudonym(F.col("id"), key).alias("name"))


def anonymous_channels(channels: DataFrame, key: str) -> DataFrame:
    """Creators and members get pseudonyms, also in the topic and purpose."""
    note = lambda name: F.col(name).withField("creator", pseudonym(F.col(f"{name}.creator"), key)).withField(
        "value", without_mentions(F.col(f"{name}.value"), key)
    )
    return channels.withColumns(
        {
            "creator": pseudonym(F.col("creator"), key),
            "members": _people(F.col("members"), key),
            "topic": note("topic"),
            "purpose": note("purpose"),
        }
    )
