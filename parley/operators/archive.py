"""Messages as plain text, with people's names in place of markup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.operators.activity import text_messages

MENTION = r"<@([A-Z0-9]+)(?:\|[^>]*)?>"
# A text in pieces: mentions, links, and what lies between them.
_PIECE = rf"{MENTION}|<http[^>]*>|<|[^<]+"


def _unescape(text: Column) -> Column:
    """``&amp;`` comes last, so that nothing is unescaped twice."""
    for escaped, char in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def _readable(piece: Column, names: Column) -> Column:
    person = F.regexp_extract(piece, f"^{MENTION}", 1)
    link = F.substring(piece, 2, 1 << 30)
    link = F.regexp_replace(link, r">\z", "")
    label = F.regexp_extract(link, r"^[^|]*\|([\s\S]*)\z", 1)
    address = F.substring_index(link, "|", 1)
    return (
        F.when(person != "", F.concat(F.lit("@"), F.coalesce(F.try_element_at(names, person), person)))
        .when(piece.rlike("^<http[^>]*>"), _unescape(F.when(label != "", label).otherwise(address)))
        .otherwise(_unescape(piece))
    )


def readable_archive(events: DataFrame, users: DataFrame) -> DataFrame:
    """``(channel, date, ts, user, name, readable)`` of every text message.

    Names are looked up once for each different text that mentions someone.
    Of several names of one id the first in order counts.
    """
    known = users.filter("id is not null and name is not null").groupBy("id").agg(F.min("name").alias("name"))
    messages = text_messages(events).filter("text is not null").select("channel", "date", "ts", "user", "text")
    mentioned = (
        messages.filter(F.col("text").contains("<@")).select("text").distinct()
        .select("text", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(MENTION), 1))).alias("id"))
        .join(known, "id")
        .groupBy("text").agg(F.map_from_entries(F.collect_list(F.struct("id", "name"))).alias("names"))
    )
    pieces = F.regexp_extract_all("text", F.lit(_PIECE), 0)
    readable = F.array_join(F.transform(pieces, lambda p: _readable(p, F.col("names"))), "")
    return (
        messages.join(mentioned, "text", "left")
        .join(known.withColumnRenamed("id", "user"), "user", "left")
        .select("channel", "date", "ts", "user", "name", readable.alias("readable"))
    )
