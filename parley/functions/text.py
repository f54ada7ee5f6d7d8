"""Text expressions for message markup, words, snippets and corpus lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FENCE = "```"

# A link in chat markup, '<http' followed later on the same line by '>'.
LINK_PATTERN = r"<http[^\n]*>"

# The first fenced block: shortest text between the first two fences.
FENCED_BLOCK_PATTERN = r"(?s)```(.*?)```"

# Unicode whitespace plus the information separators U+001C..U+001F, which
# Python's str.strip also removes.
_STRIP_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_link(text: Column | str) -> Column:
    """True when the text holds a ``<http…>`` link on one line."""
    return _col(text).rlike(LINK_PATTERN)


def first_fenced_block(text: Column | str) -> Column:
    """Text between the first fence and the next one; ``""`` when unclosed."""
    return F.regexp_extract(_col(text), FENCED_BLOCK_PATTERN, 1)


def unescape_angles(text: Column | str) -> Column:
    """Undo the chat escaping of ``<`` and ``>``; ``&amp;`` stays as it is."""
    return F.replace(F.replace(_col(text), F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))


def split_words(text: Column | str) -> Column:
    """Pieces between U+0020 spaces, empty pieces dropped; nothing else splits."""
    return F.array_remove(F.split(_col(text), " "), "")


def strip_snippet(value: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace (``str.strip`` semantics)."""
    return F.regexp_replace(
        _col(value), rf"(?U)^{_STRIP_CLASS}+|{_STRIP_CLASS}+\z", ""
    )


def split_lines(content: Column | str) -> Column:
    """Lines of a text at LF, CRLF or lone CR; a final terminator adds no line.

    ``'a\\n\\nb\\n'`` gives ``['a', '', 'b']`` and ``''`` gives ``[]``.
    """
    content = _col(content)
    body = F.regexp_replace(content, r"(\r\n|\r|\n)\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r\n|\r|\n", -1)
    )
