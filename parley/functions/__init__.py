"""Column expressions shared by the operators (all JVM-side built-ins)."""

from parley.functions.time import (
    epoch_micros,
    epoch_seconds,
    event_time,
    hour_of_day,
    month_start,
    utc_day,
)
from parley.functions.text import (
    first_fenced_block,
    has_link,
    split_lines,
    split_words,
    strip_snippet,
    unescape_angles,
)

__all__ = [
    "epoch_micros",
    "epoch_seconds",
    "event_time",
    "hour_of_day",
    "month_start",
    "utc_day",
    "first_fenced_block",
    "has_link",
    "split_lines",
    "split_words",
    "strip_snippet",
    "unescape_angles",
]
