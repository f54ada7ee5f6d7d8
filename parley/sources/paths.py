"""File paths as seen by Spark's file sources."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_path(file_path: Column, root: str) -> Column:
    """``file_path`` (``_metadata.file_path``) relative to the parent folder of ``root``.

    Spark reports file paths as percent-encoded URIs; ``+`` is protected
    before decoding so that a channel named ``c++`` survives.
    """
    parent = root.rstrip("/").rsplit("/", 1)[0]
    parent = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", parent).rstrip("/")
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(decoded, "^.*?" + re.escape(parent) + "/(.*)$", 1)
