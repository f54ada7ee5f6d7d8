"""Raw workspace exports: a tree of JSON files, one JSON array per file.

An export drop looks like::

    exports/<drop>/users.json            user list
    exports/<drop>/channels.json         channel list
    exports/<drop>/<channel>/<day>.json  that channel's messages of one day

Files arrive as ``(path, content, landed_at)`` rows: either read from a
folder with :func:`read_export_tree` (whole-text file source, one task per
file, modification time as ``landed_at``) or taken from a landing table that
already holds them.  Contents are parsed with Spark's VARIANT functions, so
a truncated or malformed file yields a null document instead of failing the
job, every field (nested ones included) survives, and ``ts`` may be a JSON
string or number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.schema import EVENTS, USERS, require_columns
from parley.sources.paths import relative_path

DAY = "day"
USERS_FILE = "users"
CHANNELS_FILE = "channels"
OTHER = "other"

_EVENT_FIELDS = [f for f in EVENTS.fields if f.name not in ("channel", "date", "ts")]


def read_export_tree(spark: SparkSession, root: str) -> DataFrame:
    """``(path, content, landed_at)`` for every file under ``root``.

    Paths are relative to the parent of ``root`` (``exports/<drop>/…`` when
    ``root`` is the ``exports`` folder); ``landed_at`` is the file's
    modification time.  The pattern also reaches drops and channels whose
    names start with ``_``.
    """
    files = spark.read.option("recursiveFileLookup", True).text(f"{root.rstrip('/')}/*/*", wholetext=True)
    return files.select(
        relative_path(F.col("_metadata.file_path"), root).alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def classify_paths(files: DataFrame) -> DataFrame:
    """Add ``drop``, ``kind`` (day, users, channels, other), ``file_channel`` and ``file_date``.

    Day files are exactly ``exports/<drop>/<channel>/<file>.json``; their
    channel is the folder and their date the file name without ``.json``.
    """
    require_columns(files, "path", "content")
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    in_drop = (parts[0] == "exports") & (n >= 3)
    is_day = in_drop & (n == 4) & F.col("path").endswith(".json")
    kind = (
        F.when(is_day, F.lit(DAY))
        .when(in_drop & (n == 3) & (parts[2] == "users.json"), F.lit(USERS_FILE))
        .when(in_drop & (n == 3) & (parts[2] == "channels.json"), F.lit(CHANNELS_FILE))
        .otherwise(F.lit(OTHER))
    )
    return files.drop("drop", "kind", "file_channel", "file_date").select(
        "*",
        F.when(in_drop, parts[1]).alias("drop"),
        kind.alias("kind"),
        F.when(is_day, parts[2]).alias("file_channel"),
        F.when(is_day, F.regexp_replace(parts[3], r"\.json\z", "")).alias("file_date"),
    )


def parsed_array(content: Column | str) -> Column:
    """The file as ``array<variant>``, or null when it is not exactly one valid JSON array.

    The content is read as the first of two elements of an array.  The second is the
    content's own digest, which the content can't hold: a cut file, text after the array or a
    second array leave it out of place and make the file null.  Each element is a variant
    value of its own, so a file may be larger than one such value can hold.
    """
    content = F.col(content) if isinstance(content, str) else content
    end = F.md5(content.cast("binary"))
    wrapped = F.concat(F.lit("["), F.ltrim(content, F.lit("\ufeff")), F.lit(',["'), end, F.lit('"]]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(wrapped, "array<array<variant>>", strict)
    mark = F.try_variant_get(F.get(F.get(found, F.lit(1)), F.lit(0)), "$", "string")
    is_array = (F.size(found) == 2) & F.coalesce(mark == end, F.lit(False))
    return F.when(is_array, F.get(found, F.lit(0)))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let an object repeat a key, as JSON allows; the last value counts.  A stream needs this before it starts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_document(files: DataFrame) -> DataFrame:
    """Add ``elements`` (the parsed array) and ``valid``.

    See ``allow_repeated_keys``.
    """
    allow_repeated_keys(files.sparkSession)
    return files.drop("elements", "valid").withColumn("elements", parsed_array("content")).withColumn(
        "valid", F.col("elements").isNotNull()
    )


def elements(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per array element: ``keep`` columns, 0-based ``position`` and ``element``."""
    return with_document(files).filter("valid").select(
        *keep, F.posexplode("elements").alias("position", "element")
    )


def field(element: Column, name: str, data_type: str = "string") -> Column:
    """A top-level field of a JSON object element, cast to ``data_type`` (null if absent)."""
    key = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(element, f"$['{key}']", data_type)


def ts_text(element: Column) -> Column:
    """``ts`` as text: a JSON string as given, a JSON number with six fraction digits."""
    raw = F.try_variant_get(element, "$['ts']", "variant")
    kind = F.schema_of_variant(raw)
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return (
        F.when(kind == "STRING", F.try_variant_get(raw, "$", "string"))
        .when(numeric, F.try_variant_get(raw, "$", "decimal(38,6)").cast("string"))
        .otherwise(F.try_variant_get(raw, "$", "string"))
    )


def event_columns(element: Column) -> list[Column]:
    """The core event columns of a message element, except channel and date."""
    return [
        ts_text(element).alias("ts"),
        *[field(element, f.name, f.dataType.simpleString()).alias(f.name) for f in _EVENT_FIELDS],
    ]


def day_events(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Event rows of valid day files: channel and date from the path, the element kept as ``payload``.

    The path's channel and date override payload fields of those names; all
    other fields stay reachable in ``payload``.
    """
    days = classify_paths(files).filter(F.col("kind") == DAY)
    rows = elements(days, keep=("path", "file_channel", "file_date", *keep))
    return rows.select(
        *keep,
        "path",
        "position",
        F.col("file_channel").alias("channel"),
        F.col("file_date").alias("date"),
        *event_columns(F.col("element")),
        F.col("element").alias("payload"),
    )


def user_rows(element: Column) -> list[Column]:
    return [field(element, f.name, f.dataType.simpleString()).alias(f.name) for f in USERS.fields]


def channel_rows(element: Column) -> list[Column]:
    return [
        field(element, "id").alias("id"),
        field(element, "name").alias("name"),
        field(element, "members", "array<string>").alias("members"),
    ]


def export_users(files: DataFrame) -> DataFrame:
    """User rows of every valid ``users.json``: id, name, deleted, and the element as ``payload``."""
    users = classify_paths(files).filter(F.col("kind") == USERS_FILE)
    return elements(users, keep=("drop", "path")).select(
        "drop", "path", *user_rows(F.col("element")), F.col("element").alias("payload")
    )


def export_channels(files: DataFrame) -> DataFrame:
    """Channel rows of every valid ``channels.json``: id, name, and the element as ``payload``."""
    channels = classify_paths(files).filter(F.col("kind") == CHANNELS_FILE)
    return elements(channels, keep=("drop", "path")).select(
        "drop", "path", *channel_rows(F.col("element")), F.col("element").alias("payload")
    )
