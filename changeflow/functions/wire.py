"""Wire forms of user changes: text fields, compact JSON messages, and back.

The capture job publishes each change as one compact JSON object whose keys
come in a fixed order; ``ts_ms`` is a JSON number and every other value is
JSON text (or JSON null).  The cache job reads those messages back and keys
them by user id.  All of it is built from Spark's JSON and variant
functions, so it runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys of a flat user message, in the order they are written.
MESSAGE_KEYS = [
    "op", "ts_ms", "id", "username", "email", "birthdate", "is_active",
    "version", "connector", "name", "server_id", "file", "pos", "row", "db", "table",
]

# Fields rendered as decimal text on the wire (birthdate stays an epoch-day count).
NUMERIC_TEXT_FIELDS = ["id", "birthdate", "is_active", "server_id", "pos", "row"]

# The label the capture job prints before each console line.
CONSOLE_LABEL = "MySQL CDC Output> "


def stringify(flat: DataFrame, *keep: str) -> DataFrame:
    """Render a flat user change in wire form: every field as text except ``ts_ms``; ``keep`` names further columns to carry."""
    return flat.select(
        *[
            F.col(c) if c == "ts_ms" else F.col(c).cast("string").alias(c)
            for c in MESSAGE_KEYS
        ],
        *keep,
    )


def encode(wire: DataFrame) -> Column:
    """One compact JSON object per wire-form row, keys in message order, nulls kept."""
    return F.to_json(
        F.struct(*[F.col(c) for c in MESSAGE_KEYS]),
        {"ignoreNullFields": "false"},
    )


def parsed(value: Column) -> Column:
    """The message as a variant; null when it is not valid JSON."""
    return F.try_parse_json(value)


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


# The functions below take the message already parsed (``parsed(value)``), so
# a job parses each message once and derives every field from the variant.


def problem_of(value: Column, v: Column) -> Column:
    """Why a message cannot become a cache entry, or null when it can.

    Reasons, first match wins: ``null_value``, ``malformed_json`` (not a JSON
    object), ``missing_id`` (no top-level id key), ``null_id`` (id is JSON null).
    """
    id_v = F.variant_get(v, "$.id", "variant")
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(v.isNull() | ~F.coalesce(_is_object(v), F.lit(False)), F.lit("malformed_json"))
        .when(id_v.isNull(), F.lit("missing_id"))
        .when(F.is_variant_null(id_v), F.lit("null_id"))
    )


def id_of(v: Column) -> Column:
    """The top-level ``id`` as written (string ids unescaped), null for a bad message."""
    return F.when(_is_object(v), F.try_variant_get(v, "$.id", "string"))


def text_of(v: Column, key: str) -> Column:
    """A key's value as text; JSON null and a missing key give null."""
    return F.try_variant_get(v, f"$.{key}", "string")


def log_position_of(v: Column) -> Column:
    """Log order of a message: file number, then pos and row, all as numbers."""
    return F.struct(
        F.substring_index(text_of(v, "file"), ".", -1).try_cast("long").alias("file_no"),
        text_of(v, "pos").try_cast("long").alias("pos"),
        text_of(v, "row").try_cast("long").alias("row"),
    )


def problem(value: Column) -> Column:
    """:func:`problem_of` for a message given as text."""
    return problem_of(value, parsed(value))


def message_id(value: Column) -> Column:
    """:func:`id_of` for a message given as text."""
    return id_of(parsed(value))


def cache_field(value: Column, prefix: str = "user_") -> Column:
    """Cache field name ``<prefix><id>``; null when the message has no usable id."""
    return F.concat(F.lit(prefix), message_id(value))


DECODED_TYPES = {
    "ts_ms": "bigint",
    "id": "bigint",
    "is_active": "smallint",
    "server_id": "bigint",
    "pos": "bigint",
    "row": "int",
}


def decode(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed sixteen-field records from JSON messages.

    Records that are null or not JSON objects are left out.  Missing keys and
    JSON nulls give null, as does text that does not parse as the column's
    number type.  ``birthdate`` is an epoch-day count turned into a date.
    """
    v = F.col("_v")
    out = df.select(*keep, parsed(F.col(value)).alias("_v")).where(_is_object(v))
    cols = []
    for key in MESSAGE_KEYS:
        text = F.try_variant_get(v, f"$.{key}", "string")
        if key in DECODED_TYPES:
            col = text.try_cast(DECODED_TYPES[key])
        elif key == "birthdate":
            col = F.date_from_unix_date(text.try_cast("int"))
        else:
            col = text
        cols.append(col.alias(key))
    return out.select(*keep, *cols)
