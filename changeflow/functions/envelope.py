"""Column expressions over change envelopes.

A change envelope is one captured row change: ``op`` (``r`` snapshot read,
``c`` insert, ``u`` update, ``d`` delete), ``ts_ms`` (capture time), the row
images ``before`` and ``after``, and ``source`` (where in the database log
the change was committed).  These helpers pick the image a change stands for,
order changes by their log position and flatten envelopes into typed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Origin fields of an envelope, in the order a flat record carries them.
ORIGIN_FIELDS = ["version", "connector", "name", "server_id", "file", "pos", "row", "db", "table"]

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("server_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.IntegerType()),
    ]
)

ORDER_IMAGE = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_time", T.LongType()),
        T.StructField("amount", T.DecimalType(10, 2)),
    ]
)

USER_IMAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("birthdate", T.IntegerType()),
        T.StructField("is_active", T.ShortType()),
    ]
)


def envelope_schema(image: T.StructType) -> T.StructType:
    """Schema of an envelope whose row images have the ``image`` schema."""
    return T.StructType(
        [
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("before", image),
            T.StructField("after", image),
            T.StructField("source", SOURCE_SCHEMA),
        ]
    )


ORDER_ENVELOPE = envelope_schema(ORDER_IMAGE)
USER_ENVELOPE = envelope_schema(USER_IMAGE)


def row_image(op: str = "op", before: str = "before", after: str = "after") -> Column:
    """The image a change stands for: ``before`` for deletes, ``after`` otherwise.

    A lost image stays null; the caller decides whether to keep the row.
    """
    return F.when(F.col(op) == F.lit("d"), F.col(before)).otherwise(F.col(after))


def file_number(file: Column) -> Column:
    """The log file's sequence number: the digits after the last dot, as a number."""
    return F.substring_index(file, ".", -1).try_cast("long")


def log_position(op: str = "op", source: str = "source") -> Column:
    """Sort key of a change in log order.

    Snapshot reads (``op = 'r'``) come before every change; then the log file
    number, the position in the file and the row within the event.  All three
    compare as numbers, so ``mysql-bin.000010`` follows ``mysql-bin.000009``.
    """
    src = F.col(source)
    return F.struct(
        F.when(F.col(op) == F.lit("r"), F.lit(0)).otherwise(F.lit(1)).alias("phase"),
        file_number(src["file"]).alias("file_no"),
        src["pos"].alias("pos"),
        src["row"].alias("row"),
    )


def from_tables(df: DataFrame, tables: Sequence[str | tuple[str | None, str | None]], source: str = "source") -> DataFrame:
    """Keep changes of the given tables, compared exactly.

    A table is named ``db.table``, or by a pair (db, table) where a name has a dot or is null.
    """
    src = F.col(source)
    wanted = None
    for name in tables:
        db, table = name.split(".", 1) if isinstance(name, str) else name
        cond = src["db"].eqNullSafe(F.lit(db)) & src["table"].eqNullSafe(F.lit(table))
        wanted = cond if wanted is None else wanted | cond
    return df.where(wanted if wanted is not None else F.lit(False))


def epoch_millis_to_ntz(millis: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``TIMESTAMP_NTZ``, whatever the session zone."""
    return F.timestamp_add("MILLISECOND", millis, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def flatten(
    df: DataFrame,
    image_fields: Sequence[str],
    origin_fields: Sequence[str] = ORIGIN_FIELDS,
    event_fields: Sequence[str] = ("op", "ts_ms"),
) -> DataFrame:
    """One flat row per envelope: event fields, image fields, origin fields.

    The image is ``before`` for deletes and ``after`` otherwise; a lost image
    gives nulls and the row is kept.
    """
    img = row_image()
    return df.select(
        *[F.col(c) for c in event_fields],
        *[img[f].alias(f) for f in image_fields],
        *[F.col("source")[f].alias(f) for f in origin_fields],
    )
