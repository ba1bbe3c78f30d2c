"""Readers for the shop's captured tables, always with an explicit schema.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet``.  Passing the
schema skips inference and pins the column types a job relies on; Spark
still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changeflow.functions.envelope import ORDER_ENVELOPE, USER_ENVELOPE

ORDER_WRITES = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_time", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(10, 2)),
    ]
)

USER_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

WORD_FEED = T.StructType(
    [
        T.StructField("word_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("gen_time", T.TimestampNTZType()),
        T.StructField("file_no", T.IntegerType()),
    ]
)

EVENT_LOADS = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
    ]
)

USER_ROWS = T.StructType(
    [
        T.StructField("stmt_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("stmt_time", T.TimestampType()),
        T.StructField("given", T.ArrayType(T.StringType())),
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("is_active", T.ByteType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "order_log": ORDER_ENVELOPE,
    "user_log": USER_ENVELOPE,
    "order_writes": ORDER_WRITES,
    "user_messages": USER_MESSAGES,
    "word_feed": WORD_FEED,
    "event_loads": EVENT_LOADS,
    "user_rows": USER_ROWS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files; by default a run takes all that are there in one micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a table that is a single file only by a pattern; this one matches the table alone.
    return reader.parquet(f"{table_path(data_dir, name)[:-1]}[t]")
