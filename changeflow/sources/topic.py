"""Topics as folders of Kafka-shaped records.

A topic folder holds records with Kafka's consumer columns (``topic``,
``partition``, ``offset``, ``key``, ``value``, ``timestamp``), one
``batch=<id>`` sub-folder per published micro-batch.  A batch id that has
already been published is skipped, so a replayed micro-batch never repeats
records, and nothing is overwritten.  Records with the same key always land in the same partition, so a
consumer sees one key's messages in publish order per partition.

On a cluster with the Kafka connector, :func:`kafka_stream` reads a real
topic into the same columns (``startingOffsets = earliest``); the jobs take
either as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.sources import fs

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Offsets of one published batch start at batch_id * OFFSET_STRIDE; each of its tasks has a range of its own.
OFFSETS_PER_TASK, MOST_TASKS = 1 << 31, 1 << 10
OFFSET_STRIDE = OFFSETS_PER_TASK * MOST_TASKS


def partition_of(key: Column, value: Column, partitions: int) -> Column:
    """Partition of a record: hash of the key, or of the value when the key is null."""
    return F.pmod(F.xxhash64(F.coalesce(key, value)), F.lit(partitions)).cast("int")


def publish(
    records: DataFrame,
    folder: str,
    topic: str,
    batch_id: int,
    partitions: int = 2,
    key: str = "key",
    value: str = "value",
    headers: list[str] | None = None,
) -> bool:
    """Append ``records`` (``key``, ``value``) to the topic folder as batch ``batch_id``, once; False if it was there.

    Offsets rise with the batch id and, within a batch, with the record's
    position; they are unique but have gaps.  A batch is published by at most
    ``MOST_TASKS`` tasks.  ``headers``
    names extra columns stored with each record (such as a message id).
    """
    k, v = F.col(key).cast("string"), F.col(value).cast("string")
    # The lower bits of this id count the rows of a task.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(OFFSETS_PER_TASK - 1))
    return fs.write_once(
        records.coalesce(MOST_TASKS).select(
            F.lit(topic).alias("topic"),
            partition_of(k, v, partitions).alias("partition"),
            (F.lit(batch_id * OFFSET_STRIDE) + F.spark_partition_id().cast("long") * OFFSETS_PER_TASK + place).alias("offset"),
            k.alias("key"),
            v.alias("value"),
            F.current_timestamp().alias("timestamp"),
            *[F.col(h) for h in headers or []],
        ),
        f"{folder.rstrip('/')}/batch={batch_id}",
    )


def read_topic(spark: SparkSession, folder: str, schema: T.StructType = TOPIC_SCHEMA) -> DataFrame:
    """All committed records of a topic folder, from the earliest offset, with their ``batch``."""
    return fs.read_committed(spark, folder, schema, "batch")


def stream_topic(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The topic folder as a stream; a fresh checkpoint starts at the earliest record."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, servers: str, topic: str, group_id: str | None = None) -> DataFrame:
    """A Kafka topic from the earliest offset, value and key as text (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def kafka_publish(records: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value`` records to a Kafka topic (needs the Kafka connector)."""
    (
        records.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
