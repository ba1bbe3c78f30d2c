"""The capture job: user change envelopes to flat JSON messages on a topic.

Each micro-batch is filtered to the captured tables, flattened (image
``before`` for deletes, ``after`` otherwise), rendered in wire form and
encoded as one compact JSON message per change, keyed by the user id.  The
encoded batch is computed once and sent to every sink: the topic folder
and, optionally, a labelled console log.  Sinks write once per batch id, so
a replayed micro-batch adds no copies.

With ``dedup`` on, exact redeliveries of an envelope publish once: the stream
keeps the SHA-256 of every envelope in its state, partitioned by digest, and looks up only
those of a micro-batch there.  At scale, give the session the RocksDB state store, which
does not hold the digests in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import wire
from changeflow.functions.envelope import USER_IMAGE, flatten, from_tables, row_image
from changeflow.sources import fs, topic
from changeflow.streaming.runner import run_available, start_continuous

TOPIC = "Login-User"


def _digest(envelopes: DataFrame) -> Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in envelopes.columns])), 256)


def without_redeliveries(envelopes: DataFrame) -> DataFrame:
    """The first copy of each envelope of a stream, across all its micro-batches."""
    return envelopes.withColumn("_digest", _digest(envelopes)).dropDuplicates(["_digest"]).drop("_digest")


def encode_changes(envelopes: DataFrame) -> DataFrame:
    """(key, value, msg_id) per envelope.

    ``key`` is the image id as text, ``value`` the compact JSON message and
    ``msg_id`` the SHA-256 of the whole envelope, which tells exact
    redeliveries apart from distinct changes with equal messages.
    """
    flat = flatten(
        envelopes.withColumn("msg_id", _digest(envelopes)), USER_IMAGE.fieldNames(), event_fields=("msg_id", "op", "ts_ms")
    )
    text = wire.stringify(flat, "msg_id")
    return text.select(F.col("id").alias("key"), wire.encode(text).alias("value"), "msg_id")


class CaptureSink:
    """``foreachBatch`` function publishing encoded user changes."""

    def __init__(
        self,
        topic_dir: str,
        tables: Sequence[str] | None = ("ods.users",),
        console_dir: str | None = None,
        drop_missing_image: bool = False,
        partitions: int = 2,
        topic_name: str = TOPIC,
        echo: int = 0,
    ):
        self.topic_dir = topic_dir.rstrip("/")
        self.tables = tables
        self.console_dir = console_dir
        self.drop_missing_image = drop_missing_image
        self.partitions = partitions
        self.topic_name = topic_name
        self.echo = echo

    def messages(self, batch: DataFrame) -> DataFrame:
        envelopes = from_tables(batch, self.tables) if self.tables is not None else batch
        if self.drop_missing_image:
            envelopes = envelopes.where(row_image().isNotNull())
        return encode_changes(envelopes)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        encoded = self.messages(batch).persist()
        if not topic.publish(encoded, self.topic_dir, self.topic_name, batch_id, self.partitions, headers=["msg_id"]):
            encoded.write.format("noop").mode("overwrite").save()  # published before a stop; the stream's state still has to move on
        if self.console_dir is not None:
            fs.write_once(
                encoded.select(F.concat(F.lit(wire.CONSOLE_LABEL), F.col("value")).alias("value")),
                f"{self.console_dir.rstrip('/')}/batch={batch_id}",
                fmt="text",
            )
        if self.echo:
            # A bounded preview on the driver's console; the full copy is the console folder.
            encoded.select(F.concat(F.lit(wire.CONSOLE_LABEL), F.col("value")).alias("line")).show(self.echo, truncate=False)
        encoded.unpersist()


def read_console(spark: SparkSession, console_dir: str) -> DataFrame:
    """Lines the console sink received."""
    lines = T.StructType([T.StructField("value", T.StringType())])
    return fs.read_committed(spark, console_dir, lines, "batch", fmt="text").select("value")


def run_capture(
    spark: SparkSession,
    source: DataFrame,
    topic_dir: str,
    checkpoint: str,
    console_dir: str | None = None,
    continuous: bool = False,
    interval: str = "5 seconds",
    tables: Sequence[str] | None = ("ods.users",),
    dedup: bool = False,
    **options,
):
    """Capture job entry point: envelopes stream in, messages go to the topic folder.

    ``source`` is a streaming DataFrame of envelopes read with an explicit
    schema.  Backfills run until the input is drained; ``continuous`` keeps
    the job running with a checkpoint every ``interval``.
    """
    if dedup:
        source = without_redeliveries(from_tables(source, tables) if tables is not None else source)
    sink = CaptureSink(topic_dir, tables, console_dir=console_dir, **options)
    if continuous:
        return start_continuous(source, checkpoint, foreach_batch=sink, interval=interval)
    run_available(source, checkpoint, foreach_batch=sink)
    return None
