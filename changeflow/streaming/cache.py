"""The cache job: topic messages to a key-value hash of the latest message per user.

Each micro-batch of topic records is split into bad records (null value,
not a JSON object, no ``id`` key, ``id`` null), which go to a quarantine
folder with their reason, and good ones, which become hash entries: field
``user_<id>`` (the id as written), value the message unchanged.  Per field
the message latest in log order wins (file number, pos, row, as numbers;
optionally snapshot reads first), whatever the micro-batch split or arrival
order.  Deletes are kept as values, or remove the field with
``on_delete="remove"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import wire
from changeflow.sources import fs
from changeflow.sources.kv_hash import HashStore
from changeflow.streaming.runner import run_available, start_continuous

HASH_NAME = "ods_users"

POSITION = T.StructType(
    [
        T.StructField("phase", T.IntegerType()),
        T.StructField("file_no", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.LongType()),
    ]
)


def position_of(v: Column, reads_first: bool) -> Column:
    """Log order of a parsed message; with ``reads_first`` snapshot reads (op 'r') sort before changes."""
    pos = wire.log_position_of(v)
    phase = (
        F.when(wire.text_of(v, "op") == F.lit("r"), F.lit(0)).otherwise(F.lit(1))
        if reads_first
        else F.lit(1)
    )
    return F.struct(
        phase.cast("int").alias("phase"),
        pos["file_no"].alias("file_no"),
        pos["pos"].alias("pos"),
        pos["row"].alias("row"),
    )


def with_parsed(records: DataFrame) -> DataFrame:
    """Records with the message parsed once (``_v``) and its problem, if any (``reason``)."""
    if "_v" in records.columns and "reason" in records.columns:
        return records
    parsed = records.withColumn("_v", wire.parsed(F.col("value")))
    return parsed.withColumn("reason", wire.problem_of(F.col("value"), F.col("_v")))


def cache_entries(records: DataFrame, hash_name: str = HASH_NAME, reads_first: bool = False) -> DataFrame:
    """(hash_name, field, value, position, op) for the good records."""
    v = F.col("_v")
    return with_parsed(records).where(F.col("reason").isNull()).select(
        F.lit(hash_name).alias("hash_name"),
        F.concat(F.lit("user_"), wire.id_of(v)).alias("field"),
        F.col("value"),
        position_of(v, reads_first).alias("position"),
        wire.text_of(v, "op").alias("op"),
    )


def quarantined(records: DataFrame) -> DataFrame:
    """Bad records with the first matching reason."""
    return with_parsed(records).where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "value"
    )


class CacheSink:
    """``foreachBatch`` function loading topic records into a hash store."""

    def __init__(
        self,
        store: HashStore,
        hash_name: str = HASH_NAME,
        quarantine_dir: str | None = None,
        on_delete: str = "keep",
        reads_first: bool = False,
    ):
        if on_delete not in ("keep", "remove"):
            raise ValueError("on_delete must be 'keep' or 'remove'")
        self.store = store
        self.hash_name = hash_name
        self.quarantine_dir = quarantine_dir
        self.on_delete = on_delete
        self.reads_first = reads_first

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Parse every message once; both outputs read the cached, parsed batch.
        batch = with_parsed(batch).persist()
        if self.quarantine_dir is not None:
            fs.write_once(quarantined(batch), f"{self.quarantine_dir.rstrip('/')}/batch={batch_id}")
        entries = cache_entries(batch, self.hash_name, self.reads_first)
        remove = F.col("op") == F.lit("d") if self.on_delete == "remove" else None
        self.store.write(entries.drop("op") if remove is None else entries, batch_id, remove)
        batch.unpersist()


def hash_store(spark: SparkSession, path: str) -> HashStore:
    return HashStore(spark, path, POSITION)


def run_cache_load(
    spark: SparkSession,
    source: DataFrame,
    hash_dir: str,
    checkpoint: str,
    quarantine_dir: str | None = None,
    continuous: bool = False,
    interval: str = "5 seconds",
    **options,
):
    """Cache job entry point: topic records stream in, the hash and quarantine are written.

    ``source`` is a streaming DataFrame with the topic's columns, read from
    the earliest offset on a fresh checkpoint.
    """
    sink = CacheSink(hash_store(spark, hash_dir), quarantine_dir=quarantine_dir, **options)
    if continuous:
        return start_continuous(source, checkpoint, foreach_batch=sink, interval=interval)
    run_available(source, checkpoint, foreach_batch=sink)
    return sink.store


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Every quarantined record, with its reason."""
    return fs.read_committed(spark, quarantine_dir, QUARANTINE_SCHEMA, "batch").drop("batch")
