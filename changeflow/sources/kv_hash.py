"""A key-value hash (field -> value per hash name), kept as a keyed table.

The cache job writes, per micro-batch, the last message per field into one
hash, as ``HSET`` would.  Here the hash is a :class:`KeyedTable` keyed by
(hash_name, field) whose versions are ordered by a caller-given position
(for cache entries, the change's log position), so:

- one micro-batch writes each field once (the batch is reduced to the
  latest value per field before the write);
- a replayed micro-batch is skipped by its batch id;
- a late micro-batch holding an older message never overwrites a newer one,
  whatever the arrival order;
- a removal (``HDEL``) is a tombstone that a later re-insert overrides.

:class:`ClientHashWriter` pushes the same per-batch rows to an external
key-value store through a client factory run on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.keyed_table import KeyedTable
from changeflow.operators.latest import latest_per_key


class HashStore:
    """Hashes of text fields and values, stored as a keyed table."""

    def __init__(self, spark: SparkSession, path: str, position: T.StructType):
        schema = T.StructType(
            [
                T.StructField("hash_name", T.StringType()),
                T.StructField("field", T.StringType()),
                T.StructField("value", T.StringType()),
                T.StructField("position", position),
            ]
        )
        self.table = KeyedTable.create(spark, path, schema, ["hash_name", "field"], ["position"])

    def write(self, entries: DataFrame, batch_id: int, remove: Column | None = None) -> bool:
        """Apply one micro-batch of (hash_name, field, value, position) entries.

        ``remove`` marks entries that delete their field.  Returns False when
        the batch id was already applied.
        """
        if remove is not None:
            entries = entries.withColumn("_remove", remove)
        latest = latest_per_key(entries, ["hash_name", "field"], ["position"])
        flag = F.col("_remove") if remove is not None else None
        return self.table.write_batch(latest, batch_id, deleted=flag)

    def read(self) -> DataFrame:
        """Current (hash_name, field, value) entries."""
        return self.table.snapshot().select("hash_name", "field", "value")


class ClientHashWriter:
    """Writes each micro-batch's entries to an external hash through ``client_factory``.

    ``client_factory()`` runs on the executors and must return an object with
    ``hset(name, field, value)`` and ``hdel(name, field)``; one client is
    opened per partition.  Entries are reduced to one per field first.
    """

    def __init__(self, client_factory: Callable[[], object], order: Sequence[str] = ("position",)):
        self.client_factory = client_factory
        self.order = list(order)

    def write(self, entries: DataFrame, remove: Column | None = None) -> None:
        if remove is not None:
            entries = entries.withColumn("_remove", remove)
        else:
            entries = entries.withColumn("_remove", F.lit(False))
        latest = latest_per_key(entries, ["hash_name", "field"], self.order).select(
            "hash_name", "field", "value", "_remove"
        )
        factory = self.client_factory

        def push(rows):
            client = factory()
            for r in rows:
                if r["_remove"]:
                    client.hdel(r["hash_name"], r["field"])
                else:
                    client.hset(r["hash_name"], r["field"], r["value"])

        latest.foreachPartition(push)
