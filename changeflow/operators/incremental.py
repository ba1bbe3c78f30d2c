"""Summaries kept current by retractions and additions.

When a batch changes some keys of a keyed table, the summary rows of the
groups those keys belonged to before (their old versions) lose those rows,
and the groups of the new versions gain them.  Only the touched groups are
rewritten, so a refresh costs work in proportion to the change, and the
result equals a full recomputation whatever the batch split.

The stored summary is itself a :class:`KeyedTable` keyed by the group; a
group left with no rows is written as a tombstone and disappears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.keyed_table import BATCH, KeyedTable

TOTAL = T.DecimalType(20, 2)


def old_and_new_versions(
    table: KeyedTable, keys: DataFrame | None, before: int | None, upto: int, columns: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Live rows of the given keys after batch ``before`` (old) and after ``upto`` (new).

    ``keys=None`` stands for all keys written in between; their new rows are
    then taken as they are, without a lookup.

    The new version of a key is the later of its old version and of the rows
    written since, so both sides build on one merge of the older rows, whose
    shuffle Spark reuses.  ``columns`` limits the rows (and the scan) to the
    columns a caller needs.
    """
    fields = table.schema.fieldNames() if columns is None else [*table.key, *[c for c in columns if c not in table.key]]
    order = F.struct(*[F.col(c) for c in table.sequence])
    payload = F.struct(*[F.col(c) for c in fields], F.col("_deleted"))
    versioned = F.struct(order.alias("o"), payload.alias("v"))

    def latest(rows: DataFrame, version: str | Column = versioned) -> DataFrame:
        return rows.groupBy(*table.key).agg(F.max(version).alias("_latest"))

    def live(versions: DataFrame) -> DataFrame:
        return versions.where(~F.col("_latest.v._deleted")).select(*[F.col("_latest.v")[c].alias(c) for c in fields])

    changes = table.changes(before, upto)
    written = latest(changes if keys is None else table.of_keys(changes, keys))
    if before is None:
        return live(written).where(F.lit(False)), live(written)
    touched = changes.select(*table.key).distinct() if keys is None else keys
    old = latest(table.rows_for_keys(touched, before, before))
    return live(old), live(latest(old.unionByName(written), "_latest"))


def signed_delta(old: DataFrame, new: DataFrame, group: Column, name: str, amount: str) -> DataFrame:
    """Per group: change in row count, in non-null amount count and in amount total."""

    def signed(df: DataFrame, sign: int) -> DataFrame:
        amt = F.col(amount)
        return df.select(
            group.alias(name),
            F.lit(sign).cast("long").alias("d_count"),
            F.when(amt.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("d_amounts"),
            (amt.cast(TOTAL) * F.lit(sign)).alias("d_total"),
        )

    return (
        signed(old, -1)
        .unionByName(signed(new, 1))
        .groupBy(name)
        .agg(
            F.sum("d_count").alias("d_count"),
            F.sum("d_amounts").alias("d_amounts"),
            F.sum("d_total").alias("d_total"),
        )
    )


def apply_delta(current: DataFrame, delta: DataFrame, name: str) -> DataFrame:
    """Stored (count, amount count, total) per group plus the delta, for the delta's groups."""
    cur = current.alias("cur")
    d = delta.alias("d")
    joined = d.join(cur, F.col(f"d.{name}").eqNullSafe(F.col(f"cur.{name}")), "left")
    return joined.select(
        F.col(f"d.{name}").alias(name),
        (F.coalesce(F.col("cur.order_count"), F.lit(0)) + F.col("d.d_count")).alias("order_count"),
        (F.coalesce(F.col("cur.amount_count"), F.lit(0)) + F.col("d.d_amounts")).alias("amount_count"),
        (F.coalesce(F.col("cur.total_amount"), F.lit(0).cast(TOTAL)) + F.coalesce(F.col("d.d_total"), F.lit(0).cast(TOTAL)))
        .cast(TOTAL)
        .alias("total_amount"),
    )


class IncrementalSummary:
    """Per-group row count and exact amount total, updated from old and new versions."""

    def __init__(self, spark: SparkSession, path: str, group: str, group_type: T.DataType):
        schema = T.StructType(
            [
                T.StructField(group, group_type),
                T.StructField("order_count", T.LongType()),
                T.StructField("amount_count", T.LongType()),
                T.StructField("total_amount", TOTAL),
            ]
        )
        self.group = group
        self.table = KeyedTable.create(spark, path, schema, [group], [BATCH])

    def apply(self, old: DataFrame, new: DataFrame, group: Column, amount: str, batch_id: int) -> bool:
        """Retract ``old`` rows and add ``new`` rows; write the touched groups as batch ``batch_id``."""
        if self.table.is_committed(batch_id):
            return False
        g = self.group
        delta = signed_delta(old, new, group, g, amount).persist()
        last = self.table.last_batch()
        current = (
            self.table.merged(last, keys=delta.select(g))
            .where(~F.col("_deleted"))
            .select(g, "order_count", "amount_count", "total_amount")
            if last is not None
            else self.table.spark.createDataFrame([], self.table.schema)
        )
        updated = apply_delta(current, delta, g)
        written = self.table.write_batch(updated, batch_id, deleted=F.col("order_count") <= 0)
        delta.unpersist()
        return written

    def read(self) -> DataFrame:
        """The summary: ``order_count`` and ``total_amount`` (null when no amount is known)."""
        rows = self.table.snapshot()
        return rows.select(
            self.group,
            "order_count",
            F.when(F.col("amount_count") > 0, F.col("total_amount")).alias("total_amount"),
        )
