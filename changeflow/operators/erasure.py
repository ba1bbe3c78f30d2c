"""Erases personal data of deleted rows from a stored change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.envelope import log_position, row_image
from changeflow.operators.skew import left_join_spread


def without_deleted(log: DataFrame, key: str, personal: Sequence[str]) -> DataFrame:
    """The change log with the ``personal`` fields set to null in every image of a row that is deleted now.

    Rows are told apart by database, table and ``key``.  One is deleted if its last change in log order is a
    delete; one that was inserted again is not.  Changes without an image or key decide nothing, and lost
    images stay lost.  All rows come back, repeated ones too, and a second run changes nothing.
    """
    last = F.max_by("op", F.struct(log_position(), "op")).alias("last")
    deleted = log.withColumn("_row", _row(row_image()[key])).where("_row IS NOT NULL").groupBy("_row").agg(last).where("last = 'd'")
    deleted = deleted.select("_row", F.lit(True).alias("_gone"))
    # Both images of a change nearly always have one key, so one join decides for both.
    moved = F.coalesce(F.col("before")[key] != F.col("after")[key], F.lit(False))
    one = _erased(log.where(~moved), deleted, F.coalesce(F.col("after")[key], F.col("before")[key]), ("before", "after"), personal)
    two = log.where(moved)
    for image in ("before", "after"):
        two = _erased(two, deleted, F.col(image)[key], (image,), personal)
    return one.unionByName(two)


def _row(key: Column) -> Column:
    """What tells a source row apart, or null without a key."""
    return F.when(key.isNotNull(), F.to_json(F.struct(F.col("source.db"), F.col("source.table"), key.alias("key"))))


def _erased(log: DataFrame, deleted: DataFrame, key: Column, images: Sequence[str], personal: Sequence[str]) -> DataFrame:
    """``log`` with the personal fields of ``images`` set to null where ``key`` names a deleted row."""
    # A change without any key matches nothing; a random-looking name of its own keeps these from meeting in one task.
    named = log.withColumn("_row", F.coalesce(_row(key), F.concat(F.lit("none "), F.xxhash64("ts_ms", "source").cast("string"))))
    marked = left_join_spread(named, deleted, "_row")
    for image in images:
        fields = log.schema[image].dataType
        blank = F.col(image)
        for name in personal:
            blank = blank.withField(name, F.lit(None).cast(fields[name].dataType))
        marked = marked.withColumn(image, F.when(F.col("_gone"), blank).otherwise(F.col(image)))
    return marked.select(log.columns)
