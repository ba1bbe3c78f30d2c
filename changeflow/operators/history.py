"""History of changing rows: time spans of equal versions, versions in force on a day, and breaks in the log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.envelope import log_position, row_image
from changeflow.operators.ranges import in_ranges, with_neighbours, with_running_count


def version_spans(
    changes: DataFrame, key: str, order: Sequence[str], values: Sequence[str], deleted: str, time: str, ranges: int | None = None
) -> DataFrame:
    """Every version of each key with the span in which it held: key, version_no, values, valid_from, valid_to, is_current.

    A change starts a version unless it deletes the row or repeats the ``values`` that stand.  The version ends when
    the next one starts or the row is deleted.  A row inserted again after a delete starts a version even if nothing
    in it has changed.  Nulls count as equal.
    """
    state = F.struct(F.col(deleted).alias("deleted"), F.struct(*values).alias("values"))
    rows = with_neighbours(in_ranges(changes, [key], order, ranges), [key], order, state, after="_unused").drop("_unused")
    repeats = ~F.col("_before")["deleted"] & F.col("_before")["values"].eqNullSafe(F.struct(*values))
    starts = ~F.col(deleted) & ~F.coalesce(repeats, F.lit(False))
    borders = rows.withColumn("_starts", starts).where(F.col("_starts") | F.col(deleted)).drop("_before")
    spans = with_neighbours(borders, [key], order, F.struct(F.col(time).alias("time")), after="_end")
    return with_running_count(spans, [key], order, F.col("_starts"), "version_no").where("_starts").select(
        key,
        "version_no",
        *values,
        F.col(time).alias("valid_from"),
        F.col("_end")["time"].alias("valid_to"),
        F.col("_end").isNull().alias("is_current"),
    )


def versions_as_of(times: DataFrame, versions: DataFrame, key: str, time: str, rank: str, values: Sequence[str]) -> DataFrame:
    """For every distinct (key, time) of ``times``: ``values`` of the version with the highest ``rank`` up to that time.

    Both tables have the columns ``key`` and ``time``.  Repeats are folded before anything is sorted, so a key costs
    one row for each distinct time, however many facts or versions it has.  Without a version the values are null.
    """
    asked = times.select(key, time).distinct().withColumn("_version", F.lit(None))
    known = versions.groupBy(key, time).agg(F.max(F.struct(rank, *values)).alias("_version"))
    both = known.withColumn("_asked", F.lit(False)).unionByName(
        asked.withColumn("_version", F.col("_version").cast(known.schema["_version"].dataType)).withColumn("_asked", F.lit(True))
    )
    so_far = Window.partitionBy(key).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("_version", F.max("_version").over(so_far)).where("_asked").select(key, time, *[F.col("_version")[v].alias(v) for v in values])


def log_breaks(envelopes: DataFrame, key: str, ranges: int | None = None) -> DataFrame:
    """Changes whose old row is not the row that the log last left for their key: key, op, file, pos, row, before, known.

    Such a change shows that changes before it are missing.  Redelivered copies are folded first; snapshot reads
    have no old row and never count; changes that lost both images are skipped.
    """
    order = ["_log", "_op", "_has_before", "before", "after"]  # the images only part changes at one log position
    changes = envelopes.dropDuplicates().where("before IS NOT NULL OR after IS NOT NULL").select(
        F.coalesce(F.col("after")[key], F.when(F.col("after").isNull(), F.col("before")[key])).alias(key),
        "before",
        "after",
        log_position().alias("_log"),
        F.col("op").alias("_op"),
        F.col("before").isNotNull().alias("_has_before"),
        *[F.col("source")[c].alias(c) for c in ("file", "pos", "row")],
    )
    rows = with_neighbours(in_ranges(changes, [key], order, ranges), [key], order, F.col("after"), before="known")
    broken = (F.col("_op") != "r") & ~F.col("before").eqNullSafe(F.col("known"))
    return rows.where(broken).select(key, F.col("_op").alias("op"), "file", "pos", "row", "before", "known")


def ordered_images(envelopes: DataFrame, fields: Sequence[str], time: Column) -> tuple[DataFrame, list[str]]:
    """Distinct changes as their image's ``fields``, ``_deleted`` and ``_time``, and the columns that order them by the log."""
    image = row_image()
    rows = envelopes.dropDuplicates().where(image.isNotNull()).select(
        *[image[f].alias(f) for f in fields],
        (F.col("op") == "d").alias("_deleted"),
        time.alias("_time"),
        log_position().alias("_log"),
        F.col("op").alias("_op"),
    )
    return rows, ["_log", "_op", *fields]
