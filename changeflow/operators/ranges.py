"""Scans in order over ranges of equal size, whatever the share of a key.

A window per key sends all rows of a key to one task.  Here the rows, ordered by key and then by time, are cut
into ranges of about equal size, so a key with many rows spans several of them.  Each range is scanned alone.  What
a scan has to know of the ranges around it (the last row before, the first row after, a count so far) comes from a table
with a few rows per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.workspace import new_run_dir

RANGE = "_range"


def in_ranges(rows: DataFrame, key: Sequence[str], order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """The rows with ``_range``, which rises with ``key`` and ``order``; Spark picks the number of ranges by default.

    The borders come from a sample of the rows, so the result is stored and read back: later steps see the same ranges.
    """
    by = [*key, *order]
    dealt = rows.repartitionByRange(*by) if ranges is None else rows.repartitionByRange(ranges, *by)
    dealt = dealt.withColumn(RANGE, F.spark_partition_id())
    path = new_run_dir(rows.sparkSession, "ranges")
    dealt.write.parquet(path)
    return rows.sparkSession.read.schema(dealt.schema).parquet(path)


def with_neighbours(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, before: str = "_before", after: str = "_after"
) -> DataFrame:
    """Rows of :func:`in_ranges` (or some of them) with ``value`` of the row before and after them within their key.

    Both are null at the ends of a key.  ``order`` has to tell the rows of a key apart.
    """
    said = F.struct(F.struct(*key).alias("key"), value.alias("value"))
    place = F.struct(*key, *order)
    borders = rows.groupBy(RANGE).agg(F.min_by(said, place).alias("first"), F.max_by(said, place).alias("last"))
    along = Window.orderBy(RANGE)  # one row per range
    borders = borders.select(RANGE, F.lag("last").over(along).alias("_last_before"), F.lead("first").over(along).alias("_first_after"))
    inside = Window.partitionBy(RANGE).orderBy(*key, *order)
    near = rows.join(F.broadcast(borders), RANGE).withColumns(
        {
            before: F.coalesce(F.lag(said).over(inside), "_last_before"),
            after: F.coalesce(F.lead(said).over(inside), "_first_after"),
        }
    )
    same = lambda other: F.when(F.col(other)["key"].eqNullSafe(F.struct(*key)), F.col(other)["value"])
    return near.withColumns({before: same(before), after: same(after)}).drop("_last_before", "_first_after")


def with_running_count(rows: DataFrame, key: Sequence[str], order: Sequence[str], counted: Column, name: str) -> DataFrame:
    """Rows of :func:`in_ranges` with the number of rows up to them, within their key, for which ``counted`` holds."""
    flagged = rows.withColumn("_flag", F.when(counted, 1).otherwise(0).cast("long"))
    # Only the first and last key of a range can go on in another one.
    place = F.struct(*key)
    ends = rows.groupBy(RANGE).agg(F.array(F.min(place), F.max(place)).alias("ends"))
    ends = ends.select(F.explode("ends").alias("_key")).distinct()
    split = flagged.join(F.broadcast(ends), place.eqNullSafe(F.col("_key"))).groupBy("_key", RANGE).agg(F.sum("_flag").alias("_n"))
    earlier = Window.partitionBy("_key").orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    split = split.select("_key", F.col(RANGE).alias("_at"), F.sum("_n").over(earlier).alias("_carried"))
    inside = Window.partitionBy(RANGE, *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = flagged.withColumn(name, F.sum("_flag").over(inside))
    joined = counts.join(F.broadcast(split), (F.col(RANGE) == F.col("_at")) & place.eqNullSafe(F.col("_key")), "left")
    return joined.withColumn(name, F.col(name) + F.coalesce("_carried", F.lit(0))).drop("_flag", "_key", "_at", "_carried")
