"""Changelogs derived from the versions stored in a keyed table.

A keyed table stores every written version of a key.  Read as a changelog
from a start batch, it yields the rows standing at that batch as ``+I``
and then, for each later write, ``-U`` (the version it replaced) followed by
``+U`` (the new version), or ``+I`` when the key had no earlier version.
No step sends all versions of one key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.latest import latest_per_key
from changeflow.operators.ranges import in_ranges, with_neighbours


def versions_as_changelog(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    batch_col: str,
    start_batch: int,
    seq_col: str,
    ranges: int | None = None,
) -> DataFrame:
    """Changelog of the versions in ``rows`` from ``start_batch`` on.

    The versions standing at the start batch come from the latest row per
    key among batches up to it (an aggregation with map-side combine).
    Each later write finds the version it replaced within ranges of equal
    size, so a key written very often is spread over many tasks.  Output columns: ``row_kind``, ``seq`` (the causing write's
    ``seq_col``; null for rows standing at the start), the key and
    ``fields``; rows come in write order, ``-U`` before ``+U``.
    """
    key = list(key)
    batch = F.col(batch_col)
    standing = latest_per_key(rows.where(batch <= start_batch), key, order, payload=list(fields)).select(
        F.lit("+I").alias("row_kind"),
        F.lit(None).cast("long").alias("seq"),
        *key,
        *fields,
        F.lit(0).alias("_rank"),
    )
    linked = with_neighbours(in_ranges(rows, key, order, ranges), key, order, F.struct(*fields), before="_prev")
    later = linked.where(batch > start_batch)
    had_prev = F.col("_prev").isNotNull()
    old = F.struct(
        F.when(had_prev, F.lit("-U")).alias("row_kind"),
        F.lit(1).alias("_rank"),
        *[F.col("_prev")[f].alias(f) for f in fields],
    )
    new = F.struct(
        F.when(had_prev, F.lit("+U")).otherwise(F.lit("+I")).alias("row_kind"),
        F.lit(2).alias("_rank"),
        *[F.col(f).alias(f) for f in fields],
    )
    changed = later.select(
        *key,
        F.col(seq_col).alias("seq"),
        F.explode(F.filter(F.array(old, new), lambda s: s["row_kind"].isNotNull())).alias("_c"),
    ).select(
        F.col("_c.row_kind").alias("row_kind"),
        "seq",
        *key,
        *[F.col("_c")[f].alias(f) for f in fields],
        F.col("_c._rank").alias("_rank"),
    )
    return (
        standing.unionByName(changed)
        .orderBy(F.asc_nulls_first("seq"), "_rank", *key)
        .drop("_rank")
    )
