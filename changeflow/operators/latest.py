"""Latest row per key: the merge rule of every keyed table and mirror.

``latest_per_key`` keeps, per key, the row with the greatest ordering value.
It is a ``groupBy`` with ``max`` over a struct of (ordering, payload), so
Spark combines partial winners on the map side before the shuffle: a hot key
(one user owning a tenth of the rows) costs one partial row per map task,
not one task holding the whole group.  Ties on the ordering are broken by the
payload itself, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """Per ``key``, the row whose ``order`` values are greatest (compared left to right).

    Returns the key columns followed by ``payload`` (default: every non-key
    column) from the winning row.  Nulls in ordering values sort lowest.
    """
    key = list(key)
    if payload is None:
        payload = [c for c in df.columns if c not in key]
    winner = F.max(
        F.struct(
            F.struct(*[_as_col(c) for c in order]).alias("o"),
            F.struct(*[F.col(c) for c in payload]).alias("v"),
        )
    )
    return (
        df.groupBy(*key)
        .agg(winner.alias("_w"))
        .select(*key, *[F.col("_w.v")[c].alias(c) for c in payload])
    )
