"""Order disagreement between two orderings of the same items, per group.

``inversions_per_group`` counts, per group, the pairs of items that one
ordering puts one way and the other the opposite way (the Kendall distance),
without emitting pairs.  It follows merge sort: items are numbered by the
first ordering, and at each level ``k`` every block of ``2^(k+1)`` numbers
splits into a left and a right half.  A pair is counted at the one level
where its items fall into different halves of the same block; there, for
each right-half item, the left-half items that come later in the second
ordering are a running count over the block sorted by the second ordering.

Each item is expanded once per level (``log2`` of its group's size), so the
work per group grows as ``n log n``.  Numbers and running counts come from
ranges of equal size with counts carried between them, so neither a group with
most of the items nor its largest blocks go to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.ranges import in_ranges, with_running_count
from changeflow.operators.skew import left_join_spread


def inversions_per_group(
    items: DataFrame,
    group: Sequence[str],
    first: Sequence[Column],
    second: Sequence[Column],
    ranges: int | None = None,
) -> DataFrame:
    """Per group: ``items`` (count) and ``inversions``.

    A pair is inverted when ``first`` orders it one way and ``second``
    strictly the other way.  Pairs tied on ``first`` are never inverted
    (ties are broken by ``second``); ``second`` must not tie.
    """
    group, order = list(group), ["_first", "_second"]
    rows = items.select(*group, F.struct(*first).alias("_first"), F.struct(*second).alias("_second"))
    numbered = with_running_count(in_ranges(rows, group, order, ranges), group, order, F.lit(True), "_p")
    numbered = numbered.select(F.struct(*group).alias("_group"), "_second", (F.col("_p") - 1).alias("_p"))
    sizes = numbered.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
    levels = F.greatest(F.ceil(F.log2(F.col("_n").cast("double"))).cast("int"), F.lit(1))
    halves = (
        left_join_spread(numbered, sizes, "_group")
        .select("_group", "_p", "_second", F.explode(F.sequence(F.lit(0), levels - 1)).alias("_k"))
        .select(
            "_group",
            "_second",
            "_k",
            F.expr("shiftright(_p, _k + 1)").alias("_block"),
            (F.expr("shiftright(_p, _k)") % 2 == 0).alias("_left"),
        )
    )
    block = ["_group", "_k", "_block"]
    counted = with_running_count(in_ranges(halves, block, ["_second"], ranges), block, ["_second"], F.col("_left"), "_lefts_before")
    right = F.when(F.col("_left"), 0).otherwise(1)
    per_block = counted.groupBy(*block).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(right).alias("_rights"), F.sum(right * F.col("_lefts_before")).alias("_in_order")
    )
    pairs = F.col("_rights") * (F.col("_n") - F.col("_rights"))
    return (
        per_block.groupBy("_group")
        .agg(
            F.sum(F.when(F.col("_k") == 0, F.col("_n"))).alias("items"),
            F.sum(pairs - F.col("_in_order")).cast("long").alias("inversions"),
        )
        .select("_group.*", "items", "inversions")
    )


def last_set_before(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    values: dict[str, Column],
    bucket: Column,
) -> DataFrame:
    """Add ``_before_<name>``: per key, the last non-null ``values[name]`` among earlier rows.

    Rows are ordered by the unique ``order`` column.  ``bucket`` cuts a
    key's rows into consecutive pieces of bounded size.  A window runs inside
    each, and a bucket's last non-null values, carried across buckets,
    cover the rows whose bucket has no earlier value.
    """
    key = list(key)
    staged = rows.select("*", *[v.alias(f"_set_{n}") for n, v in values.items()]).withColumn("_bucket", bucket)
    local = Window.partitionBy(*key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = staged.select(
        "*", *[F.last(F.col(f"_set_{n}"), ignorenulls=True).over(local).alias(f"_local_{n}") for n in values]
    )
    tails = staged.groupBy(*key, "_bucket").agg(
        *[
            F.max_by(F.col(f"_set_{n}"), F.when(F.col(f"_set_{n}").isNotNull(), F.col(order))).alias(f"_tail_{n}")
            for n in values
        ]
    )
    across = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bridges = tails.select(
        *key, "_bucket", *[F.last(F.col(f"_tail_{n}"), ignorenulls=True).over(across).alias(f"_bridge_{n}") for n in values]
    )
    cond = None
    for k in key:
        c = with_local[k].eqNullSafe(bridges[k])
        cond = c if cond is None else cond & c
    cond = cond & (with_local["_bucket"] == bridges["_bucket"])
    joined = with_local.join(bridges, cond, "left").select(
        with_local["*"], *[bridges[f"_bridge_{n}"] for n in values]
    )
    out = joined
    for n in values:
        out = out.withColumn(f"_before_{n}", F.coalesce(F.col(f"_local_{n}"), F.col(f"_bridge_{n}")))
    drop = ["_bucket"] + [f"_{p}_{n}" for n in values for p in ("set", "local", "bridge")]
    return out.drop(*drop)
