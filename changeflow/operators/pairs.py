"""Counts how often two items occur together in the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.skew import left_join_spread


def counted_together(members: DataFrame, group: str, item: str) -> DataFrame:
    """(item_a, item_b, both, n_a, n_b) for every two items that share a group, item_a being the smaller.

    ``both`` counts the groups with both items, ``n_a`` and ``n_b`` those with each.  Repeated rows count once,
    and rows with a null group or item not at all.  The items of a group that holds a large share of the rows
    are dealt over many tasks, and pairs are summed before they are exchanged.
    """
    distinct = members.select(F.col(group).alias("group"), F.col(item).alias("item")).where("group IS NOT NULL AND item IS NOT NULL").distinct()
    left, right = distinct.withColumnRenamed("item", "item_a"), distinct.withColumnRenamed("item", "item_b")
    both = left_join_spread(left, right, "group").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("both"))
    alone = distinct.groupBy("item").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        both = both.join(alone.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    return both.select("item_a", "item_b", "both", "n_a", "n_b")
