"""Order summaries: counts, exact decimal totals and means per group.

All of them are hash aggregates with partial aggregation before the
shuffle, so a user owning a tenth of the orders adds one partial row per map
task rather than a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_totals(df: DataFrame, by: Sequence[str], amount: str = "amount", with_mean: bool = False) -> DataFrame:
    """Per group: ``order_count`` (all rows), ``total_amount`` (exact sum of non-null
    amounts, null when there are none) and, optionally, ``avg_amount``."""
    aggs = [F.count(F.lit(1)).alias("order_count"), F.sum(amount).alias("total_amount")]
    if with_mean:
        aggs.append(F.avg(amount).alias("avg_amount"))
    return df.groupBy(*by).agg(*aggs)


def amount_stats(df: DataFrame, amount: str = "amount") -> DataFrame:
    """One row: row count, exact sum, mean (rounded half-up to the result scale) and maximum."""
    return df.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(amount).alias("total_amount"),
        F.avg(amount).alias("avg_amount"),
        F.max(amount).alias("max_amount"),
    )


def day_string(ts_col: str) -> F.Column:
    """``yyyy-MM-dd`` of a timestamp without time zone (null stays null)."""
    return F.date_format(F.col(ts_col).cast("date"), "yyyy-MM-dd")
