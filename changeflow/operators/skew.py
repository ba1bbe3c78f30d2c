"""Joins whose left side has keys with a large share of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many rows of the left side is spread, so there are at most so many such keys.
HOT_ONE_IN = 1000
#: Parts that the rows of a hot key are spread over.
PARTS = 64


def left_join_spread(left: DataFrame, right: DataFrame, key: str, hot_one_in: int = HOT_ONE_IN, parts: int = PARTS) -> DataFrame:
    """Left join on ``key`` (null matches nothing), in which no task gets all rows of a hot key.

    Left rows of hot keys are dealt over ``parts``, and the right rows of these keys are copied to each part.
    ``left`` is read twice.
    """
    rows = left.groupBy(key).count()
    total = rows.agg((F.sum("count") / hot_one_in).alias("_bound"))
    hot = rows.join(F.broadcast(total), F.col("count") > F.col("_bound")).where(F.col(key).isNotNull()).select(key, F.lit(parts).alias("_parts"))
    hot = F.broadcast(hot)  # at most hot_one_in rows
    others = [c for c in left.columns if c != key]
    part = F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(*others), "_parts")).cast("int")
    dealt = left.join(hot, key, "left").withColumn("_part", part).drop("_parts")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    copied = right.join(hot, key, "left").withColumn("_part", copies).drop("_parts")
    return dealt.join(copied, [key, "_part"], "left").drop("_part")
