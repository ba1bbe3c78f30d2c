"""Connected components of a link table, by alternating large and small stars.

Each round hangs every node on the smallest node it can see, in two aggregations.  The
number of rounds grows with the logarithm of the longest chain of links, and no node's links
are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long), the component being its smallest node.

    Direction, repeats, self-links and nulls in ``links`` do not matter; no links give no rows.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select(F.col("v"), F.col("u"))).toDF("u", "v")
        hub = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(hub, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = written(small.select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
