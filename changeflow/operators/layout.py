"""Physical layouts: hash buckets and key clustering.

``write_bucketed`` stores rows as a Spark bucketed table: every key hashes to
one of N buckets, each bucket's rows sit in files sorted by the key, and the
catalog records the layout, so later aggregations and joins on the key skip
the shuffle and equality filters read one bucket.  The bucket of a stored
row is visible in its file name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int, table: str | None = None) -> str:
    """Write ``df`` to the new folder ``path`` in ``buckets`` hash buckets on ``key``, sorted by it.

    Rows are first hash-partitioned by the key into as many tasks as their
    size asks for, so a large bucket has several sorted files.  Returns the
    catalog table name.
    """
    name = table or f"bucketed_{uuid.uuid4().hex[:12]}"
    (
        df.repartition(F.col(key))
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(name)
    )
    return name


def stored_bucket() -> Column:
    """The bucket a row was read from, taken from its file name (``..._<bucket>.c000...``)."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})\.c\d{3}", 1).cast("int")


def count_above(df: DataFrame, key: str, bound: int) -> DataFrame:
    """One row: ``cnt``, the number of rows whose ``key`` exceeds ``bound``."""
    return df.where(F.col(key) > F.lit(bound)).agg(F.count(F.lit(1)).alias("cnt"))
