"""A stored, day-partitioned summary of a keyed orders table, refreshed incrementally.

The summary holds, per ``ds`` (``yyyy-MM-dd`` of order_time), the number of
current orders and their exact total, as Parquet partitioned by ``ds``.  A
refresh looks only at the batches committed since the previous refresh:
the versions those batches replaced are retracted from their days and the
new versions added to theirs, and only the touched days are written, as a
new ``refresh=<batch>`` folder; readers take the newest row of each day.
A touched day left with no orders gets a zero row, which readers skip;
nothing is overwritten or deleted.  Each day also stores how many of its amounts are known, so a day
whose amounts are all null reads a null total.  Run
:meth:`DailySummary.refresh` at least hourly, for example from
:func:`changeflow.streaming.refresh.refresh_every`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.incremental import apply_delta, old_and_new_versions, signed_delta
from changeflow.operators.keyed_table import KeyedTable
from changeflow.operators.latest import latest_per_key
from changeflow.operators.summaries import day_string
from changeflow.sources import fs

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("order_count", T.LongType()),
        T.StructField("amount_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(20, 2)),
        T.StructField("ds", T.StringType()),
    ]
)


class DailySummary:
    """Order count and total per day of a keyed orders table."""

    def __init__(self, spark: SparkSession, path: str, table: KeyedTable, time_col: str = "order_time"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = table
        self.time_col = time_col

    def _refreshed_upto(self) -> int | None:
        markers = fs.glob_names(self.spark, f"{self.path}/data/refresh=*/attempt=*/_SUCCESS")
        done = [int(m.rsplit("/", 3)[-3].split("=", 1)[1]) for m in markers]
        return max(done) if done else None

    def refresh(self) -> int:
        """Bring the days touched since the last refresh up to date; returns the number of days written.

        The first refresh computes every day from the table's snapshot.  Later
        ones take the keys written since, read their previous and current
        versions in one pass, turn them into per-day changes (retractions and
        additions), add those to the stored rows of the touched days (read by
        partition pruning) and write just those days as the new refresh.
        """
        upto = self.table.last_batch()
        after = self._refreshed_upto()
        if upto is None or (after is not None and upto <= after):
            return 0
        if after is None:
            current = self.table.snapshot(as_of=upto, columns=[self.time_col, "amount"]).withColumn(
                "ds", day_string(self.time_col)
            )
            result = current.groupBy("ds").agg(
                F.count(F.lit(1)).alias("order_count"),
                F.count("amount").alias("amount_count"),
                F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
            )
            return self._write(result, upto)
        keys = self.table.changes(after=after, upto=upto).select(*self.table.key).distinct().persist()
        old, new = old_and_new_versions(self.table, keys, after, upto, [self.time_col, "amount"])
        delta = signed_delta(old, new, day_string(self.time_col), "ds", "amount").persist()
        # One entry per touched day: bounded by the calendar, not by the data.
        touched = [r[0] for r in delta.select("ds").collect()]
        stored = self._stored(touched)
        days = self._write(apply_delta(stored, delta, "ds"), upto)
        delta.unpersist()
        keys.unpersist()
        return days

    def _stored(self, days: list | None = None) -> DataFrame:
        """The newest stored row of each day (optionally only ``days``), zero rows included."""
        rows = fs.read_committed(self.spark, f"{self.path}/data", SUMMARY_SCHEMA, "refresh")
        if days is not None:
            named = [d for d in days if d is not None]
            rows = rows.where(F.col("ds").isin(named) | (F.col("ds").isNull() if None in days else F.lit(False)))
        newest = latest_per_key(rows.withColumn("refresh", F.col("refresh").cast("long")), ["ds"], ["refresh"])
        return newest.select("order_count", "amount_count", "total_amount", "ds")

    def _write(self, rows: DataFrame, upto: int) -> int:
        rows = rows.select("order_count", "amount_count", "total_amount", "ds").persist()
        fs.write_once(rows.repartition("ds"), f"{self.path}/data/refresh={upto}", partition_by=["ds"])
        days = rows.count()
        rows.unpersist()
        return days

    def read(self) -> DataFrame:
        """The stored summary: one row per day with at least one current order."""
        if self._refreshed_upto() is None:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA).select("ds", "order_count", "total_amount")
        return self._stored().where(F.col("order_count") > 0).select(
            "ds",
            "order_count",
            F.when(F.col("amount_count") > 0, F.col("total_amount")).alias("total_amount"),
        )
