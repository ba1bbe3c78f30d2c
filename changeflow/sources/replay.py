"""Replay a recorded table as a stream of arriving files.

A file-stream source picks up new files in a folder as micro-batches.  To
backfill a stream job from a recorded table (or to re-run it), the table's
rows are grouped into arrivals, and the job drains each arrival before the
next one comes.  Rows are copied unchanged; only their grouping is chosen here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.sources import fs


def arrival_groups_by_hash(df: DataFrame, groups: int) -> Column:
    """Spread rows over ``groups`` arrival groups by a hash of the whole row."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(groups))


def arrival_groups_by_range(col: str, lo: int, hi: int, groups: int) -> Column:
    """Consecutive ranges of an ordering column (such as a file or batch number)."""
    width = max(1, (hi - lo + groups) // groups)
    return F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("int")


class LogReplay:
    """Replays a recorded table as arriving files, one run of the job for each arrival.

    All groups are staged in one write job without a shuffle: every task
    writes its part of each group.  A group *arrives* when its folder is
    renamed into the one that the stream reads.  Each run resumes from the
    checkpoint of the run before, and its micro-batch is one group.
    Groups default to a hash of the whole row, so arrival order carries no
    meaning, as in the source.
    """

    def __init__(self, spark, table: DataFrame, schema: T.StructType, run_dir: str, groups: int = 6, group: Column | None = None):
        self.spark = spark
        self.run = run_dir
        self.table = table
        self.schema = schema
        self.groups = groups
        self.group = group if group is not None else arrival_groups_by_hash(table, groups)
        self.incoming = f"{run_dir}/incoming"
        self.staged = f"{run_dir}/staged"
        self.checkpoint = f"{run_dir}/checkpoint"

    def stream(self) -> DataFrame:
        """The arrived groups as a file stream."""
        return self.spark.readStream.schema(self.schema).option("recursiveFileLookup", True).parquet(self.incoming)

    def run_with_restart(self, start_run) -> None:
        """Call ``start_run(stream, checkpoint)`` after each group has arrived."""
        self.table.withColumn("_arrival", self.group).write.partitionBy("_arrival").parquet(self.staged)
        fs.mkdirs(self.spark, self.incoming)
        for g in range(self.groups):
            for folder in fs.glob_names(self.spark, f"{self.staged}/_arrival={g}"):
                fs.rename(self.spark, folder, f"{self.incoming}/group-{g:05d}")
            start_run(self.stream(), self.checkpoint)
