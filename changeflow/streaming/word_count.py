"""Running word count upserted into a keyed ``word_count`` table.

The stream keeps a count per word in Spark's state store (update mode), so
each micro-batch emits only the words it changed, with their new totals;
``foreachBatch`` upserts those rows into a :class:`KeyedTable` keyed by word.
A replayed micro-batch finds its batch committed and only drains its rows
(the state update still has to run), so a restart neither loses nor
double-counts.  State grows with the number of distinct words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators.keyed_table import BATCH, KeyedTable
from changeflow.streaming.runner import run_available, start_continuous

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])


def running_counts(words: DataFrame, word: str = "word") -> DataFrame:
    """Streaming count per non-null word, compared exactly."""
    return words.where(F.col(word).isNotNull()).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def word_count_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable.create(spark, path, WORD_COUNT_SCHEMA, ["word"], [BATCH])


class UpsertCounts:
    """``foreachBatch`` function upserting changed counts into the word_count table."""

    def __init__(self, table: KeyedTable):
        self.table = table

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        if self.table.is_committed(batch_id):
            changed.write.format("noop").mode("overwrite").save()
            return
        self.table.write_batch(changed, batch_id)
        self.table.compact()


def run_word_count(
    spark: SparkSession,
    words: DataFrame,
    table_dir: str,
    checkpoint: str,
    continuous: bool = False,
    interval: str = "10 seconds",
) -> KeyedTable | StreamingQuery:
    """Word count job: ``words`` streams in, changed counts are upserted every trigger.

    A drained run returns the table; a continuous one returns its running query.
    """
    table = word_count_table(spark, table_dir)
    counts = running_counts(words)
    sink = UpsertCounts(table)
    if continuous:
        return start_continuous(counts, checkpoint, foreach_batch=sink, interval=interval, output_mode="update")
    run_available(counts, checkpoint, foreach_batch=sink, output_mode="update")
    return table
