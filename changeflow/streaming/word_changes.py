"""Changelog of a running word count, emitted by the stream itself.

The stream keeps one number per word in its state: the count so far.  For every file that holds a word it emits the
old and the new count.  Tasks count the words of their rows before these are sent to the word's state, so a word that
makes up a third of the stream is a few rows per task there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from changeflow.sources import fs

CHANGES = T.StructType(
    [
        T.StructField("file_no", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("row_kind", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["file_no", "word"]).aggregate([([], "count_all")])
        yield from counts.rename_columns(["file_no", "word", "n"]).to_batches()


def _changes(key: tuple[str], counts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Old and new count of one word for each file of the micro-batch, files ascending."""
    added: Counter = Counter()
    for part in counts:
        added.update(part.groupby("file_no")["n"].sum().to_dict())
    count, rows = state.get[0] if state.exists else 0, []
    for file_no in sorted(added):
        if count:
            rows.append((file_no, key[0], "-U", count))
        rows.append((file_no, key[0], "+U" if count else "+I", count + added[file_no]))
        count += added[file_no]
    state.update((int(count),))
    yield pd.DataFrame(rows, columns=CHANGES.fieldNames())


def word_changes(words: DataFrame) -> DataFrame:
    """Stream of (file_no, word, row_kind, cnt) from one of words with their ``file_no``.

    A word's first file gives ``+I``, later ones ``-U`` with the old and ``+U`` with the new count.  Files have to arrive in
    ascending order; several may share a micro-batch.  Null words are not counted.
    """
    counts = words.where(F.col("word").isNotNull()).select("file_no", "word").mapInArrow(_counted, "file_no int, word string, n long")
    return counts.groupBy("word").applyInPandasWithState(_changes, CHANGES, "cnt long", "append", GroupStateTimeout.NoTimeout)


class ChangelogSink:
    """``foreachBatch`` function that stores each micro-batch of changes once."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        if not fs.write_once(changes, f"{self.path}/batch={batch_id}"):
            changes.write.format("noop").mode("overwrite").save()  # stored before a stop; the counts still have to move on

    def read(self, spark: SparkSession) -> DataFrame:
        return fs.read_committed(spark, self.path, CHANGES, "batch").select(*CHANGES.fieldNames())
