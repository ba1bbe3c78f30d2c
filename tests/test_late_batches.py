"""Batches that arrive after later ones, before and after compaction, and offsets of many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.keyed_table import KeyedTable, SumTable
from changeflow.sources import topic
from changeflow.workspace import new_run_dir

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType())])


def total(table):
    return table.snapshot().agg(F.sum("n")).first()[0]


def load(spark, table, *rows):
    return table.write_batches(spark.createDataFrame(rows, "batch long, id long, n long"), "batch")


@pytest.mark.parametrize("kind", [KeyedTable, SumTable])
@pytest.mark.parametrize("compacted", [False, True])
def test_a_late_batch_counts_once(spark, kind, compacted):
    table = kind.create(spark, new_run_dir(spark, "late"), SCHEMA, ["id"])
    assert load(spark, table, (1, 1, 10), (5, 2, 100)) == (1, 5)
    assert table.is_committed(5) and not table.is_committed(3)
    if compacted:
        assert table.compact(min_files=1) == 1
    assert load(spark, table, (3, 3, 1000), (5, 2, 7)) == (3, 3)
    assert table.is_committed(3) and total(table) == 1110
    assert load(spark, table, (1, 1, 10), (3, 3, 1000)) is None
    assert table.write_batch(spark.createDataFrame([(4, 10000)], SCHEMA), 4)
    assert not table.write_batch(spark.createDataFrame([(4, 10000)], SCHEMA), 4)
    assert total(table) == 11110
    if compacted:
        assert table.compact(min_files=1) == 1 and table.pending_commits() == 0
        assert total(table) == 11110


def test_an_older_version_that_arrives_late_loses(spark):
    table = KeyedTable.create(spark, new_run_dir(spark, "late"), SCHEMA, ["id"])
    load(spark, table, (1, 1, 10), (5, 1, 50))
    table.compact(min_files=1)
    load(spark, table, (3, 1, 30))
    assert total(table) == 50
    assert table.snapshot(as_of=4).first().n == 30


def test_offsets_of_many_tasks_are_unique(spark):
    folder = new_run_dir(spark, "topic")
    for batch in (0, 1):
        records = spark.range(400).repartition(200).select(F.lit(None).alias("key"), F.col("id").cast("string").alias("value"))
        topic.publish(records, folder, "t", batch)
    rows = topic.read_topic(spark, folder)
    assert rows.count() == rows.select("offset").distinct().count() == 800
