"""The versions of changed rows before and after some batches, and what reading them costs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.incremental import old_and_new_versions, signed_delta
from changeflow.operators.keyed_table import KeyedTable
from changeflow.workspace import new_run_dir

BATCHES = [
    [(1, "a", 1, 10, False), (2, "a", 2, 10, False), (None, "b", 3, 10, False), (5, None, None, 10, False), (6, "c", 6, 10, False)],
    [(1, "a", 4, 20, False), (1, "a", 4, 20, False), (3, "b", 5, 20, False), (6, "c", 6, 20, True)],
    # 1 moves, 2 goes, 3 gets an older row, the row without a key changes, 4 is new, 6 stays deleted, 5 is not touched
    [(1, "b", 4, 30, False), (2, "a", 2, 30, True), (3, "z", 9, 15, False), (None, "b", None, 30, False), (4, None, 7, 30, False), (6, "c", 6, 15, False)],
]


@pytest.fixture
def table(spark):
    fields = T.StructType().add("id", "long").add("owner", "string").add("amount", "decimal(10,2)").add("seq", "long")
    table = KeyedTable.create(spark, f"{new_run_dir(spark, 'test')}/rows", fields, ["id"], ["seq"])
    for batch, rows in enumerate(BATCHES):
        table.write_batch(spark.createDataFrame(rows, "id long, owner string, amount long, seq long, deleted boolean"), batch, F.col("deleted"))
        if batch == 1:
            table.compact(1, 10)
    return table


def _rows(df):
    return sorted(((r["id"], r["owner"], None if r["amount"] is None else int(r["amount"])) for r in df.collect()), key=str)


def _plan_that_ran(old, new):
    delta = signed_delta(old, new, F.col("owner"), "owner", "amount")
    delta.collect()
    return delta._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


OLD = [(1, "a", 4), (2, "a", 2), (3, "b", 5), (None, "b", 3)]
NEW = [(1, "b", 4), (3, "b", 5), (4, None, 7), (None, "b", None)]


def test_versions_of_touched_rows(table):
    keys = table.changes(after=1, upto=2).select("id").distinct()
    old, new = old_and_new_versions(table, keys, 1, 2, ["owner", "amount"])
    assert (_rows(old), _rows(new)) == (OLD, NEW)


def test_written_rows_are_not_looked_up_by_their_own_keys(table):
    old, new = old_and_new_versions(table, None, 1, 2, ["owner", "amount"])
    assert (_rows(old), _rows(new)) == (OLD, NEW)
    looked_up = old_and_new_versions(table, table.changes(1, 2).select("id").distinct(), 1, 2, ["owner", "amount"])
    assert _plan_that_ran(old, new).count("LeftSemi") == _plan_that_ran(*looked_up).count("LeftSemi") - 1


def test_versions_of_chosen_rows(spark, table):
    keys = spark.createDataFrame([(1,), (5,), (9,)], "id long")
    old, new = old_and_new_versions(table, keys, 1, 2)
    assert (_rows(old), _rows(new)) == ([(1, "a", 4), (5, None, None)], [(1, "b", 4), (5, None, None)])


def test_first_batch_has_no_old_versions(table):
    keys = table.changes(upto=0).select("id").distinct()
    old, new = old_and_new_versions(table, keys, None, 0, ["owner", "amount"])
    assert _rows(old) == []
    assert len(_rows(new)) == 5


def test_a_change_reads_each_stored_row_once(table):
    keys = table.changes(after=1, upto=2).select("id").distinct()
    old, new = old_and_new_versions(table, keys, 1, 2, ["owner", "amount"])
    scans = [line for line in _plan_that_ran(old, new).splitlines() if "FileScan parquet" in line and "amount" in line.split("Batched")[0]]
    assert len(scans) == 2  # the compacted rows and the new batch
