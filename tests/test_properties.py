"""Properties of keyed tables and incremental summaries over random small histories."""

from __future__ import annotations

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.incremental import IncrementalSummary, old_and_new_versions
from changeflow.operators.keyed_table import KeyedTable, SumTable
from changeflow.operators.materialized import DailySummary
from changeflow.operators.summaries import day_string
from changeflow.workspace import new_run_dir

ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_time", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("seq", T.LongType()),
    ]
)

# Made-up order writes for the test: (key, user, day, amount or None, delete?).
writes = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.one_of(st.none(), st.integers(1, 3)),
        st.integers(1, 4),
        st.one_of(st.none(), st.integers(0, 500)),
        st.booleans(),
    ),
    min_size=1,
    max_size=25,
)


def _rows(history):
    import datetime as dt

    out = []
    for seq, (key, user, day, amount, deleted) in enumerate(history):
        cents = None if amount is None else Decimal(amount) / 100
        out.append((key, user, dt.datetime(2026, 3, day, 12, 0), cents, seq, deleted))
    return out


def _expected_live(history):
    live = {}
    for key, user, day, amount, deleted in history:
        if deleted:
            live.pop(key, None)
        else:
            live[key] = (user, day, amount)
    return live


def _load(spark, history, splits):
    table = KeyedTable.create(spark, f"{new_run_dir(spark, 'test')}/orders", ORDER, ["order_id"], ["seq"])
    rows = _rows(history)
    schema = "order_id long, user_id long, order_time timestamp_ntz, amount decimal(10,2), seq long, deleted boolean"
    bounds = [0, *sorted(splits), len(rows)]
    for batch, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        if hi > lo:
            df = spark.createDataFrame(rows[lo:hi], schema)
            table.write_batch(df, batch, deleted=F.col("deleted"))
    return table


@settings(max_examples=5, deadline=None)
@given(writes, st.lists(st.integers(0, 25), max_size=4))
def test_compaction_keeps_the_snapshot(spark, history, splits):
    splits = [s for s in splits if s < len(history)]
    table = _load(spark, history, splits)
    before = sorted(tuple(r) for r in table.snapshot().collect())
    table.compact(min_files=2, max_files=2)
    after = sorted(tuple(r) for r in table.snapshot().collect())
    assert before == after
    assert {r[0] for r in after} == set(_expected_live(history))


@settings(max_examples=5, deadline=None)
@given(writes, st.lists(st.integers(0, 25), max_size=4), st.integers(0, 1000))
def test_batches_in_any_arrival_order_give_the_same_table(spark, history, splits, seed):
    splits = [s for s in splits if s < len(history)]
    ordered = _load(spark, history, splits)
    shuffled_rows = list(enumerate(history))
    random.Random(seed).shuffle(shuffled_rows)
    # Rows keep their sequence numbers, so arrival order must not matter.
    table = KeyedTable.create(spark, f"{new_run_dir(spark, 'test')}/orders", ORDER, ["order_id"], ["seq"])
    rows = _rows(history)
    schema = "order_id long, user_id long, order_time timestamp_ntz, amount decimal(10,2), seq long, deleted boolean"
    picked = [rows[i] for i, _ in shuffled_rows]
    half = len(picked) // 2
    for batch, part in enumerate([picked[:half], picked[half:]]):
        if part:
            table.write_batch(spark.createDataFrame(part, schema), batch, deleted=F.col("deleted"))
    assert sorted(map(tuple, ordered.snapshot().collect())) == sorted(map(tuple, table.snapshot().collect()))


def _full_user_totals(history):
    totals = {}
    for user, _day, amount in _expected_live(history).values():
        count, amounts, total = totals.get(user, (0, 0, Decimal(0)))
        totals[user] = (count + 1, amounts + (amount is not None), total + (Decimal(amount) / 100 if amount is not None else 0))
    return {u: (c, t if a else None) for u, (c, a, t) in totals.items()}


@settings(max_examples=5, deadline=None)
@given(writes, st.lists(st.integers(0, 25), max_size=4))
def test_incremental_summary_equals_full_recomputation(spark, history, splits):
    splits = sorted({s for s in splits if 0 < s < len(history)})
    table = KeyedTable.create(spark, f"{new_run_dir(spark, 'test')}/orders", ORDER, ["order_id"], ["seq"])
    summary = IncrementalSummary(spark, f"{new_run_dir(spark, 'test')}/summary", "user_id", T.LongType())
    rows = _rows(history)
    schema = "order_id long, user_id long, order_time timestamp_ntz, amount decimal(10,2), seq long, deleted boolean"
    bounds = [0, *splits, len(rows)]
    prev = None
    for batch, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        table.write_batch(spark.createDataFrame(rows[lo:hi], schema), batch, deleted=F.col("deleted"))
        keys = table.changes(after=batch - 1, upto=batch).select("order_id").distinct()
        old, new = old_and_new_versions(table, keys, prev, batch)
        summary.apply(old, new, F.col("user_id"), "amount", batch)
        prev = batch
    got = {r["user_id"]: (r["order_count"], r["total_amount"]) for r in summary.read().collect()}
    assert got == _full_user_totals(history)


@settings(max_examples=4, deadline=None)
@given(writes, st.lists(st.integers(0, 25), max_size=3))
def test_daily_refreshes_equal_a_full_summary(spark, history, splits):
    splits = sorted({s for s in splits if 0 < s < len(history)})
    table = KeyedTable.create(spark, f"{new_run_dir(spark, 'test')}/orders", ORDER, ["order_id"], ["seq"])
    daily = DailySummary(spark, f"{new_run_dir(spark, 'test')}/daily", table)
    rows = _rows(history)
    schema = "order_id long, user_id long, order_time timestamp_ntz, amount decimal(10,2), seq long, deleted boolean"
    bounds = [0, *splits, len(rows)]
    for batch, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        table.write_batch(spark.createDataFrame(rows[lo:hi], schema), batch, deleted=F.col("deleted"))
        daily.refresh()
    full = (
        table.snapshot()
        .groupBy(day_string("order_time").alias("ds"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("t"))
    )
    want = {r["ds"]: (r["n"], r["t"]) for r in full.collect()}
    got = {r["ds"]: (r["order_count"], r["total_amount"]) for r in daily.read().collect()}
    assert got == want


def test_sum_table_folds_loads_like_one_pass(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    table = SumTable.create(spark, f"{new_run_dir(spark, 'test')}/sums", schema, ["k"])
    loads = [[("a", 1), ("b", 2)], [("a", -1), (None, 5)], [("b", 3), ("a", 4)]]
    for i, load in enumerate(loads):
        table.write_batch(spark.createDataFrame(load, "k string, n long"), i)
    table.compact(min_files=2, max_files=2)
    got = {r["k"]: r["n"] for r in table.snapshot().collect()}
    assert got == {"a": 4, "b": 5, None: 5}
