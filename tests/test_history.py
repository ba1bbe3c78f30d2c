"""Histories, as-of reports and log audits equal plain folds over the rows in order, however the rows are cut into ranges."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from changeflow.functions.envelope import ORDER_ENVELOPE
from changeflow.operators.history import log_breaks, version_spans, versions_as_of
from changeflow.plans import events
from changeflow.sources.tables import read_table
from compare import assert_same


def made_up_changes():
    """Made-up changes (id, at, name, gone), most of them of one id, with repeats, deletes and null names."""
    rng = random.Random(2)
    ids = [1] * 400 + [rng.randrange(2, 40) for _ in range(200)] + [None] * 5
    return [(i, at, rng.choice(["a", "a", "b", None]), rng.random() < 0.15) for at, i in enumerate(rng.sample(ids, len(ids)))]


def folded(changes):
    """(id, version_no, name, from, to) by going through the changes in order."""
    held, count, out = {}, defaultdict(int), []
    for i, at, name, gone in changes:
        if i in held and (gone or held[i][0] != name):
            out.append((i, count[i], *held.pop(i), at))
        if not gone and i not in held:
            count[i] += 1
            held[i] = name, at
    return out + [(i, count[i], name, at, None) for i, (name, at) in held.items()]


@pytest.mark.parametrize("ranges", [1, 2, 13, None])
def test_version_spans_equal_a_fold(spark, ranges):
    rows = made_up_changes()
    df = spark.createDataFrame(rows, "id long, at long, name string, gone boolean").repartition(4)
    spans = version_spans(df, "id", ["at"], ["name"], "gone", "at", ranges).collect()
    # A delete without a standing version, and a later one, both end what stands before them.
    assert sorted(((r.id, r.version_no, r.name, r.valid_from, r.valid_to) for r in spans), key=str) == sorted(folded(rows), key=str)
    assert all(r.is_current == (r.valid_to is None) for r in spans)


def test_a_hot_id_spreads_over_ranges(spark):
    from changeflow.operators.ranges import RANGE, in_ranges

    rows = spark.range(20_000).select(F.lit(1).alias("id"), F.col("id").alias("at"))
    sizes = [r["count"] for r in in_ranges(rows, ["id"], ["at"], 8).groupBy(RANGE).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 4 * 20_000 / 8


def test_the_highest_rank_up_to_a_day_counts(spark):
    versions = spark.createDataFrame([(1, 5, 9, "late"), (1, 2, 3, "old"), (1, 3, 4, "new"), (1, 4, 1, "low"), (2, 9, 1, "x")], "id long, day int, rank int, v string")
    times = spark.createDataFrame([(1, 1), (1, 2), (1, 4), (1, 4), (1, 7), (2, 8), (3, 1)], "id long, day int")
    found = versions_as_of(times, versions, "id", "day", "rank", ["v"]).collect()
    assert {(r.id, r.day): r.v for r in found} == {(1, 1): None, (1, 2): "old", (1, 4): "new", (1, 7): "late", (2, 8): None, (3, 1): None}
    assert len(found) == 6


@pytest.mark.parametrize("ranges", [1, 5])
def test_only_lost_changes_break_the_log(spark, ranges):
    """A made-up log of inserts, updates and deletes, once whole and redelivered, once without some of its changes."""
    rng, now, log = random.Random(4), {}, []
    for pos in range(600):
        order = 1 if rng.random() < 0.5 else rng.randrange(2, 9)
        old = now.get(order)
        new = None if old and rng.random() < 0.3 else (order, pos, None, None, None)
        now[order] = new
        source = ("v", "mysql", "n", pos, "false", "ods", "orders", 1, "mysql-bin.000001", pos, 0)
        log.append(("d" if new is None else "u" if old else "c", pos, old, new, source))
    whole = spark.createDataFrame(log + log[::3], ORDER_ENVELOPE)
    assert log_breaks(whole, "order_id", ranges).count() == 0
    lost = set(rng.sample(range(600), 40))
    left, known, breaks = [row for pos, row in enumerate(log) if pos not in lost], {}, set()
    for _, pos, old, new, _ in left:
        order = (new or old)[0]
        if known.get(order) != old:
            breaks.add((order, pos))
        known[order] = new
    found = log_breaks(spark.createDataFrame(left, ORDER_ENVELOPE).repartition(3), "order_id", ranges).collect()
    assert {(r.order_id, r.pos) for r in found} == breaks and len(found) == len(breaks) > 20


def test_no_event_is_lost_or_multiplied(spark, sf001):
    report = events.user_activity_report(spark, sf001)
    assert_same(report, events.DAILY_ACTIVITY_BY_FLAG_SQL, sf001)
    total = read_table(spark, sf001, "event_loads").agg(F.sum("event_count")).first()[0]
    assert report.agg(F.sum("event_count")).first()[0] == total
