"""Odd rows: repeats, reorders, lost images, bad messages, ties."""

from __future__ import annotations

import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.functions import wire
from changeflow.functions.envelope import ORDER_IMAGE
from changeflow.operators.load_rules import assign_missing_ids, dense_sequence
from changeflow.operators.ordering import inversions_per_group
from changeflow.plans.words import word_count_changelog
from changeflow.sources.kv_hash import HashStore
from changeflow.streaming.cache import POSITION, cache_entries
from changeflow.workspace import new_run_dir

FIELDS = ORDER_IMAGE.fieldNames()


def _env(op, before, after, file="mysql-bin.000001", pos=4, row=0, ts=0, db="ods", table="orders"):
    def img(v):
        return None if v is None else (v[0], v[1], 1, 1_700_000_000_000, v[2])

    from decimal import Decimal

    def dec(v):
        return None if v is None else (v[0], v[1], Decimal(v[2]) if v[2] is not None else None)

    return (op, ts, img(dec(before)), img(dec(after)), ("v", "mysql", "n", ts, "false", db, table, 1, file, pos, row))


# Made-up change log for the test: key 1 is inserted, updated, deleted and re-inserted;
# key 2 loses its delete image; key 3 has a later update in a rolled-over file; pos 904 < 1004.
LOG = [
    _env("r", None, (1, 10, "1.00"), pos=4),
    _env("u", (1, 10, "1.00"), (1, 11, "2.00"), pos=904),
    _env("d", (1, 11, "2.00"), None, pos=1004),
    _env("c", None, (1, 12, None), file="mysql-bin.000002", pos=4),
    _env("c", None, (2, 20, "5.00"), pos=500),
    _env("d", None, None, pos=600),
    _env("c", None, (3, 30, "7.00"), file="mysql-bin.000009", pos=9000),
    _env("u", (3, 30, "7.00"), (3, 31, "8.00"), file="mysql-bin.000010", pos=4),
]

EXPECTED_LIVE = {(1, 12, None), (2, 20, "5.00"), (3, 31, "8.00")}


def _live(rows):
    return {(r["order_id"], r["user_id"], None if r["amount"] is None else str(r["amount"])) for r in rows}


# Made-up topic values for the test, one per quarantine reason and two good ones.
MESSAGES = [
    (None, "null_value"),
    ('{"op":"c","id":"5","file":"f.000001"', "malformed_json"),
    ("[1,2]", "malformed_json"),
    ('{"op":"c","file":"f.000001","pos":"4","row":"0"}', "missing_id"),
    ('{"op":"c","id":null}', "null_id"),
    ('{"op":"c","id":"7","file":"f.000001","pos":"904","row":"0"}', None),
    ('{"op":"d","id":"7","file":"f.000001","pos":"1004","row":"0"}', None),
]


def test_problem_reasons(spark):
    df = spark.createDataFrame([(m,) for m, _ in MESSAGES], "value string")
    got = [r[0] for r in df.select(wire.problem(F.col("value"))).collect()]
    assert got == [reason for _, reason in MESSAGES]
    fields = [r[0] for r in df.select(wire.cache_field(F.col("value"))).collect()]
    assert fields == [None, None, None, None, None, "user_7", "user_7"]


def test_hash_keeps_latest_by_position_and_can_remove(spark):
    df = spark.createDataFrame([(m,) for m, _ in MESSAGES], "value string")
    entries = cache_entries(df)
    keep = HashStore(spark, f"{new_run_dir(spark, 'test')}/hash", POSITION)
    # The newer delete arrives first, the older insert later: the delete must still win.
    keep.write(entries.where(F.col("op") == "d").drop("op"), 0)
    keep.write(entries.where(F.col("op") == "c").drop("op"), 1)
    assert [tuple(r) for r in keep.read().collect()] == [("ods_users", "user_7", MESSAGES[6][0])]
    remove = HashStore(spark, f"{new_run_dir(spark, 'test')}/hash", POSITION)
    remove.write(entries, 0, remove=F.col("op") == "d")
    assert remove.read().count() == 0


def _brute_inversions(items):
    n = 0
    for (p1, a1), (p2, a2) in itertools.combinations(items, 2):
        if (p1 < p2 and a1 > a2) or (p2 < p1 and a2 > a1):
            n += 1
    return n


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=1, max_size=40, unique_by=lambda t: t), st.sampled_from([None, 3]))
def test_inversions_match_brute_force(spark, pairs, ranges):
    # Arrivals are made unique by their list position; positions may tie.
    rows = [(g, p, i) for i, (g, p) in enumerate(pairs)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "g int, p int, a int")
    counted = inversions_per_group(df, ["g"], [F.col("p")], [F.col("a")], ranges)
    got = {r["g"]: (r["items"], r["inversions"]) for r in counted.collect()}
    for g in {r[0] for r in rows}:
        items = [(p, a) for gg, p, a in rows if gg == g]
        assert got[g] == (len(items), _brute_inversions(items))


def test_dense_sequence_independent_of_partitioning(spark):
    ids = [random.Random(7).randrange(10**12) for _ in range(300)]
    ids = sorted(set(ids))
    for parts in (1, 7):
        df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(parts)
        got = sorted((r["k"], r["_seq"]) for r in dense_sequence(df, "k", target_rows_per_range=8, max_ranges=50).collect())
        assert got == [(k, i + 1) for i, k in enumerate(ids)]


def test_missing_ids_rise_above_given_ones(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 2), (4, None), (5, None)], "stmt_id long, id long")
    got = sorted(tuple(r) for r in assign_missing_ids(df, "id", "stmt_id").select("stmt_id", "id").collect())
    assert got == [(1, 5), (2, 6), (3, 2), (4, 7), (5, 8)]


def test_word_count_changelog_example(spark, tmp_path):
    rows = [(1, "a", 0), (2, "b", 0), (3, "a", 0), (4, "a", 1), (5, "c", 1), (6, None, 1)]
    df = spark.createDataFrame(rows, "word_id long, word string, file_no int").withColumn(
        "gen_time", F.expr("TIMESTAMP_NTZ'2026-03-01 00:00:00'")
    )
    path = str(tmp_path / "data")
    df.select("word_id", "word", "gen_time", "file_no").write.parquet(f"{path}/word_feed.parquet")
    got = sorted(tuple(r) for r in word_count_changelog(spark, path).collect())
    assert got == sorted([(0, "a", "+I", 2), (0, "b", "+I", 1), (1, "a", "-U", 2), (1, "a", "+U", 3), (1, "c", "+I", 1)])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3)), min_size=1, max_size=40), st.integers(1, 4))
def test_previous_row_matches_a_sorted_scan(spark, rows, width):
    from changeflow.operators.ranges import in_ranges, with_neighbours

    # Made-up writes for the test: (key, batch); the list position is the unique sequence.
    data = [(k, b, i, f"v{i}") for i, (k, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, b int, seq long, v string")
    placed = in_ranges(df, ["k"], ["b", "seq"], width)
    got = {r["seq"]: r["_before"] for r in with_neighbours(placed, ["k"], ["b", "seq"], F.col("v")).collect()}
    want = {}
    for k in {d[0] for d in data}:
        ordered = sorted((d for d in data if d[0] == k), key=lambda d: (d[1], d[2]))
        prev = None
        for d in ordered:
            want[d[2]] = prev
            prev = d[3]
    assert got == want
