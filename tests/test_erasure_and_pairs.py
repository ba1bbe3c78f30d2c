"""Erasure of deleted rows and counts of items that occur together, on small made-up rows."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from changeflow.functions.envelope import USER_ENVELOPE
from changeflow.operators.erasure import without_deleted
from changeflow.operators.pairs import counted_together

PERSONAL = ["username", "email", "birthdate"]


def change(op, pos, before=None, after=None, table="users", file="log.000009"):
    image = lambda i: None if i is None else (i, f"name {i}", f"{i}@example.com", 1, 1)
    return op, 0, image(before), image(after), ("1", "c", "n", 0, "false", "ods", table, 1, file, pos, 0)


def test_only_users_deleted_at_the_end_are_erased_and_everywhere(spark, tmp_path):
    rows = [
        change("c", 1, after=1), change("c", 1, after=1), change("d", 5, before=1, file="log.000010"),  # deleted, one row repeated
        change("d", 2, before=2), change("c", 3, after=2),  # inserted again
        change("c", 1, after=1, table="other"), change("c", 1, after=1, table=None),  # other tables with the same id
        change("c", 1, after=3), change("u", 2, before=3, after=4), change("d", 9, before=3),  # an id that moved: 3 goes, 4 stays
        change("d", 8), change("u", 8), change("d", 9, before=5, table=None), change("u", 3, before=5, table=None),  # lost images
    ]
    spark.createDataFrame(rows, USER_ENVELOPE).coalesce(1).write.parquet(f"{tmp_path}/log")
    log = spark.read.parquet(f"{tmp_path}/log")
    gone = {("users", 1), ("users", 3), (None, 5)}

    def erased(row):
        op, ts, before, after, source = row
        clean = lambda i: (i[0], None, None, None, i[4]) if i and (source[6], i[0]) in gone else i
        return op, ts, clean(before), clean(after), source

    plain = lambda df: Counter((r.op, r.ts_ms, r.before and tuple(r.before), r.after and tuple(r.after), tuple(r.source)) for r in df.collect())
    without_deleted(log, "id", PERSONAL).write.parquet(f"{tmp_path}/cleaned")
    once = spark.read.parquet(f"{tmp_path}/cleaned")
    assert once.schema == log.schema
    assert plain(once) == Counter(map(erased, rows))
    assert plain(without_deleted(once, "id", PERSONAL)) == plain(once)
    assert without_deleted(spark.createDataFrame([], USER_ENVELOPE), "id", PERSONAL).count() == 0


def test_pairs_equal_plain_counting_with_one_group_of_most_rows(spark):
    groups = {g: {(g * 7 + i * i) % 23 for i in range(g % 6)} for g in range(60)} | {1000: set(range(120))}
    rows = [(g, i, "x") for g, items in groups.items() for i in items] * 2 + [(None, 1, "x"), (None, 2, "x"), (3, None, "x")]
    got = {tuple(r) for r in counted_together(spark.createDataFrame(rows, "g long, i long, item string"), "g", "i").collect()}
    both = Counter(p for items in groups.values() for p in combinations(sorted(items), 2))
    alone = Counter(i for items in groups.values() for i in items)
    assert got == {(a, b, n, alone[a], alone[b]) for (a, b), n in both.items()}
