"""Jobs without a reference statement, checked against plain-Python folds and round trips."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from changeflow.functions import wire
from changeflow.functions.envelope import ORIGIN_FIELDS, USER_IMAGE, flatten
from changeflow.plans import user_log, users
from changeflow.sources.tables import read_table

VALUES = ["username", "email", "birthdate", "is_active"]


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _fold_statements(rows, cols):
    store = {}
    for raw in rows:
        r = dict(zip(cols, raw))
        given = set(r["given"])
        if r["id"] not in store:
            store[r["id"]] = {
                "id": r["id"],
                **{c: r[c] if c in given else None for c in VALUES},
                "created_at": r["created_at"] if "created_at" in given else r["stmt_time"],
                "updated_at": r["updated_at"] if "updated_at" in given else r["stmt_time"],
            }
            if "is_active" not in given:
                store[r["id"]]["is_active"] = 1
            continue
        row = store[r["id"]]
        changed = False
        for c in VALUES:
            if c in given:
                if row[c] != r[c] or (row[c] is None) != (r[c] is None):
                    changed = True
                row[c] = r[c]
        if changed:
            row["updated_at"] = r["stmt_time"]
    return store


@pytest.mark.parametrize("bucket_rows", [7, 1 << 16])
def test_touch_on_update_matches_a_sequential_fold(spark, sf001, bucket_rows):
    rel = duckdb.sql(f"SELECT * FROM '{sf001}/user_rows.parquet' WHERE id IS NOT NULL ORDER BY stmt_id")
    cols = rel.columns
    want = _fold_statements(rel.fetchall(), cols)
    got = {r["id"]: r for r in users.touch_on_update(spark, sf001, bucket_rows=bucket_rows).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        out = tuple(_utc(got[key][c]) for c in users.USER_COLUMNS)
        assert out == tuple(_utc(row[c]) for c in users.USER_COLUMNS), key


def test_messages_decode_back_to_the_flat_record(spark, sf001):
    log = read_table(spark, sf001, "user_log")
    flat = flatten(log, USER_IMAGE.fieldNames(), ORIGIN_FIELDS)
    text = wire.stringify(flat)
    decoded = wire.decode(text.withColumn("value", wire.encode(text)), "value")
    expected = flat.select(
        *[
            F.date_from_unix_date("birthdate").alias(c) if c == "birthdate" else F.col(c)
            for c in wire.MESSAGE_KEYS
        ]
    )
    assert decoded.count() == flat.count()
    assert decoded.exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded).count() == 0


def test_cache_job_round_trip_keeps_one_field_per_user(spark, sf001):
    cached = user_log.cdc_to_cache(spark, sf001)
    fields = cached.select("field").distinct().count()
    assert fields == cached.count()
    assert cached.where(~F.col("field").startswith("user_")).count() == 0
