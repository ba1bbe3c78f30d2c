"""Laws of jobs whose exact output is open: buckets, sketches, generators."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import functions as F

from changeflow.plans import events, orders, users, words


def test_bucket_laws(spark, sf001):
    rows = orders.bucketed_write(spark, sf001).collect()
    assert len(rows) == duckdb.sql(f"SELECT count(*) FROM '{sf001}/order_writes.parquet'").fetchall()[0][0]
    per_key = {}
    for r in rows:
        assert 0 <= r["bucket"] <= 3
        assert per_key.setdefault(r["order_id"], r["bucket"]) == r["bucket"]


def test_approx_top_words_within_bounds(spark, sf001):
    exact = dict(duckdb.sql(f"SELECT word, count(*) FROM '{sf001}/word_feed.parquet' WHERE word IS NOT NULL GROUP BY word").fetchall())
    c5 = sorted(exact.values(), reverse=True)[4]
    got = words.approx_top_words(spark, sf001).collect()
    assert len(got) == 5 and len({r["word"] for r in got}) == 5
    for r in got:
        assert exact[r["word"]] >= 0.99 * c5
        assert abs(r["est_cnt"] - exact[r["word"]]) <= 0.01 * exact[r["word"]]


def test_top_k_counts_are_exact(spark, sf001):
    exact = sorted((c for (c,) in duckdb.sql(f"SELECT count(*) FROM '{sf001}/word_feed.parquet' WHERE word IS NOT NULL GROUP BY word").fetchall()), reverse=True)
    got = [r["cnt"] for r in words.top_k(spark, sf001).collect()]
    assert got == exact[:5]


def test_daily_active_users_within_five_percent(spark, sf001):
    exact = dict(duckdb.sql(f"SELECT event_date, count(DISTINCT user_id) FROM '{sf001}/event_loads.parquet' GROUP BY 1").fetchall())
    got = {r["event_date"]: r["est_users"] for r in events.approx_daily_active_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_generated_words_replay_and_balance(spark, sf001):
    first = words.datagen_words(spark, sf001)
    again = words.datagen_words(spark, sf001).repartition(3)
    assert first.exceptAll(again).count() == 0
    counts = dict((r["word"], r["count"]) for r in first.groupBy("word").count().collect())
    n = sum(counts.values())
    assert set(counts) <= set("0123456789abcdef")
    for c in counts.values():
        assert abs(c - n / 16) <= 2 * math.sqrt(n)


def test_generated_users(spark, sf001):
    got = users.datagen_users(spark, sf001)
    rows = got.collect()
    n = len(rows)
    ones = sum(r["is_active"] for r in rows)
    assert abs(ones - n / 2) <= 4 * math.sqrt(n)
    r = rows[0]
    assert r["username"] == f"user_{1772323200000 + r['i']}"
    assert r["email"] == r["username"] + "@example.com"
    assert str(r["birthdate"]) == "2026-03-01"
    assert got.where(F.col("is_active").isNull()).count() == 0
