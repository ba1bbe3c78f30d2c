"""Ranked search returns the documents that scoring every document puts first."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import duckdb
import numpy as np

from changeflow.llm import ranked_search
from changeflow.llm.ranked_search import ByteColumns, index_documents, search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best(docs, queries, k=10):
    """(item_id, rank, doc_id, score) by scoring every document."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n, total = len(counted), sum(size for *_, size in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, c, size in counted:
            m = 25 + 75 * size * n // total
            w = lambda t: floor(1000 * log((2 * n + 2) / (2 * holding[t] + 1)))
            score = sum(w(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return sorted(out, key=str)


def found(docs, queries, **options):
    return sorted((tuple(r) for r in search(docs, queries, **options).collect()), key=str)


def test_results_equal_scoring_all_documents(spark):
    """Many small shards, lists of several blocks, frequent and rare words, and several passes."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    chance = [1 / (i + 1) for i in range(400)]
    docs = [(i, " ".join(rng.choices(words, chance, k=rng.choice([3, 30, 300])))) for i in range(1500)]
    docs += [(1500 + i, docs[0][1]) for i in range(15)]
    queries = [(i, " ".join(rng.choices(words, chance, k=12) + rng.choices(words, k=4))) for i in range(25)]
    index = index_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(2), shard_bytes=50_000)
    assert index.count() > 4
    assert found(index, spark.createDataFrame(queries, "item_id long, text string"), terms_per_pass=60) == best(docs, queries)


def test_odd_rows(spark, odd_docs, no_docs):
    queries = [(1, "the LAZY dog, no id"), (None, "ONE w5x5 é"), (2, None), (3, " ! "), (4, "unknown"), (1, "again")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    index = index_documents(odd_docs)
    assert found(index, asked) == best([(r.doc_id, r.text) for r in odd_docs.collect()], queries)
    assert found(index, asked.limit(0)) == found(index_documents(no_docs), asked) == []


def test_numbers_keep_only_the_bytes_they_need():
    sizes = np.array([3, 1, 2])
    values = np.array([0, 0, 0, 70_000, 255, 256], np.uint32)
    arrays = ByteColumns.pack(values, sizes, "n")
    assert [len(arrays[f"n{i}"]) for i in range(4)] == [3, 3, 1, 0]
    packed = ByteColumns(arrays, sizes, "n")
    assert packed.unpack(np.array([2, 0, 1])).tolist() == [255, 256, 0, 0, 0, 70_000]


def test_benchmark_results_equal_sql(spark, sf001):
    got = sorted(tuple(r) for r in ranked_search.documents_for_benchmark(spark, sf001).collect())
    with duckdb.connect() as db:
        for table in ("documents", "benchmark"):
            db.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf001}/{table}.parquet')")
        assert got == sorted(db.execute(ranked_search.BEST_DOCUMENTS_PER_ITEM_SQL).fetchall())
