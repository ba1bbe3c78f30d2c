"""Personal data is found where plain regular expressions and checksums find it, and beside fitting words."""

from __future__ import annotations

import hashlib
import re

from changeflow.llm.personal_data import BASE_DETECTORS, documents_personal_data, find_personal_data


def digits(text):
    return re.sub(r"\D", "", text)


def luhn(text):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits(text)))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


KINDS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(m)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]

# Made-up texts; the addresses and numbers in them belong to nobody.
TEXTS = [
    "a@b.c_d@e.f then @@.a@-.-@b.c. and a.b@c d@e",
    "1.2.3.4567.8.9.1 1.2.3.4.5.6.7.8 00255.1.1.1 256.1.1.1 1.1.1",
    "+1 (5) 5((. +12345678901 -9 ++1 234 567 89 + 123456789 +1234567",
    "x é \U0001f600 4111-1111-1111-1111 4111 1111 1111 1112 4111  1111 1111 1111",
    "one@mail.example 1.1.1.1 " * 700,
    "1 " * 3000 + "x 4111111111111111",
    "",
    None,
]


def plain(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, valid in KINDS for m in re.finditer(pattern, text or "") if valid(m[0])]


def listed(row):
    return [f"{s.kind}:{s.start}:{s.end}" for s in row.spans]


def test_base_spans_equal_plain_matching(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: listed(r) for r in find_personal_data(docs, BASE_DETECTORS).collect()}
    assert found == {i: plain(text) for i, text in enumerate(TEXTS)}


def test_long_runs_neither_overflow_nor_take_for_ever(spark):
    long = ["a" * 300_000 + "@", "1" * 300_000, "a@b" + ".c" * 100_000, "+1" + "(" * 300_000, "AB12" * 50_000]
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")
    assert {r.doc_id: listed(r) for r in find_personal_data(docs).collect()} == {0: [], 1: [], 2: ["email:0:200003"], 3: [], 4: []}


def test_checksums_and_words_nearby_decide_on_other_kinds(spark):
    texts = [
        "account DE89 3704 0044 0532 0130 00, or GB82WEST12345698765432",
        "account DE89 3704 0044 0532 0130 01",
        "ssn 123-45-6789",
        "part 123-45-6789",
        "call 555-123-4567 now",
        "room 555-123-4567",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [listed(rows[i]) for i in range(6)] == [["iban:8:35", "iban:40:62"], [], ["social_security:4:15"], [], ["local_phone:5:17"], []]
    assert rows[0].spans[0].score == 1.0 and rows[4].spans[0].score == 0.6


def test_odd_rows_stay(odd_docs, no_docs):
    assert find_personal_data(odd_docs).count() == odd_docs.count()
    assert find_personal_data(no_docs).collect() == []


def test_counts_and_checksum_of_documents(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in documents_personal_data(spark, str(tmp_path)).collect():
        spans = plain(TEXTS[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in spans) for k, *_ in KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans == ",".join(spans)
