"""Fixtures of the corpus tests: the tokenizer's path and a table with odd rows."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, ids string, id long, size int, key string, cell string"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty, blank and very long texts, repeated rows and ids, and extra columns."""
    words = [f"w{i % 613}x{i % 7}" for i in range(30_000)]
    extra = ("en", "extra", 5, 1, "k", "c")
    rows = [
        (1, "The quick brown fox jumps over the lazy dog again and again today", *extra),
        (1, "The quick brown fox jumps over the lazy dog again and again today", *extra),
        (2, "The quick brown fox jumps over the lazy dog again and again today", *extra),
        (2, "Another text under an id that repeats, with words of its own in it", *extra),
        (3, None, None, None, None, None, None, None),
        (4, "", *extra),
        (5, " \n\t ", *extra),
        (6, "one two", *extra),
        (7, "ONE two", *extra),
        (8, " ".join(words), *extra),
        (9, " ".join(words[:-40]), *extra),
        (10, "1234 5678 !!", *extra),
        (None, "no id but some words to read here", *extra),
        (11, "It's <|endoftext|> é, É. don't--'re 12a3 <|ENDOFTEXT|>", *extra),
    ]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
