"""The changelog that the word stream emits equals the one worked out from the whole table, across crashes."""

from __future__ import annotations

import pytest

from changeflow.plans import words
from changeflow.sources.tables import WORD_FEED
from changeflow.streaming.runner import run_available
from changeflow.streaming.word_changes import ChangelogSink, word_changes
from changeflow.workspace import new_run_dir
from compare import assert_same


def test_stream_equals_sql(spark, sf001):
    assert_same(words.stream_word_count_changelog(spark, sf001), words.WORD_COUNT_CHANGES_SQL, sf001)


@pytest.mark.parametrize("crash", ["before storing", "after storing"])
def test_a_crash_neither_loses_nor_repeats_changes(spark, crash):
    """Made-up files 'a b a' and null, 'a c', then 'a' and 'b' in one micro-batch; the second micro-batch fails once."""
    run = new_run_dir(spark, "word-changes")
    sink, failed = ChangelogSink(f"{run}/changes"), []

    def store(changes, batch_id):
        fails = batch_id == 1 and not failed
        if fails and crash == "before storing":
            failed.append(batch_id)
            raise RuntimeError("stopped")
        sink(changes, batch_id)
        if fails:
            failed.append(batch_id)
            raise RuntimeError("stopped")

    for arrival in ([(0, ["a", "b", "a", None])], [(1, ["a", "c"])], [(3, ["b", ""]), (2, ["a"])]):
        rows = [(0, word, None, file_no) for file_no, text in arrival for word in text]
        spark.createDataFrame(rows, WORD_FEED).write.mode("append").parquet(f"{run}/incoming")
        for _ in range(2):
            try:
                run_available(word_changes(spark.readStream.schema(WORD_FEED).parquet(f"{run}/incoming")), f"{run}/checkpoint", foreach_batch=store)
                break
            except Exception:
                assert failed
    assert failed
    assert sorted(tuple(r) for r in sink.read(spark).collect()) == [
        (0, "a", "+I", 2),
        (0, "b", "+I", 1),
        (1, "a", "+U", 3),
        (1, "a", "-U", 2),
        (1, "c", "+I", 1),
        (2, "a", "+U", 4),
        (2, "a", "-U", 3),
        (3, "", "+I", 1),
        (3, "b", "+U", 2),
        (3, "b", "-U", 1),
    ]
