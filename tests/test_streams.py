"""Streaming jobs: arrivals in order, crashes, unfinished writes, timed triggers, and compaction as files gather."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.keyed_table import KeyedTable, stream_changes
from changeflow.operators.materialized import DailySummary
from changeflow.plans.orders import orders_table
from changeflow.plans.words import append_once, appended_words
from changeflow.sources import topic
from changeflow.sources.replay import LogReplay
from changeflow.sources.tables import ORDER_WRITES, WORD_FEED
from changeflow.streaming.refresh import refresh_every
from changeflow.streaming.runner import batches_into, run_available
from changeflow.streaming.word_count import run_word_count, word_count_table
from changeflow.workspace import new_run_dir

PAIR = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType())])


def word_rows(spark, n=40):
    rows = spark.range(n).repartition(4)
    columns = {"word_id": F.col("id"), "word": F.concat(F.lit("w"), F.col("id") % 7), "gen_time": F.lit("2026-01-01"), "file_no": F.col("id") % 4}
    return rows.select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in WORD_FEED])


def replayed_words(spark):
    return LogReplay(spark, word_rows(spark), WORD_FEED, new_run_dir(spark, "words"), 4, group=F.col("file_no"))


def test_each_arrival_is_one_micro_batch_in_order(spark):
    replay, seen = replayed_words(spark), []
    replay.run_with_restart(batches_into(lambda batch, i: seen.append((i, sorted({r.file_no for r in batch.collect()}), batch.count()))))
    assert seen == [(i, [i], 10) for i in range(4)]


def test_a_crash_after_writing_a_micro_batch_repeats_nothing(spark):
    replay = replayed_words(spark)
    load, crashed = append_once(f"{replay.run}/words"), []

    def crash_once(batch, batch_id):
        load(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("stopped before the micro-batch was recorded")

    def start(stream, checkpoint):
        try:
            run_available(stream, checkpoint, foreach_batch=crash_once)
        except Exception:
            run_available(stream, checkpoint, foreach_batch=crash_once)

    replay.run_with_restart(start)
    assert crashed == [1]
    assert sorted(appended_words(spark, f"{replay.run}/words").collect()) == sorted(word_rows(spark).select("word_id", "word", "gen_time", "file_no").collect())


def test_streams_pass_over_unfinished_writes(spark):
    folder = new_run_dir(spark, "unfinished")
    table = KeyedTable.create(spark, f"{folder}/table", PAIR, ["id"])
    table.write_batch(spark.createDataFrame([(1, 10)], PAIR), 0)
    topic.publish(spark.createDataFrame([("k", "v")], "key string, value string"), f"{folder}/topic", "t", 0)
    # What a writer leaves behind that stops before its job has succeeded.
    table.changes().write.parquet(f"{table.path}/commits/commit=0-0/_writing-1")
    topic.read_topic(spark, f"{folder}/topic").drop("batch").write.parquet(f"{folder}/topic/batch=0/_writing-1")
    for name, stream in (("table", stream_changes(table)), ("topic", topic.stream_topic(spark, f"{folder}/topic"))):
        counts = []
        run_available(stream, f"{folder}/checkpoint-{name}", foreach_batch=lambda batch, i: counts.append(batch.count()))
        assert sum(counts) == 1


def test_timed_triggers_keep_tables_fresh(spark):
    run = new_run_dir(spark, "timed")
    word_rows(spark).write.parquet(f"{run}/words")
    words = spark.readStream.schema(WORD_FEED).parquet(f"{run}/words")
    query = run_word_count(spark, words, f"{run}/counts", f"{run}/c1", continuous=True, interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert word_count_table(spark, f"{run}/counts").snapshot().agg(F.sum("cnt")).first()[0] == 40
    finally:
        query.stop()

    fields = {"order_time": F.lit("2026-01-02 03:04:05")}
    writes = spark.range(6).select(*[fields.get(f.name, F.col("id")).cast(f.dataType).alias(f.name) for f in ORDER_WRITES])
    writes.write.parquet(f"{run}/writes")
    table = orders_table(spark, f"{run}/orders")
    summary = DailySummary(spark, f"{run}/summary", table)
    stream = spark.readStream.schema(ORDER_WRITES).parquet(f"{run}/writes")
    query = refresh_every(stream, table, summary, f"{run}/c2", interval="1 second")
    try:
        query.processAllAvailable()
        assert [(r.ds, r.order_count) for r in summary.read().collect()] == [("2026-01-02", 6)]
    finally:
        query.stop()


@pytest.mark.parametrize("files", [2, 3])
def test_compaction_folds_levels_and_keeps_the_rows(spark, files):
    table = KeyedTable.create(spark, new_run_dir(spark, "levels"), PAIR, ["id"])
    for batch in range(2 * files):
        table.write_batch(spark.createDataFrame([(0, batch), (batch, batch)], PAIR).coalesce(1), batch, deleted=F.col("id") == 1)
        table.compact(min_files=files, max_files=files)
    runs, pending = table._standing()
    assert pending == [] and len(runs) < files + 1
    last = 2 * files - 1
    assert sorted(map(tuple, table.snapshot().collect())) == [(0, last), *[(i, i) for i in range(2, last + 1)]]
    assert table.snapshot(as_of=2).where("id = 0").first().n == 2


def test_a_commit_of_many_files_is_folded_alone(spark):
    table = KeyedTable.create(spark, new_run_dir(spark, "files"), PAIR, ["id"])
    table.write_batch(spark.range(60).select("id", F.col("id").alias("n")).repartition(6), 0)
    table.write_batch(spark.range(60).select("id", F.lit(1).alias("n")).coalesce(1), 1)
    assert table.compact(min_files=5, max_files=5) == 1 and table.pending_commits() == 1
    assert table.snapshot().agg(F.sum("n")).first()[0] == 60
