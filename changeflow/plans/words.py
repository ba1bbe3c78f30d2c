"""Jobs over the generated word stream (``word_feed``).

``word_feed`` records which arrival file (``file_no``) delivered each word.
Streaming jobs replay it as files in ``file_no`` order; counting jobs
compare words exactly (case, spaces and Unicode form matter; the empty
string is a word; null is not).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.sources import fs
from changeflow.sources.datagen import words_for
from changeflow.sources.replay import LogReplay, arrival_groups_by_range
from changeflow.sources.tables import WORD_FEED, read_table
from changeflow.streaming.runner import batches_into, run_available
from changeflow.streaming.word_changes import ChangelogSink, word_changes
from changeflow.streaming.word_count import run_word_count, word_count_table
from changeflow.workspace import new_run_dir


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_feed")


def feed_replay(spark: SparkSession, data_dir: str, job: str, groups: int = 4) -> LogReplay:
    """word_feed replayed as files in file_no order, in ``groups`` consecutive arrivals."""
    feed = _feed(spark, data_dir)
    lo, hi = (int(x) for x in feed.agg(F.min("file_no"), F.max("file_no")).first())
    group = arrival_groups_by_range("file_no", lo, hi, groups)
    return LogReplay(spark, feed, WORD_FEED, new_run_dir(spark, job), groups, group=group)


def word_counts(feed: DataFrame) -> DataFrame:
    """Exact count per non-null word."""
    return feed.where(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words with their true counts, most frequent first."""
    return word_counts(_feed(spark, data_dir)).orderBy(F.desc("cnt"), F.asc("word")).limit(k)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 5, max_tracked: int = 10000) -> DataFrame:
    """Approximate top ``k`` words from bounded-memory frequent-item sketches.

    Each task summarises its words by a sketch of at most ``max_tracked``
    items; the sketches are merged and queried for the top ``k`` with their
    estimated counts.
    """
    feed = _feed(spark, data_dir).where(F.col("word").isNotNull())
    merged = feed.agg(F.expr(f"approx_top_k(word, {k}, {max_tracked})").alias("top"))
    return (
        merged.select(F.explode("top").alias("t"))
        .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_cnt"))
        .orderBy(F.desc("est_cnt"), F.asc("word"))
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per word from the word stream, upserted into a keyed word_count table.

    Every arrival of files is counted by a run of its own, which resumes from the checkpoint.
    """
    replay = feed_replay(spark, data_dir, "stream_word_count")
    table_dir = f"{replay.run}/word_count"
    replay.run_with_restart(lambda stream, checkpoint: run_word_count(spark, stream, table_dir, checkpoint))
    return word_count_table(spark, table_dir).snapshot().select("word", "cnt")


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival file, each changed word's old and new running count.

    Counts per (file, word) roll up into running totals per word in file
    order; a word's first appearance is ``+I``, later ones ``-U`` (old) and
    ``+U`` (new).
    """
    per_file = (
        _feed(spark, data_dir)
        .where(F.col("word").isNotNull())
        .groupBy("file_no", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("word").orderBy("file_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_file.select("file_no", "word", F.sum("n").over(w).alias("new"), "n")
    old = F.col("new") - F.col("n")
    rows = F.filter(
        F.array(
            F.struct(F.lit("-U").alias("row_kind"), old.alias("cnt"), (old > 0).alias("keep")),
            F.struct(
                F.when(old > 0, F.lit("+U")).otherwise(F.lit("+I")).alias("row_kind"),
                F.col("new").alias("cnt"),
                F.lit(True).alias("keep"),
            ),
        ),
        lambda r: r["keep"],
    )
    return running.select("file_no", "word", F.explode(rows).alias("r")).select(
        "file_no", "word", F.col("r.row_kind").alias("row_kind"), F.col("r.cnt").cast("long").alias("cnt")
    )


def stream_word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog of :func:`word_count_changelog`, emitted by a running stream of the word files."""
    replay = feed_replay(spark, data_dir, "stream_word_count_changelog")
    sink = ChangelogSink(f"{replay.run}/changes")
    replay.run_with_restart(lambda stream, checkpoint: run_available(word_changes(stream), checkpoint, foreach_batch=sink))
    return sink.read(spark)


def append_once(target: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each micro-batch once to a table folder.

    Each micro-batch lands in ``batch=<id>``; one that has already committed
    is skipped, so a replay after a crash between writing and recording the
    batch adds nothing.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        fs.write_once(batch, f"{target.rstrip('/')}/batch={batch_id}")

    return load


def appended_words(spark: SparkSession, target: str) -> DataFrame:
    """The words that :func:`append_once` has stored."""
    return fs.read_committed(spark, target, WORD_FEED, "batch").select("word_id", "word", "gen_time", "file_no")


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load word files as they arrive; every run resumes from the checkpoint of the one before."""
    replay = feed_replay(spark, data_dir, "checkpoint_resume")
    target = f"{replay.run}/words"
    replay.run_with_restart(batches_into(append_once(target)))
    return appended_words(spark, target)


def datagen_words(spark: SparkSession, data_dir: str, seed: int = 42, length: int = 1) -> DataFrame:
    """One random hex word per word_id, drawn from (seed, id) only."""
    return words_for(_feed(spark, data_dir), "word_id", seed, length)


# ------------------------------------------------- reference SQL (DuckDB)
# Each statement restates a job's result over the raw ``word_feed`` table.

WORD_COUNTS_SQL = """
SELECT word, count(*) AS cnt FROM word_feed WHERE word IS NOT NULL GROUP BY word"""

WORD_FEED_ROWS_SQL = """
SELECT word_id, word, gen_time, file_no FROM word_feed"""

WORD_COUNT_CHANGES_SQL = """
WITH f AS (SELECT file_no, word, count(*) AS n FROM word_feed WHERE word IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY word ORDER BY file_no) AS new FROM f)
SELECT file_no, word, '-U' AS row_kind, CAST(new - n AS BIGINT) AS cnt FROM r WHERE new - n > 0
UNION ALL
SELECT file_no, word, CASE WHEN new - n > 0 THEN '+U' ELSE '+I' END, CAST(new AS BIGINT) FROM r"""
