"""How texts are read: in batches whose size does not grow with the length of a text."""

from __future__ import annotations

from changeflow.llm.storage import BATCH_BYTES, ROWS_READ, whole_texts

ROWS = "spark.sql.parquet.columnarReaderBatchSize"
BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_long_texts_are_read_in_small_batches(spark, tmp_path):
    spark.range(1000).selectExpr("id AS doc_id", "repeat('word ', 200) AS text").coalesce(1).write.parquet(f"{tmp_path}/docs")
    session = spark.newSession()
    texts = whole_texts(session.read.parquet(f"{tmp_path}/docs"), "doc_id", "text")
    assert session.conf.get(ROWS) == str(ROWS_READ)
    assert session.conf.get(BYTES) == str(BATCH_BYTES)
    assert texts.selectExpr("count(DISTINCT id)", "sum(length(text))").first() == (1000, 1_000_000)


def test_limits_of_the_session_stay(spark):
    session = spark.newSession()
    session.conf.set(ROWS, "1000")
    session.conf.set(BYTES, "1000000")
    whole_texts(session.createDataFrame([(1, "text")], "doc_id long, text string"), "doc_id", "text")
    assert (session.conf.get(ROWS), session.conf.get(BYTES)) == ("1000", "1000000")
