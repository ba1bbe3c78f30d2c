"""How operators read whole texts, and intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.workspace import new_run_dir

#: Bytes of a batch of rows that a Python worker gets at once.
BATCH_BYTES = 4 << 20
#: Rows that Spark unpacks from a Parquet file at once.
ROWS_READ = 256
_LIMITS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": ROWS_READ,
}


def limit_batches(spark: SparkSession) -> None:
    """Bounds batches of rows where the session sets no limit of its own.

    With Spark's defaults, 10,000 long texts would fill a worker, and each task would unpack
    4,096 of them at once into arrays so large that an executor's heap grows to its limit.
    """
    for name, most in _LIMITS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(most))


def whole_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` (long) and ``text`` of all documents, null texts as empty ones, in batches of bounded size."""
    limit_batches(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Writes ``df`` once to a fresh shared folder and reads it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs no more than its own tasks, and nothing before this point runs again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
