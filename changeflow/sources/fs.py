"""Small file-system helpers over Hadoop's FileSystem API.

Keyed tables, topic folders and the key-value hash keep a little metadata
(a schema file, commit markers) next to their Parquet data.  These helpers
reach the same file system Spark writes to (local, HDFS, object stores)
through the session's Hadoop configuration, so the metadata lives beside the
data on any cluster.  They touch only metadata, never table rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    _, fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    _, fs, jpath = _jvm_fs(spark, path)
    fs.mkdirs(jpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file; an existing file is never replaced."""
    _, fs, jpath = _jvm_fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm, fs, jpath = _jvm_fs(spark, path)
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a glob pattern, sorted; empty when none match."""
    _, fs, jpath = _jvm_fs(spark, pattern)
    statuses = fs.globStatus(jpath)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder; raises when the file system refuses."""
    jvm, fsys, jsrc = _jvm_fs(spark, src)
    if not fsys.rename(jsrc, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not move {src} to {dst}")


def committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Attempt folders under ``folder`` whose write committed (has ``_SUCCESS``), sorted."""
    markers = glob_names(spark, f"{folder.rstrip('/')}/attempt=*/_SUCCESS")
    return [m.rsplit("/", 1)[0] for m in markers]


def write_once(df, folder: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> bool:
    """Write ``df`` into a fresh ``folder/attempt=<id>`` unless a committed attempt exists.

    Rows are written to a folder whose name readers and file streams pass
    over, which takes its final name once the job has succeeded, so nobody
    sees a part of an attempt.  Nothing is ever overwritten or deleted.
    Returns False when an earlier attempt had already committed.
    """
    spark = df.sparkSession
    if committed_attempts(spark, folder):
        return False
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    attempt = uuid.uuid4().hex[:12]
    hidden = f"{folder.rstrip('/')}/_writing-{attempt}"
    writer.save(hidden)
    rename(spark, hidden, f"{folder.rstrip('/')}/attempt={attempt}")
    return True


def read_committed(spark: SparkSession, root: str, schema, level: str, fmt: str = "parquet"):
    """Rows of every committed attempt under ``root/<level>=*/attempt=*``.

    The folder is read as one partitioned dataset and pruned to the
    committed (``level``, attempt) folders by a partition filter.
    """
    markers = glob_names(spark, f"{root.rstrip('/')}/{level}=*/attempt=*/_SUCCESS")
    pairs = {}
    for m in markers:
        parts = m.rsplit("/", 3)
        pairs.setdefault(parts[-3].split("=", 1)[1], parts[-2].split("=", 1)[1])
    full = T.StructType(
        list(schema.fields)
        + [T.StructField(level, T.StringType()), T.StructField("attempt", T.StringType())]
    )
    if not pairs:
        return spark.createDataFrame([], schema)
    rows = spark.read.format(fmt).schema(full).load(root)
    wanted = F.concat_ws("/", F.col(level), F.col("attempt")).isin([f"{k}/{v}" for k, v in sorted(pairs.items())])
    return rows.where(wanted).drop("attempt")
