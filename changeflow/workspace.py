"""Where jobs keep the tables, topics and checkpoints they write.

A job that materialises state (a keyed table, a stream checkpoint, a topic
folder) needs a folder every executor can reach.  The cluster names one in
``spark.checkpoint.dir``; jobs take a fresh subfolder of it per run, so runs
never share or clobber state.  ``DataFrame.checkpoint()`` writes there too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/changeflow/{job}-{uuid.uuid4().hex[:12]}"
