"""Start Structured Streaming queries with checkpointed, replay-safe sinks.

``run_available`` processes everything available and stops (a backfill, or
one scheduled run); ``start_continuous`` keeps a query running on a
processing-time trigger.  Either way progress lives in the checkpoint, so
stopping and starting again resumes after the last committed micro-batch.
Sinks passed as ``foreach_batch`` functions must be idempotent per batch id
because a micro-batch that ran but was not recorded is replayed on restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _writer(stream: DataFrame, checkpoint: str, foreach_batch: Callable | None, output_mode: str, name: str | None):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    return writer


def run_available(
    stream: DataFrame,
    checkpoint: str,
    foreach_batch: Callable | None = None,
    output_mode: str = "append",
    name: str | None = None,
    timeout_s: float | None = None,
) -> None:
    """Process all input available now in micro-batches, then stop; errors are raised."""
    query = _writer(stream, checkpoint, foreach_batch, output_mode, name).trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def start_continuous(
    stream: DataFrame,
    checkpoint: str,
    foreach_batch: Callable | None = None,
    interval: str = "5 seconds",
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start a long-running query that triggers every ``interval``."""
    return _writer(stream, checkpoint, foreach_batch, output_mode, name).trigger(processingTime=interval).start()


def batches_into(sink: Callable) -> Callable[[DataFrame, str], None]:
    """A run function ``(stream, checkpoint)`` applying each micro-batch with ``sink``."""

    def run(stream: DataFrame, checkpoint: str) -> None:
        run_available(stream, checkpoint, foreach_batch=sink)

    return run
