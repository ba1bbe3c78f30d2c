"""Keep a keyed table and its materialized daily summary fresh from a stream of writes.

Each trigger writes the micro-batch into the keyed table as one committed
batch and refreshes the summary's touched days, so the summary is never
more than one trigger interval behind the table (one hour by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeflow.operators.keyed_table import KeyedTable
from changeflow.operators.materialized import DailySummary
from changeflow.streaming.runner import run_available, start_continuous


class RefreshSink:
    """``foreachBatch`` function: write the batch, refresh the summary, then compact the table."""

    def __init__(self, table: KeyedTable, summary: DailySummary):
        self.table = table
        self.summary = summary

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_batch(batch, batch_id)
        self.summary.refresh()
        self.table.compact()


def refresh_every(
    writes: DataFrame,
    table: KeyedTable,
    summary: DailySummary,
    checkpoint: str,
    interval: str = "1 hour",
    continuous: bool = True,
):
    """Start the refresh job; with ``continuous=False`` drain the available writes and stop."""
    sink = RefreshSink(table, summary)
    if continuous:
        return start_continuous(writes, checkpoint, foreach_batch=sink, interval=interval)
    run_available(writes, checkpoint, foreach_batch=sink)
    return None
