"""Applying a user action to each micro-batch of a stream."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_micro_batches(stream: DataFrame, action: Callable[[DataFrame, int], None],
                        checkpoint: str, interval_ms: int | None = None) -> StreamingQuery:
    """Start a query calling ``action(batch, batch_id)`` per micro-batch.

    With ``interval_ms`` batches are cut by processing time; without it the
    query consumes what is available now and stops.  A failed action is
    retried with the same batch id and data after a restart, so actions that
    write should key their output by batch id.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(action)
    if interval_ms:
        writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_micro_batches(stream: DataFrame, action: Callable[[DataFrame, int], None],
                      checkpoint: str) -> None:
    """Run ``action`` over every micro-batch available now, then stop."""
    query = start_micro_batches(stream, action, checkpoint)
    query.awaitTermination()


def console_preview(stream: DataFrame, checkpoint: str, rows: int = 10,
                    interval_ms: int | None = None) -> StreamingQuery:
    """Print the first ``rows`` records of each micro-batch; only those reach the driver."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch.limit(rows).show()

    return start_micro_batches(stream, show, checkpoint, interval_ms)
