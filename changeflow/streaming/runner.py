"""Run a streaming DataFrame through a per-batch function with a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, processing_time: str | None = None,
                output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``foreachBatch(handle)`` with a checkpoint of consumed offsets.

    With ``available_now`` the query drains what is available and stops, which
    suits scheduled runs; otherwise it runs with the given processing-time
    trigger.  The checkpoint records each batch's offsets before the batch runs,
    so after a failure the same batch id is replayed with the same input.
    """
    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "30 seconds")
    return writer.start()


def drain(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append") -> None:
    """Process everything available now and wait for the query to finish."""
    q = run_batches(stream, handle, checkpoint, available_now=True, output_mode=output_mode)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
