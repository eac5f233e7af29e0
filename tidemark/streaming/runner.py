"""Start streaming queries: over the input that is there, or until they are stopped."""

from __future__ import annotations

import os

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source limits allow, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_until_stopped(writer: DataStreamWriter, checkpoint: str, trigger_ms: int) -> StreamingQuery:
    """Start a query that processes new input every ``trigger_ms`` and keeps running; the caller stops it."""
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{trigger_ms} milliseconds").start())


def paths(work: str) -> tuple[str, str]:
    """(checkpoint, output) folders of a job's work folder."""
    return os.path.join(work, "checkpoint"), os.path.join(work, "out")
