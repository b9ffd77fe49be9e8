"""Running a streaming query to the end of its available input."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` with ``availableNow`` and wait, however long, until all input is processed.

    The checkpoint records input offsets and state after every micro-batch, so the
    next run continues where this one ended.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    return query
