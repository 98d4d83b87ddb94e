"""Helpers for starting and awaiting streaming queries."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a checkpointed query with trigger interval ``every``, or ``availableNow`` if None."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active = queries
    try:
        while active:
            active = [
                query for query in active if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
