"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.session import default_settings

# Late events are never dropped, so state never expires. RocksDB stores it on disk instead of the
# heap, and changelog checkpointing writes only the state that each micro-batch changed.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query from ``checkpoint``.

    With a trigger interval such as ``every="60 seconds"``, the query runs until stopped. Otherwise it uses the
    ``availableNow`` trigger to process the available input in bounded micro-batches and then terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(spark, _STATE_DEFAULTS):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
