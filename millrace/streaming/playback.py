"""Replay an archived table as a stream, to run a streaming job on historical data before connecting it to the broker."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.epoch import micros_from_time
from millrace.session import run_concurrently, new_scratch_path
from millrace.sources.files import stream_files
from millrace.sources.filesystem import FileSystem
from millrace.streaming.runner import await_queries

NUM_DELIVERIES = 3


class StreamSimulator:
    """Splits ``rows`` (messages, change events or log lines) by arrival order into deliveries of similar size."""

    def __init__(self, rows: DataFrame, num_deliveries: int = NUM_DELIVERIES) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._files = FileSystem(self._spark)
        scratch_dir = new_scratch_path(self._spark, "playback")
        self._held = f"{scratch_dir}/held"
        self._inbox = f"{scratch_dir}/inbox"

        arrival_order = _get_arrival_order(rows)
        probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
        boundaries = rows.select(arrival_order.alias("arrival")).approxQuantile(
            "arrival", probabilities, 0.01
        )
        delivery_index = sum(
            ((arrival_order > boundary).cast("int") for boundary in boundaries),
            F.lit(0),
        )
        rows.withColumn("delivery", delivery_index).write.parquet(
            self._held, partitionBy="delivery"
        )
        self._files.make_folder(self._inbox)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the delivered rows as a stream. A large delivery spans several bounded micro-batches."""
        return stream_files(
            self._spark, f"{self._inbox}/*", "parquet", self._schema, files_per_batch
        )

    def deliver(self, delivery_index: int) -> None:
        """Move the delivery with this zero-based index into the stream's input directory."""
        if self._files.exists(pending_dir := f"{self._held}/delivery={delivery_index}"):
            self._files.rename(pending_dir, f"{self._inbox}/{delivery_index}")


def run_simulated_stream(
    tables: Sequence[DataFrame],
    job: Callable[..., StreamingQuery],
    files_per_batch: int | None = None,
) -> None:
    """Run ``job`` over all rows of ``tables``, passing it one stream per table.

    The job terminates after each delivery and restarts for the next, like a scheduled job.
    """
    simulators = run_concurrently(tables[0].sparkSession, StreamSimulator, tables)
    for delivery_index in range(NUM_DELIVERIES):
        for simulator in simulators:
            simulator.deliver(delivery_index)
        await_queries(
            job(*(simulator.stream(files_per_batch) for simulator in simulators))
        )


def _get_arrival_order(rows: DataFrame) -> Column:
    if "broker_time" in rows.columns:
        return F.zeroifnull(micros_from_time(F.col("broker_time")))
    return F.zeroifnull("ts_ms" if "ts_ms" in rows.columns else "txid")
