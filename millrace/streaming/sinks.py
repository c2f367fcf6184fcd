"""Append-only streaming file sinks with exactly-once semantics.

Each micro-batch is first deduplicated, before any shuffle, and then checked against the keys already in the output.
The output is therefore the only state, and duplicates are detected even when redelivered weeks later. Batches become
visible to readers atomically. See :func:`millrace.streaming.runner.start` for ``checkpoint`` and ``every``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.capture.decode import Decoder, decode_messages, drop_tombstones
from millrace.functions.envelope import MESSAGE_ID, MESSAGE_SCHEMA, row_id
from millrace.operators.joins import without_keys_of
from millrace.raw.landing import land_messages, find_occupied_blocks
from millrace.raw.zone import RECORDS_PER_FILE, RawZone
from millrace.session import cached
from millrace.sources.filesystem import FileSystem
from millrace.streaming.runner import start

ROTATE_EVERY = "60 seconds"


def land_stream(
    messages: DataFrame,
    image_schemas: Mapping[str, StructType],
    zone: RawZone,
    checkpoint: str,
    every: str | None = ROTATE_EVERY,
    decode: Decoder = decode_messages,
    records_per_file: int = RECORDS_PER_FILE,
) -> StreamingQuery:
    """Apply :func:`~millrace.raw.landing.land_messages` to each micro-batch, reading it once for all topics."""

    def land_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            occupied_blocks = find_occupied_blocks(batch_df, records_per_file)
            active_schemas = {topic: image_schemas[topic] for topic in occupied_blocks}
            land_messages(
                batch_df,
                active_schemas,
                zone,
                decode,
                records_per_file,
                occupied_blocks,
            )

    filtered_df = drop_tombstones(messages.filter(F.col("topic").isin(*image_schemas)))
    return start(
        zone.spark, filtered_df.writeStream.foreachBatch(land_batch), checkpoint, every
    )


def deduplicate_changes(
    events: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate change events and append them, with all their columns, to ``folder`` as Parquet.

    A redelivered change has a new offset, so the deduplication key is the LSN, row ID and operation.
    """
    key = {"_lsn": F.col("source.lsn"), "_row": row_id(), "op": F.col("op")}
    return _append_deduplicated(events, key, folder, checkpoint, every)


@dataclass(frozen=True)
class TopicConsumer:
    """Writes each non-tombstone message exactly once under ``folder``, which also holds the checkpoint.

    The output and checkpoint belong to a numbered generation. A reset starts a new generation and deletes nothing.
    """

    spark: SparkSession
    folder: str

    def start(
        self, messages: DataFrame, topic: str | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Consume ``topic``, or all topics, from the last committed offset."""
        filtered_df = drop_tombstones(
            messages.filter(F.col("topic") == topic) if topic else messages
        )
        key = {name: F.col(name) for name in reversed(MESSAGE_ID)}
        generation_dir = self._generation_folder(self.generation())
        return _append_deduplicated(
            filtered_df,
            key,
            f"{generation_dir}/messages",
            f"{generation_dir}/progress",
            every,
        )

    def read(self) -> DataFrame:
        """Return the messages stored in the current generation."""
        return read_sink_output(
            self.spark,
            f"{self._generation_folder(self.generation())}/messages",
            MESSAGE_SCHEMA,
        )

    def generation(self) -> int:
        """Return the current generation number, which equals the number of resets so far."""
        generation_dirs = FileSystem(self.spark).glob(self.folder, "generation-*")
        return max(
            (int(name.rpartition("-")[2]) for name in generation_dirs), default=0
        )

    def reset(self) -> None:
        """Make the next run read from the earliest offset into an empty output. Stop the consumer first."""
        FileSystem(self.spark).make_folder(
            f"{self._generation_folder(self.generation() + 1)}/messages"
        )

    def _generation_folder(self, number: int) -> str:
        return f"{self.folder}/generation-{number}"


def read_sink_output(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the rows a sink has appended to ``folder``, excluding the ``batch`` partition column."""
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def _append_deduplicated(
    rows: DataFrame,
    key: Mapping[str, Column],
    folder: str,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Append each batch's rows with new keys, committing them by renaming a hidden directory. Retries are idempotent.

    The first field of ``key`` should increase over time so that most old files can be skipped. A key field that is a
    column of ``rows`` must use that column's name, and other key fields must not collide with any column name.
    """
    spark = rows.sparkSession
    fs = FileSystem(rows.sparkSession)

    def with_key_struct(df: DataFrame) -> DataFrame:
        """Pack the key into a struct. It is non-null with null-safe equality, so grouping and joins share a shuffle."""
        return df.withColumn(
            "_key", F.struct(*(column.alias(name) for name, column in key.items()))
        ).drop(*key)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = with_key_struct(read_sink_output(spark, folder, rows.schema))
        deduplicated_df = with_key_struct(batch_df).dropDuplicates(["_key"])
        with cached(deduplicated_df), fs.working_folder(f"{folder}/_batch") as temp_dir:
            new_df = without_keys_of(deduplicated_df, existing_df, ["_key"]).select(
                "*", "_key.*"
            )
            new_df.select(*rows.columns).write.parquet(f"{temp_dir}/rows")
            fs.rename(
                f"{temp_dir}/rows",
                f"{folder}/batch={batch_id}-{temp_dir.rpartition('-')[2]}",
            )

    fs.make_folder(folder)
    return start(spark, rows.writeStream.foreachBatch(append_batch), checkpoint, every)
