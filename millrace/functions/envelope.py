"""Schemas and column helpers for the CDC envelope and the broker message that contains it.

An envelope has the row ``before`` and ``after`` a change, the ``source`` position of the change, its
``op`` and its capture time ``ts_ms``. A landed event also has its ``log_partition`` and ``log_offset``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CREATE = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT_READ = "r"
ALL_OPS = (CREATE, UPDATE, DELETE, SNAPSHOT_READ)
# Truncate events come only from the database log and have no row images.
TRUNCATE = "t"
# Operations that carry a new row image.
IMAGE_OPS = (CREATE, UPDATE, SNAPSHOT_READ)
# Operations that come from a source transaction rather than a snapshot.
CHANGE_OPS = (CREATE, UPDATE, DELETE)

# Within a topic, rows with the same partition and offset are duplicates of one message.
POSITION = ("log_partition", "log_offset")
MESSAGE_ID = ("topic", *POSITION)
# Sort key for changes, nulls first. The LSN comes first because timestamps can tie and offsets reflect delivery order.
LOG_ORDER = ("lsn", *POSITION)

POSITION_SCHEMA = (
    StructType().add("log_partition", IntegerType()).add("log_offset", LongType())
)

MESSAGE_SCHEMA = (
    StructType([StructField("topic", StringType()), *POSITION_SCHEMA])
    .add("broker_time", TimestampNTZType())
    .add("msg_key", StringType())
    .add("msg_value", StringType())
)

# MESSAGE_SCHEMA with a binary key and value, for Avro in the schema registry wire format.
BINARY_MESSAGE_SCHEMA = (
    MESSAGE_SCHEMA[:-2].add("msg_key", BinaryType()).add("msg_value", BinaryType())
)

# A database log line with its LSN, transaction ID and commit time.
LOG_SCHEMA = (
    StructType()
    .add("lsn", LongType())
    .add("txid", LongType())
    .add("committed_at", TimestampNTZType())
    .add("line", StringType())
)

SOURCE_SCHEMA = (
    StructType()
    .add("version", StringType())
    .add("connector", StringType())
    .add("name", StringType())
    .add("ts_ms", LongType())
    .add("snapshot", StringType())
    .add("db", StringType())
    .add("sequence", StringType())
    .add("schema", StringType())
    .add("table", StringType())
    .add("txid", LongType())
    .add("lsn", LongType())
    .add("xmin", LongType())
)

TRANSACTION_SCHEMA = StructType().add("id", StringType()).add("total_order", LongType())


def envelope_schema(image_type: DataType) -> StructType:
    """Return the envelope schema for row images of type ``image_type``."""
    return (
        StructType()
        .add("before", image_type)
        .add("after", image_type)
        .add("source", SOURCE_SCHEMA)
        .add("op", StringType())
        .add("ts_ms", LongType())
        .add("transaction", TRANSACTION_SCHEMA)
    )


def event_schema(image_type: StructType) -> StructType:
    """Return the schema of a landed event: partition and offset, followed by the envelope fields."""
    return StructType([*POSITION_SCHEMA, *envelope_schema(image_type)])


def op_in(ops: Sequence[str]) -> Column:
    """Return whether the event's operation exactly matches one of ``ops``."""
    return F.col("op").isin(*ops)


def row_id(key: str = "id") -> Column:
    """Return the key of the changed row, falling back to ``before`` for deletes."""
    return F.coalesce(f"after.{key}", f"before.{key}")


def capture_lag_ms() -> Column:
    """Return the lag from commit to capture in milliseconds. Clock skew can make it negative."""
    return F.col("ts_ms") - F.col("source.ts_ms")


def offset_range() -> tuple[Column, Column]:
    """Return the ``first_offset`` and ``last_offset`` aggregates for a group of messages."""
    return F.min("log_offset").alias("first_offset"), F.max("log_offset").alias(
        "last_offset"
    )


def op_counts() -> list[Column]:
    """Return the ``create_count``, ``update_count`` and ``delete_count`` aggregates for a group of changes."""
    aliases = {CREATE: "create_count", UPDATE: "update_count", DELETE: "delete_count"}
    return [F.count_if(F.col("op") == op).alias(name) for op, name in aliases.items()]
