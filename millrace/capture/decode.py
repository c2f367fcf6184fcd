"""Deserialize JSON broker messages into typed change events."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from millrace.functions.envelope import ALL_OPS, envelope_schema, event_schema
from millrace.functions.json_text import (
    Spellings,
    fitted,
    parse_variant_object,
    once,
    parse_object,
    tightened,
)
from millrace.operators.frames import evaluate_once

# Takes messages and their row image schema, and adds ``is_valid`` and the envelope columns.
Decoder = Callable[[DataFrame, StructType], DataFrame]


def drop_tombstones(messages: DataFrame) -> DataFrame:
    """Drop tombstones (null-value messages used only for log compaction). Delete events are kept."""
    return messages.filter(F.col("msg_value").isNotNull())


def parse_message_value(schema: StructType | str) -> Column:
    """Parse ``msg_value`` with ``schema``, returning null unless it is a single well-formed JSON object."""
    return parse_object(F.col("msg_value"), schema)


def decode_messages(
    messages: DataFrame, image: StructType, spellings: Spellings | None = None
) -> DataFrame:
    """Drop tombstones and add ``is_valid`` and the envelope columns to the remaining messages.

    A value is valid if it is a well-formed JSON object with a known ``op``; otherwise the envelope is
    null. A field that is missing or incompatible with its type in ``image`` is null; other fields are unaffected.
    Field names must match exactly unless ``spellings`` provides an alias, such as ``{"txid": "txId"}``.
    """
    schema = envelope_schema(image)
    untyped_event = parse_variant_object(F.col("msg_value"), schema, spellings)
    valid_event = once(
        untyped_event,
        lambda event: F.when(fitted(event.op, StringType()).isin(*ALL_OPS), event),
    )
    parsed = evaluate_once(drop_tombstones(messages), _event=valid_event).withColumn(
        "is_valid", F.isnotnull("_event")
    )
    event = tightened(F.col("_event"), schema)
    return parsed.select(
        *messages.columns,
        "is_valid",
        *(event[name].alias(name) for name in schema.names),
    )


def decode_valid_events(messages: DataFrame, image: StructType) -> DataFrame:
    """Return the position and envelope columns of each valid message."""
    return (
        decode_messages(messages, image)
        .filter("is_valid")
        .select(*event_schema(image).names)
    )
