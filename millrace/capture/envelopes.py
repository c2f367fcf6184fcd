"""Build change event envelopes from table rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from millrace import __version__
from millrace.functions.envelope import SOURCE_SCHEMA, TRANSACTION_SCHEMA
from millrace.functions.epoch import micros_from_time, time_from_micros
from millrace.plans.schema import SourceSystem, SourceTable


def row_image(table: SourceTable) -> Column:
    """Build a struct of the ``table`` columns cast to their declared types, with timestamps as epoch microseconds."""
    return F.struct(
        *(_to_image_value(column).alias(column.name) for column in table.columns)
    )


def _to_image_value(column: StructField) -> Column:
    value = F.col(column.name).cast(column.dataType)
    if isinstance(column.dataType, TimestampNTZType):
        return micros_from_time(value)
    return F.unix_micros(value) if isinstance(column.dataType, TimestampType) else value


def to_source_value(value: Column, column: StructField) -> Column:
    """Convert a row image field back to the name and type of its source ``column``."""
    if isinstance(column.dataType, TimestampNTZType):
        value = time_from_micros(value)
    elif isinstance(column.dataType, TimestampType):
        value = F.timestamp_micros(value)
    return value.cast(column.dataType).alias(column.name)


def build_source_struct(system: SourceSystem, **overrides: object) -> Column:
    """Build the ``source`` struct for an event from ``system``. ``overrides`` sets fields to columns or literals."""
    values = {
        "version": __version__,
        "connector": "millrace",
        "name": system.prefix,
        "snapshot": "false",
        "db": system.database,
        "schema": system.schema,
        **overrides,
    }
    return F.struct(
        *(
            F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in SOURCE_SCHEMA
        )
    )


def build_envelope(
    before: Column,
    after: Column,
    source: Column,
    op: Column,
    captured_ms: Column,
    transaction: Column | None = None,
) -> list[Column]:
    """Return the envelope columns in schema order."""
    return [
        before.alias("before"),
        after.alias("after"),
        source.alias("source"),
        op.alias("op"),
        captured_ms.cast("bigint").alias("ts_ms"),
        F.lit(transaction).cast(TRANSACTION_SCHEMA).alias("transaction"),
    ]
