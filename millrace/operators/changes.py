"""Core operators for deriving row state from CDC events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.envelope import DELETE, LOG_ORDER, MESSAGE_ID, POSITION, row_id
from millrace.operators.latest import last_per_key

# Change events keyed by table name.
Events = Mapping[str, DataFrame]


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate messages in a batch or stream. Assume a single topic if there is no ``topic`` column."""
    return df.dropDuplicates(list(MESSAGE_ID if "topic" in df.columns else POSITION))


def get_value_fields(events: DataFrame, key: str = "id") -> list[str]:
    """Return the names of the non-key fields in the events' row image."""
    return [name for name in events.schema["after"].dataType.names if name != key]


def row_changes(
    events: DataFrame, fields: Sequence[str] = (), key: str = "id"
) -> DataFrame:
    """Flatten events to key, log order, ``op``, ``commit_ms`` and after-image ``fields``, dropping null keys."""
    return events.select(
        row_id(key).alias(key),
        F.col("source.lsn").alias("lsn"),
        *POSITION,
        "op",
        F.col("source.ts_ms").alias("commit_ms"),
        *(F.col("after")[name].alias(name) for name in fields),
    ).filter(F.col(key).isNotNull())


def get_latest_changes(
    events: DataFrame,
    fields: Sequence[str] = (),
    lineage: Sequence[str] = (),
    key: str = "id",
) -> DataFrame:
    """Return the latest change per key, with ``op``, ``fields`` and ``lineage`` columns from :func:`row_changes`."""
    return last_per_key(
        row_changes(events, fields, key), [key], LOG_ORDER, ["op", *fields, *lineage]
    )


def get_current_rows(
    events: DataFrame,
    fields: Sequence[str] | None = None,
    lineage: Sequence[str] = (),
    key: str = "id",
) -> DataFrame:
    """Reconstruct the current table state. Duplicate and out-of-order events do not affect the result.

    Pass only the required ``fields`` to reduce shuffle size; the default is all non-key fields.
    """
    fields = get_value_fields(events, key) if fields is None else fields
    return drop_deleted_rows(get_latest_changes(events, fields, lineage, key))


def drop_deleted_rows(changes: DataFrame) -> DataFrame:
    """Convert the latest change per key to row state by filtering out deletes and dropping ``op``."""
    return changes.filter(F.col("op") != DELETE).drop("op")
