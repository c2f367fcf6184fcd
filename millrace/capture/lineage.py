"""Lineage metadata for change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.capture.routing import topic_name
from millrace.functions.envelope import POSITION, capture_lag_ms
from millrace.functions.epoch import time_from_millis
from millrace.functions.json_text import first_integer


def extract_event_lineage(events: DataFrame) -> DataFrame:
    """Flatten each event's topic, transaction, log positions, snapshot phase and timestamps into columns."""
    return events.select(
        *POSITION,
        "op",
        topic_name(F.col("source.name")).alias("topic"),
        "source.txid",
        "source.lsn",
        F.col("source.snapshot").alias("snapshot_phase"),
        first_integer(F.col("source.sequence")).alias("last_commit_lsn"),
        time_from_millis(F.col("source.ts_ms")).alias("committed_at"),
        time_from_millis(F.col("ts_ms")).alias("captured_at"),
        capture_lag_ms().alias("lag_ms"),
    )
