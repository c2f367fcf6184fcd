"""The broker's two cleanup policies, retention and compaction, applied to a DataFrame of messages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.envelope import MESSAGE_ID
from millrace.functions.epoch import utc_literal
from millrace.operators.changes import deduplicate_messages
from millrace.operators.latest import last_per_key

DEFAULT_RETENTION = timedelta(days=1)


def _is_recent(now: datetime, retention: timedelta) -> Column:
    return F.col("broker_time") >= utc_literal(now - retention)


def compact_log(
    messages: DataFrame,
    now: datetime,
    tombstone_retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Return the latest message per key in each partition, dropping keys whose tombstone has expired."""
    latest_messages = last_per_key(
        messages.filter(F.col("msg_key").isNotNull()),
        key=["topic", "log_partition", "msg_key"],
        order=["log_offset"],
        keep=["log_offset", "broker_time", "msg_value"],
    )
    return latest_messages.filter(
        F.col("msg_value").isNotNull() | _is_recent(now, tombstone_retention)
    )


def apply_retention(
    messages: DataFrame, now: datetime, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Return the deduplicated messages that are no older than ``retention``."""
    return deduplicate_messages(messages.filter(_is_recent(now, retention)))


def build_retention_report(
    messages: DataFrame, now: datetime, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Report each partition's retained and expired message counts, first retained offset and retained bytes."""
    is_retained = F.col("kept")
    message_sizes = messages.select(
        *MESSAGE_ID,
        _is_recent(now, retention).alias("kept"),
        F.octet_length("msg_value").alias("size"),
    )
    return (
        message_sizes.distinct()
        .groupBy("topic", "log_partition")
        .agg(
            F.count_if(is_retained).alias("kept_count"),
            F.count_if(~is_retained).alias("expired_count"),
            F.min(F.when(is_retained, F.col("log_offset"))).alias("first_kept_offset"),
            F.zeroifnull(F.sum(F.when(is_retained, F.col("size")))).alias("kept_bytes"),
        )
    )
