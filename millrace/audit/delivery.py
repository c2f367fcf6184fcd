"""Detect events that were lost, duplicated or reordered between the database and the raw zone.

Checks take the change events keyed by table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.capture.decode import drop_tombstones
from millrace.functions.envelope import (
    CREATE,
    DELETE,
    LOG_ORDER,
    MESSAGE_ID,
    POSITION,
    UPDATE,
    row_id,
)
from millrace.functions.epoch import date_from_millis
from millrace.operators.changes import Events, row_changes
from millrace.operators.frames import union_tables
from millrace.operators.joins import join_lookup
from millrace.operators.sequences import SegmentedWindow


def event_counts(events: Events) -> DataFrame:
    """Count records and distinct messages, changes and row ids per table, capture date and operation."""
    records = union_tables(
        events,
        lambda df: df.select(
            date_from_millis(F.col("ts_ms")).alias("capture_date"),
            "op",
            *POSITION,
            row_id().alias("id"),
            "source.lsn",
        ),
    )
    return records.groupBy("table_name", "capture_date", "op").agg(
        F.count("*").alias("record_count"),
        F.count_distinct(*POSITION).alias("message_count"),
        F.count_distinct(F.struct("id", "lsn")).alias("change_count"),
        F.count_distinct("id").alias("id_count"),
    )


def find_offset_gaps(events: Events) -> DataFrame:
    """Return each missing offset range between two landed messages, with the timestamps of both messages."""
    partition_cols = ["table_name", "log_partition"]
    positions = union_tables(events, lambda df: df.select(*POSITION, "ts_ms"))
    window = SegmentedWindow.fit(positions, partition_cols, ["log_offset"])
    with_previous = window.scan(
        positions, lower=window.previous(F.struct("log_offset", "ts_ms"))
    )
    start = F.col("lower.log_offset") + 1
    end = F.col("log_offset") - 1
    return with_previous.filter(start < F.col("log_offset")).select(
        *partition_cols,
        start.alias("gap_start"),
        end.alias("gap_end"),
        (end - start + 1).alias("missing_count"),
        F.col("lower.ts_ms").alias("before_ts_ms"),
        F.col("ts_ms").alias("after_ts_ms"),
    )


def find_lifecycle_violations(events: Events) -> DataFrame:
    """Return messages with an invalid state transition or out-of-order delivery, one row per violation.

    * ``no_create``: a row's first event is an update or delete.
    * ``after_delete``: a deleted row is updated.
    * ``second_create``: an existing row is created again.
    * ``stale_delivery``: a newer change to the row was delivered earlier in the same partition.
    """
    changes = union_tables(events, row_changes).drop("commit_ms")
    window_specs = [
        (["id", "table_name"], LOG_ORDER),
        (["id", "table_name", "log_partition"], ["log_offset"]),
    ]
    log_window, delivery_window = SegmentedWindow.fit_each(changes, window_specs)

    op, last_op = F.col("op"), F.col("last_op")
    transition_error = (
        F.when(last_op.isNull() & op.isin(UPDATE, DELETE), "no_create")
        .when((op == UPDATE) & (last_op == DELETE), "after_delete")
        .when((op == CREATE) & (last_op != DELETE), "second_create")
    )
    transitions = log_window.scan(changes, last_op=log_window.previous(op)).withColumn(
        "problem", transition_error
    )
    deliveries = delivery_window.scan(
        changes, newest=delivery_window.highest_before(F.col("lsn"))
    )
    deliveries = deliveries.withColumn(
        "problem", F.when(F.col("newest") > F.col("lsn"), "stale_delivery")
    )
    columns = ("table_name", *POSITION, "problem", "id", "op", "lsn")
    return (
        transitions.select(*columns)
        .union(deliveries.select(*columns))
        .filter(F.col("problem").isNotNull())
    )


def compute_backlog(messages: DataFrame, raw_events: Events) -> DataFrame:
    """Count pending and skipped broker messages per topic partition.

    ``raw_events`` is keyed by topic, not by table name.
    """
    partition_cols = ["topic", "log_partition"]
    broker_df = (
        drop_tombstones(messages)
        .filter(F.col("topic").isin(*raw_events))
        .select(*MESSAGE_ID, "broker_time")
    )
    raw_df = union_tables(
        raw_events, lambda df: df.select(*POSITION)
    ).withColumnRenamed("table_name", "topic")
    high_watermarks = raw_df.groupBy(*partition_cols).agg(
        F.max("log_offset").alias("landed_offset")
    )

    # The raw zone has much longer retention than the broker, so skip older offsets that cannot match.
    is_recent = F.lit(False)
    for topic, min_offset in broker_df.groupBy("topic").min("log_offset").collect():
        is_recent |= (F.col("topic") == topic) & (F.col("log_offset") >= min_offset)
    combined_df = broker_df.unionByName(
        raw_df.filter(is_recent), allowMissingColumns=True
    )
    message_states = combined_df.groupBy(*MESSAGE_ID).agg(
        F.min("broker_time").alias("offered_at"),
        F.bool_and(F.col("broker_time").isNotNull()).alias("unlanded"),
    )
    is_pending = F.coalesce(F.col("log_offset") > F.col("landed_offset"), F.lit(True))
    return (
        join_lookup(
            message_states.filter(F.col("offered_at").isNotNull()),
            high_watermarks,
            partition_cols,
        )
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("broker_count"),
            F.max("landed_offset").alias("landed_offset"),
            F.count_if(is_pending).alias("pending_count"),
            F.count_if(F.col("unlanded") & ~is_pending).alias("skipped_count"),
            F.min(F.when(F.col("unlanded"), F.col("offered_at"))).alias(
                "oldest_unlanded"
            ),
        )
    )
