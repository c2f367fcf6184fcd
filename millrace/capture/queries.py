"""Predefined CDC jobs for a storefront export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.capture.decode import decode_messages, drop_tombstones
from millrace.capture.lineage import extract_event_lineage
from millrace.capture.routing import route_events, topic_name
from millrace.capture.snapshot import (
    derive_change_events,
    land_snapshot,
    latest_snapshot_images,
    to_row_images,
)
from millrace.capture.wal import LogCapture
from millrace.functions.envelope import POSITION, offset_range, row_id
from millrace.functions.epoch import epoch_millis
from millrace.operators.frames import build_and_union
from millrace.plans.schema import SourceTable
from millrace.raw.zone import RawZone
from millrace.session import materialize, new_scratch_path
from millrace.storefront import (
    EXPORT_LSN,
    EXPORT_TIME,
    ORDERS,
    STOREFRONT,
    StorefrontExport,
    money_value,
    text_value,
    time_value,
)
from millrace.streaming.playback import run_simulated_stream


def cdc_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot the five source tables into their raw zone topic directories and return the written events."""
    zone = RawZone(spark, new_scratch_path(spark, "snapshot"))
    land_snapshot(
        StorefrontExport(spark, sf_dir).all_sources(), STOREFRONT, zone, EXPORT_TIME
    )

    def read_flattened_events(table: SourceTable) -> DataFrame:
        topic = STOREFRONT.topic(table.name)
        events = zone.read(topic, table.image).select("after.*", "op", "source")
        return events.select(
            F.lit(topic).alias("topic"),
            F.col("id").alias("row_id"),
            "op",
            F.col("source.table").alias("source_table"),
            F.col("source.ts_ms").alias("source_ts_ms"),
            text_value(table, "full_name", "name", "status"),
            money_value(table),
            time_value(table, "bigint").alias("time_us"),
            "source.lsn",
        )

    return build_and_union(spark, read_flattened_events, STOREFRONT.tables)


def cdc_log_capture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the write-ahead log after the snapshot, with restarts, and return the landed change events."""
    zone = RawZone(spark, new_scratch_path(spark, "log-capture"))

    def start_capture(log_lines: DataFrame) -> StreamingQuery:
        return LogCapture(zone, STOREFRONT, EXPORT_LSN, f"{zone.root}/capture").start(
            log_lines
        )

    def read_flattened_events(table: SourceTable) -> DataFrame:
        topic = STOREFRONT.topic(table.name)
        events = zone.read(topic, table.image).select("*", "after.*")
        return events.select(
            F.lit(topic).alias("topic"),
            "op",
            row_id().alias("row_id"),
            "source.txid",
            F.col("source.lsn").alias("commit_lsn"),
            F.col("transaction.total_order").alias("lsn"),
            text_value(table, "email", "name", "status"),
            money_value(table),
        )

    run_simulated_stream([StorefrontExport(spark, sf_dir).log_lines()], start_capture)
    return build_and_union(spark, read_flattened_events, STOREFRONT.tables)


def cdc_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive order change events by diffing the landed snapshot against the current source table."""
    export = StorefrontExport(spark, sf_dir)
    old = latest_snapshot_images(export.events("orders"))
    new = to_row_images(export.source("orders"), ORDERS)
    # An export has no LSN, so use its timestamp in microseconds to sort these events after the logged ones.
    events = derive_change_events(
        old, new, STOREFRONT, ORDERS, EXPORT_TIME, lsn=epoch_millis(EXPORT_TIME) * 1000
    )
    return materialize(events, new_scratch_path(spark, "changes")).select(
        row_id().alias("id"),
        "op",
        topic_name(STOREFRONT.prefix).alias("topic"),
        *(
            F.col(image_col)[name].alias(f"{image_col}_{name}")
            for image_col in ("before", "after")
            for name in ORDERS.image.names
            if name != ORDERS.key
        ),
    )


def cdc_topic_route(
    spark: SparkSession, sf_dir: str, prefix: str = STOREFRONT.prefix
) -> DataFrame:
    """Route each event to its topic directory and count the events per topic partition."""
    routed = route_events(
        list(StorefrontExport(spark, sf_dir).all_events().values()),
        prefix,
        new_scratch_path(spark, "routes"),
    )
    return routed.groupBy("topic", "log_partition").agg(
        F.count("*").alias("event_count"), *offset_range()
    )


def cdc_drop_tombstones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the broker messages excluding tombstones, which contain no change data."""
    return drop_tombstones(StorefrontExport(spark, sf_dir).messages())


def cdc_decode_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the order topic's JSON messages into typed columns, flagging invalid messages."""
    events = decode_messages(
        StorefrontExport(spark, sf_dir).table_messages("orders"), ORDERS.image
    )
    return events.select(
        *POSITION,
        "is_valid",
        "op",
        F.col("before.id").alias("before_id"),
        "after.*",
        "source.lsn",
        "ts_ms",
    )


def cdc_source_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lineage of each order event: topic, transaction, log positions, snapshot phase and timestamps."""
    return extract_event_lineage(StorefrontExport(spark, sf_dir).events("orders"))
