"""Predefined streaming jobs over a storefront export directory.

Each job replays the exported rows as a stream in several micro-batches, stops, resumes from its checkpoint and
returns the output it wrote to a new scratch directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.envelope import (
    DELETE,
    POSITION,
    SNAPSHOT_READ,
    offset_range,
    row_id,
)
from millrace.functions.epoch import utc_literal
from millrace.operators.frames import union_all, build_and_union
from millrace.operators.joins import join_partitioned
from millrace.plans.schema import SourceTable
from millrace.plans.spec import EVENT_DATE, ColumnSpec, read_spec, write_spec
from millrace.raw.zone import RawZone
from millrace.session import new_scratch_path
from millrace.shape.current import Replica
from millrace.sources.files import stream_files
from millrace.sources.lake import Lake
from millrace.stage.browse import reorder_columns
from millrace.stage.queries import summarize_stage
from millrace.storefront import (
    EXPORT_LSN,
    EXPORT_TIME,
    PRODUCT_ATTRIBUTES,
    PRODUCTS,
    STOREFRONT,
    StorefrontExport,
    money_value,
    stage_spec,
    build_stage_specs,
    text_value,
)
from millrace.streaming.continuous import ContinuousLoad
from millrace.streaming.playback import run_simulated_stream
from millrace.streaming.runner import await_queries
from millrace.streaming.sinks import (
    TopicConsumer,
    deduplicate_changes,
    land_stream,
    read_sink_output,
)
from millrace.streaming.staging import fan_out, stage_new_files
from millrace.streaming.views import ChangeRates, OrderTotals, PaymentMatches, replicate

ORDERS_TOPIC = STOREFRONT.topic("orders")


def stream_consume(
    spark: SparkSession,
    sf_dir: str,
    topic: str = ORDERS_TOPIC,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume one topic from its earliest offset in bounded micro-batches, writing each message exactly once."""
    consumer = TopicConsumer(spark, new_scratch_path(spark, "consumer"))
    messages = (
        StorefrontExport(spark, sf_dir).messages().filter(F.col("topic") == topic)
    )
    run_simulated_stream(
        [messages], lambda stream: consumer.start(stream, topic), files_per_batch
    )
    return consumer.read().select(*POSITION, "msg_key", "msg_value", "broker_time")


def stream_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the five table topics into the raw zone and count the records per topic partition."""
    zone = RawZone(spark, new_scratch_path(spark, "stream-landing"))
    run_simulated_stream(
        [StorefrontExport(spark, sf_dir).messages()],
        lambda stream: land_stream(
            stream, STOREFRONT.images, zone, f"{zone.root}/progress", every=None
        ),
    )
    landed_df = union_all(
        zone.read(topic, image_schema).select(
            F.lit(topic).alias("topic"), *POSITION, "op"
        )
        for topic, image_schema in STOREFRONT.images.items()
    )
    return landed_df.groupBy("topic", "log_partition").agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("op") == DELETE).alias("delete_count"),
        *offset_range(),
    )


def stream_replay(
    spark: SparkSession, sf_dir: str, reset_at: datetime = datetime(2025, 4, 10)
) -> DataFrame:
    """Run a sink until ``reset_at``, reset it, rebuild its output from all messages and compare the two runs."""
    scratch_dir = new_scratch_path(spark, "replay")
    messages = StorefrontExport(spark, sf_dir).messages()
    consumer = TopicConsumer(spark, f"{scratch_dir}/sink")
    input_dir = f"{scratch_dir}/inbox"

    def publish_and_consume(new_messages: DataFrame) -> DataFrame:
        new_messages.write.parquet(input_dir, mode="append")
        await_queries(
            consumer.start(stream_files(spark, input_dir, "parquet", messages.schema))
        )
        return consumer.read()

    is_before_reset = F.col("broker_time") < utc_literal(reset_at)
    first_run_df = publish_and_consume(messages.filter(is_before_reset))
    consumer.reset()
    replayed_df = publish_and_consume(messages.filter(~is_before_reset))

    partition_cols = ["topic", "log_partition"]
    replay_stats = replayed_df.groupBy(*partition_cols).agg(
        F.count("*").alias("replay_count"),
        *offset_range(),
        F.sum(F.octet_length("msg_value")).alias("value_bytes"),
    )
    return replay_stats.join(
        first_run_df.groupBy(*partition_cols).count(), partition_cols, "left"
    ).select(
        *partition_cols,
        F.zeroifnull("count").alias("first_run_count"),
        *replay_stats.columns[len(partition_cols) :],
    )


def stream_snapshot_then_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage orders from one stream that delivers the snapshot and then, after a restart, only the changes."""
    lake = Lake.scratch(spark, "snapshot-then-changes")
    events = StorefrontExport(spark, sf_dir).events("orders")
    spec = stage_spec("orders", lake.path("inbox"), "parquet").with_columns(
        ColumnSpec("op", "string", "op")
    )
    is_snapshot = F.col("op") == SNAPSHOT_READ
    for phase_filter in (is_snapshot, ~is_snapshot):
        events.filter(phase_filter).write.parquet(spec.source_path, mode="append")
        await_queries(stage_new_files(lake, spec, events.schema))
    return reorder_columns(lake.stage(spec.name).read(), spec)


def stream_stage_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all five stage tables directly from the broker's multi-topic stream and summarize each by date."""
    export = StorefrontExport(spark, sf_dir)
    lake = Lake.scratch(spark, "fan-out")
    specs = {STOREFRONT.topic(spec.name): spec for spec in export.all_stage_specs()}
    run_simulated_stream(
        [export.messages()],
        lambda stream: fan_out(lake, stream, specs, STOREFRONT.images),
    )
    return summarize_stage(
        lake.stage_tables(spec.name for spec in specs.values()), EVENT_DATE
    )


def stream_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the at-least-once stream of order line changes."""
    scratch_dir = new_scratch_path(spark, "deduplicated")
    events = StorefrontExport(spark, sf_dir).events("order_items")
    run_simulated_stream(
        [events],
        lambda stream: deduplicate_changes(
            stream, f"{scratch_dir}/changes", f"{scratch_dir}/progress"
        ),
    )
    return read_sink_output(spark, f"{scratch_dir}/changes", events.schema).select(
        row_id().alias("row_id"),
        "source.lsn",
        "op",
        *POSITION,
        "after.order_id",
        "after.product_id",
        "after.quantity",
    )


def stream_current_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a replica of the product table from its change stream."""
    scratch_dir = new_scratch_path(spark, "products-replica")
    replica = Replica(spark, f"{scratch_dir}/rows", PRODUCTS.image)
    events = StorefrontExport(spark, sf_dir).events("products")
    run_simulated_stream(
        [events], lambda stream: replicate(stream, replica, f"{scratch_dir}/progress")
    )
    return replica.read().select(
        "id", *PRODUCT_ATTRIBUTES, F.col("lsn").alias("last_lsn")
    )


def stream_change_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep each table's hourly change volume and capture lag up to date as events stream in."""
    rates = ChangeRates(spark, new_scratch_path(spark, "change-rates"))
    events = StorefrontExport(spark, sf_dir).all_events()
    run_simulated_stream(
        list(events.values()), lambda *streams: rates.start(dict(zip(events, streams)))
    )
    return rates.read()


def stream_order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain order totals as lines are inserted, updated, moved between orders and deleted."""
    totals = OrderTotals(spark, new_scratch_path(spark, "order-totals"))
    run_simulated_stream(
        [StorefrontExport(spark, sf_dir).events("order_items")], totals.start
    )
    return totals.read()


def stream_order_payment_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the order and payment streams and flag new orders not paid within an hour."""
    export = StorefrontExport(spark, sf_dir)
    matches = PaymentMatches(spark, new_scratch_path(spark, "payment-matches"))
    run_simulated_stream(
        [export.events("orders"), export.events("payments")], matches.start
    )
    return matches.read()


def source_to_shape_continuous(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the shop's snapshot and change log into one raw zone, stage and verify both, and return the current rows.

    Each row includes its staged version count and, if it was in the snapshot, its snapshot phase.
    """
    export = StorefrontExport(spark, sf_dir)
    lake = Lake.scratch(spark, "continuous")
    zone = RawZone(spark, lake.path("raw"))
    spec_path = lake.path("stage.yaml")
    write_spec(spark, spec_path, STOREFRONT.database, build_stage_specs(zone))
    pipeline = ContinuousLoad(
        STOREFRONT, zone, lake, read_spec(spark, spec_path), EXPORT_LSN
    )
    pipeline.take_snapshot(export.all_sources(), EXPORT_TIME)
    pipeline.stage()
    run_simulated_stream([export.log_lines()], pipeline.follow_log)
    pipeline.stage()
    verified_topics = pipeline.verify()
    current_tables = pipeline.shape(verified_topics)

    def build_table_report(table: SourceTable) -> DataFrame:
        staged_df = lake.stage(table.name).read()
        topic = verified_topics[table.name]
        version_counts = staged_df.groupBy("id").agg(F.count("*").alias("staged_count"))
        snapshot_events = topic.events.filter(F.col("op") == SNAPSHOT_READ)
        phases = snapshot_events.select(
            "after.id", F.col("source.snapshot").alias("snapshot_phase")
        )
        joined_df = join_partitioned(
            current_tables[table.name],
            [version_counts, phases],
            "id",
            topic.staged_count,
        )
        value_cols = text_value(table, "email", "name", "status"), money_value(table)
        return joined_df.select(
            F.lit(table.name).alias("table_name"),
            "id",
            *value_cols,
            "staged_count",
            "snapshot_phase",
        )

    return build_and_union(spark, build_table_report, STOREFRONT.tables)
