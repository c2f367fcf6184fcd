"""Commands that ingest, transform and maintain data in the lake."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql.types import StructType

from millrace.capture.snapshot import land_snapshot
from millrace.capture.wal import LogCapture, parse_wal_lines
from millrace.cli.options import (
    BATCH_SIZE,
    BROKER,
    DATABASE,
    DECODING,
    EVERY,
    LAKE,
    RAW,
    SOURCE,
    SPEC,
    Context,
    command,
    option,
)
from millrace.functions.envelope import LOG_SCHEMA
from millrace.raw.landing import land_messages
from millrace.raw.zone import read_events
from millrace.serve.sales import SERVING_TABLES, publish
from millrace.shape.current import replay, filter_after_last_truncate
from millrace.sources.files import read_files, stream_files
from millrace.stage import compaction, maintenance
from millrace.stage.first_load import first_load
from millrace.stage.load import load_all_tables, require_raw
from millrace.stage.transform import build_stage_rows
from millrace.streaming.runner import await_queries
from millrace.streaming.sinks import TopicConsumer, land_stream
from millrace.streaming.staging import fan_out, stage_new_files

_SNAPSHOT_LSN = option(
    "--snapshot-lsn", "log position that the snapshot reflects", type=int, default=0
)
_SINK = option("--sink", "folder of the consumer's output and progress", required=True)


@command(*DATABASE, RAW, _SNAPSHOT_LSN)
def snapshot(context: Context) -> None:
    """Write the initial snapshot of every source table that does not have one yet."""
    now = datetime.now(timezone.utc)
    land_snapshot(
        context.source_tables(),
        context.system,
        context.zone,
        now,
        context.args.snapshot_lsn,
    )


@command(*DATABASE, RAW, *SPEC, *LAKE, _SNAPSHOT_LSN)
def full_load(context: Context) -> None:
    """Snapshot, land and stage the spec's tables, verifying row counts after each step."""
    tables = context.source_tables()
    now = datetime.now(timezone.utc)
    spec_tables = {
        spec.name: tables[context.system.table(spec.name).name]
        for spec in context.specs
    }
    first_load(
        spec_tables,
        context.system,
        context.zone,
        context.lake,
        context.specs,
        now,
        context.args.snapshot_lsn,
    ).show()


@command(
    option("--log", "folder of finished log files", required=True),
    option(
        "--log-format",
        "wal2json text, or Parquet rows of lines",
        choices=("text", "parquet"),
        default="text",
    ),
    SOURCE,
    RAW,
    _SNAPSHOT_LSN,
    EVERY,
)
def capture(context: Context) -> None:
    """Capture WAL changes committed after the snapshot into the raw zone."""
    args = context.args
    spark = context.spark
    zone = context.zone
    if args.log_format == "text":
        lines = parse_wal_lines(
            stream_files(spark, args.log, "text", StructType().add("value", "string"))
        )
    else:
        lines = stream_files(spark, args.log, "parquet", LOG_SCHEMA)
    log_capture = LogCapture(
        zone, context.system, args.snapshot_lsn, f"{zone.root}/capture"
    )
    await_queries(log_capture.start(lines, args.every))
    for reason, count in sorted(
        log_capture.held_back().groupBy("reason").count().collect()
    ):
        print(f"{count} lines are held back as {reason}")


@command(*BROKER, *DECODING, SOURCE, RAW)
def land(context: Context) -> None:
    """Land new broker messages in the raw zone as Avro, and quarantine the invalid ones."""
    image_schemas = context.system.images
    zone = context.zone
    messages = context.message_stream(list(image_schemas))
    await_queries(
        land_stream(
            messages,
            image_schemas,
            zone,
            f"{zone.root}/progress",
            context.args.every,
            context.decoder,
        )
    )


@command(
    option("--messages", "Parquet file or folder of messages", required=True),
    *DECODING,
    SOURCE,
    RAW,
)
def land_archive(context: Context) -> None:
    """Land archived messages in one batch, in offset order, and quarantine the invalid ones."""
    messages = read_files(
        context.spark, context.args.messages, "parquet", context.message_schema
    )
    land_messages(messages, context.system.images, context.zone, context.decoder)


@command(option("topic", "the topic to read"), *BROKER, _SINK)
def consume(context: Context) -> None:
    """Write a topic's messages to the sink, resuming from the committed offsets."""
    args = context.args
    await_queries(
        TopicConsumer(context.spark, args.sink).start(
            context.message_stream([args.topic]), args.topic, args.every
        )
    )


@command(_SINK)
def reset(context: Context) -> None:
    """Reset a stopped consumer to the earliest offset and clear its output."""
    TopicConsumer(context.spark, context.args.sink).reset()


@command(
    *SPEC,
    *LAKE,
    option("--side-by-side", "load the tables concurrently", action="store_true"),
)
def stage(context: Context) -> None:
    """Append all raw files of each table in the spec to its stage table."""
    load_all_tables(context.lake, context.specs, context.args.side_by_side)


@command(*SPEC, *LAKE, BATCH_SIZE, EVERY)
def stage_new(context: Context) -> None:
    """Stage raw files incrementally, skipping those loaded by earlier runs of this command."""
    stream_options = {
        "files_per_batch": context.args.batch_size,
        "every": context.args.every,
    }
    await_queries(
        *[
            stage_new_files(context.lake, spec, **stream_options)
            for spec in context.specs
        ]
    )


@command(*SPEC, *LAKE, *BROKER, SOURCE)
def stage_direct(context: Context) -> None:
    """Stage new broker messages without landing them first."""
    specs_by_topic = {context.system.topic(spec.name): spec for spec in context.specs}
    messages = context.message_stream(list(specs_by_topic))
    await_queries(
        fan_out(
            context.lake,
            messages,
            specs_by_topic,
            context.system.images,
            context.args.every,
        )
    )


@command(
    *SPEC,
    *LAKE,
    option("--first", "first day to rebuild", type=date.fromisoformat, required=True),
    option("--last", "last day to rebuild", type=date.fromisoformat, required=True),
)
def backfill(context: Context) -> None:
    """Overwrite a date range in the stage tables with data from the raw zone."""
    for spec in context.specs:
        stage_df = build_stage_rows(require_raw(context.spark, spec), spec)
        maintenance.backfill(
            context.lake.stage(spec.name),
            stage_df,
            context.args.first,
            context.args.last,
        )


@command(*SPEC, *LAKE)
def evolve(context: Context) -> None:
    """Add and widen stage columns to match a changed spec."""
    for spec in context.specs:
        maintenance.evolve(
            context.lake.stage(spec.name),
            build_stage_rows(require_raw(context.spark, spec), spec).schema,
        )


@command(*SPEC, *LAKE)
def compact(context: Context) -> None:
    """Compact small files in the stage tables."""
    for spec in context.specs:
        print(
            f"{spec.name}: rewrote {len(compaction.compact(context.lake.stage(spec.name)))} partitions"
        )


@command(
    SPEC[0],
    option(
        "--table",
        "table to erase from; may be repeated",
        action="append",
        required=True,
    ),
    *LAKE,
)
def erase(context: Context) -> None:
    """Remove every staged version of the rows that the source has deleted."""
    for spec in context.specs:
        events_df = read_events(
            context.spark,
            spec.source_path,
            spec.format,
            require_raw(context.spark, spec).schema,
        )
        deleted_keys = maintenance.get_deleted_keys(events_df)
        print(
            f"{spec.name}: erased {maintenance.erase(context.lake.stage(spec.name), deleted_keys)} rows"
        )


@command(SOURCE, RAW, *LAKE)
def shape(context: Context) -> None:
    """Rebuild the current state of every source table from the raw zone."""
    for name, events_df in context.raw_events().items():
        context.lake.table("shape", name).replace(
            replay(events_df, context.system.table(name))
        )


@command(SOURCE, RAW, *LAKE)
def serve(context: Context) -> None:
    """Rebuild the shop's serving tables from the raw zone."""
    events_by_table = {
        name: filter_after_last_truncate(events_df)
        for name, events_df in context.raw_events().items()
    }
    for name in SERVING_TABLES:
        publish(context.lake, name, events_by_table)
