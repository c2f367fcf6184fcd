"""Write broker messages to the raw zone with a bounded number of records per file."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.capture.decode import (
    Decoder,
    decode_messages,
    drop_tombstones,
    parse_message_value,
)
from millrace.functions.envelope import (
    MESSAGE_ID,
    POSITION,
    POSITION_SCHEMA,
    envelope_schema,
    event_schema,
    offset_range,
)
from millrace.functions.epoch import floor_div
from millrace.functions.json_text import member_names
from millrace.operators.changes import deduplicate_messages
from millrace.operators.frames import evaluate_once, create_local_df
from millrace.operators.joins import without_keys_of
from millrace.operators.sequences import SegmentedWindow
from millrace.raw.zone import (
    FIRST_OFFSET,
    MAX_PRUNING_BLOCKS,
    RECORDS_PER_FILE,
    RawZone,
    format_block_tag,
)
from millrace.session import run_concurrently, materialize, new_scratch_path
from millrace.sources.files import append_files, read_files
from millrace.sources.filesystem import FileSystem

_BLOCK = ("log_partition", "block")


def land_messages(
    messages: DataFrame,
    schemas: Mapping[str, StructType],
    zone: RawZone,
    decode: Decoder = decode_messages,
    records_per_file: int = RECORDS_PER_FILE,
    occupied: Mapping[str, DataFrame] | None = None,
) -> None:
    """Land the topics in ``schemas`` as typed events and quarantine their invalid messages.

    The messages are shuffled once, into blocks of ``records_per_file`` offsets, and each block is written as one
    file. Landing is idempotent: previously landed messages are skipped, so a failed run can be retried. This check
    reads only the existing files of the same blocks. Pass the result of :func:`find_occupied_blocks` as
    ``occupied``, if available, to save one scan of the messages per topic.
    """

    def land_topic(topic: str) -> None:
        topic_messages = drop_tombstones(messages.filter(F.col("topic") == topic))
        blocks = _group_into_blocks(topic_messages, records_per_file)
        new_rows = F.col("rows")
        if zone.published(topic, format_block_tag("*")) or zone.has_files(topic):
            landed = zone.positions(
                topic,
                occupied[topic] if occupied else blocks.select(*_BLOCK),
                records_per_file,
            )
            blocks = _group_into_blocks(topic_messages, records_per_file, landed)
            new_rows = F.filter(
                "rows", lambda row: ~F.array_contains("landed", row.log_offset)
            )
        events = decode(
            blocks.select(*_BLOCK, F.inline(new_rows)), schemas[topic]
        ).filter("is_valid")
        first_offset = (
            F.min("log_offset").over(Window.partitionBy(*_BLOCK)).alias(FIRST_OFFSET)
        )
        output = events.select(*event_schema(schemas[topic]).names, first_offset)
        zone.publish(topic, output, format_block_tag(records_per_file))

    quarantine = partial(
        _quarantine_invalid_messages,
        messages.filter(F.col("topic").isin(*schemas)),
        decode,
        zone,
    )
    run_concurrently(
        zone.spark,
        operator.call,
        [*(partial(land_topic, topic) for topic in schemas), quarantine],
    )


def find_occupied_blocks(
    messages: DataFrame, records_per_file: int = RECORDS_PER_FILE
) -> dict[str, DataFrame]:
    """Return the distinct (partition, offset block) pairs in ``messages``, keyed by topic.

    One scan covers all topics. With more than ``MAX_PRUNING_BLOCKS`` blocks, this falls back to one scan per topic.
    """
    blocks = messages.select(
        "topic", "log_partition", _offset_block(records_per_file)
    ).distinct()
    if len(rows := blocks.take(MAX_PRUNING_BLOCKS + 1)) <= MAX_PRUNING_BLOCKS:
        blocks = create_local_df(messages.sparkSession, rows, blocks.schema)
    else:
        rows = messages.select("topic").distinct().collect()
    return {
        topic: blocks.filter(F.col("topic") == topic).select(*_BLOCK)
        for topic in {row.topic for row in rows}
    }


def _offset_block(block_size: int) -> Column:
    return floor_div(F.col("log_offset"), block_size).alias("block")


def _group_into_blocks(
    messages: DataFrame, block_size: int, landed_positions: DataFrame | None = None
) -> DataFrame:
    """Collect each block's messages (at most ``block_size``) into ``rows``, deduplicating before the shuffle.

    ``landed_positions`` go through the same shuffle, which gives each block its ``landed`` offsets without a join.
    """
    entries = messages.select(
        *POSITION, F.struct("log_offset", "msg_value").alias("row")
    )
    aggregations = [F.collect_set("row").alias("rows")]
    if landed_positions is not None:
        landed_offsets = landed_positions.dropna().withColumn(
            "landed", F.col("log_offset")
        )
        entries = entries.unionByName(landed_offsets, allowMissingColumns=True)
        aggregations.append(F.collect_set("landed").alias("landed"))
    return entries.groupBy("log_partition", _offset_block(block_size)).agg(
        *aggregations
    )


def _quarantine_invalid_messages(
    messages: DataFrame, decode: Decoder, zone: RawZone
) -> None:
    """Append invalid messages to the quarantine path, skipping those already quarantined.

    Decoding again, without typing the row images or shuffling, is cheaper than caching all events.
    """
    rejected = (
        decode(messages, StructType())
        .filter(~F.col("is_valid"))
        .select(*messages.columns)
    )
    invalid = deduplicate_messages(rejected)
    fs = FileSystem(zone.spark)
    with fs.working_folder(new_scratch_path(zone.spark, "invalid")) as scratch_dir:
        if fs.exists(zone.quarantine_path):
            quarantined = zone.spark.read.schema(invalid.schema).parquet(
                zone.quarantine_path
            )
            invalid = without_keys_of(
                materialize(invalid, f"{scratch_dir}/rows"),
                quarantined,
                MESSAGE_ID[::-1],
            )
        append_files(invalid, zone.quarantine_path, "parquet")


def roll_files(
    events: DataFrame,
    zone: RawZone,
    topic: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Land ``events`` in files of exactly ``records_per_file`` records; only a partition's last file may have fewer.

    Row numbers are first computed on the offsets alone, to align each partition's segments with file boundaries.
    The events are then shuffled once, and each task writes whole segments.
    """
    segmented = SegmentedWindow.fit(events, ["log_partition"], ["log_offset"]).aligned(
        events, records_per_file
    )
    window = Window.partitionBy("log_partition", segmented.segment_column).orderBy(
        "log_offset"
    )
    file_start_offset = F.when(
        (F.row_number().over(window) - 1) % records_per_file == 0, F.col("log_offset")
    )
    output = segmented.scan(events).withColumn(FIRST_OFFSET, file_start_offset)
    output = output.select(
        *events.columns, F.max(FIRST_OFFSET).over(window).alias(FIRST_OFFSET)
    )
    zone.publish(topic, output, format_block_tag("none"))


def file_report(zone: RawZone, topic: str) -> DataFrame:
    """Report the offset range and record count of each file in a topic, numbering files from 0 per partition."""
    landed = read_files(
        zone.spark, zone.topic_path(topic), zone.file_format, POSITION_SCHEMA
    )
    file_stats = landed.groupBy("log_partition", "_metadata.file_path")
    file_stats = file_stats.agg(
        *offset_range(), F.count("*").alias("record_count")
    ).drop("file_path")
    file_stats = materialize(file_stats, new_scratch_path(zone.spark, "file-report"))
    segmented = SegmentedWindow.fit(file_stats, ["log_partition"], ["first_offset"])
    return segmented.scan(file_stats, number=segmented.running_count()).select(
        "log_partition",
        (F.col("number") - 1).alias("file_no"),
        "first_offset",
        "last_offset",
        "record_count",
    )


def land_with_original_schemas(
    messages: DataFrame,
    schema: StructType,
    zone: RawZone,
    topic: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Land the messages that have an after image, so that each file has only the fields present in its messages.

    This distinguishes a field dropped by a migration from one that is null. ``schema`` defines all known row image
    fields. The messages are first partitioned by their set of fields, so each is read by only one write.
    """
    blocks = _group_into_blocks(drop_tombstones(messages), records_per_file)
    present_fields = F.array_intersect(
        F.lit(schema.names), member_names(F.col("msg_value"), "after")
    )
    raw_messages = blocks.select(*_BLOCK, F.inline("rows"))
    parsed = evaluate_once(
        raw_messages,
        event=parse_message_value(envelope_schema(schema)),
        sent=present_fields,
    )
    parsed = parsed.dropna(subset=["event", "sent"])
    field_mask = F.concat(
        *(
            F.when(F.array_contains("sent", name), "y").otherwise("n")
            for name in schema.names
        )
    )
    events = parsed.select(*POSITION, "event.*", field_mask.alias("sent"))
    fs = FileSystem(zone.spark)
    first_offset = F.min("log_offset").over(
        Window.partitionBy("log_partition", _offset_block(records_per_file))
    )
    with fs.working_folder(new_scratch_path(zone.spark, "as-sent")) as scratch_dir:
        events.write.parquet(scratch_dir, "append", "sent")
        for subdir in fs.glob(scratch_dir, "sent=*"):
            output = zone.spark.read.schema(events.drop("sent").schema).parquet(
                f"{scratch_dir}/{subdir}"
            )
            fields = [
                f"after.{name}"
                for name, flag in zip(schema.names, subdir.removeprefix("sent="))
                if flag == "y"
            ]
            output = (
                output.withColumn("after", F.struct(*fields))
                if fields
                else output.drop("after")
            )
            zone.publish(
                topic,
                output.withColumn(FIRST_OFFSET, first_offset),
                format_block_tag(records_per_file),
            )
