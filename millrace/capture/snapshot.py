"""Take the initial snapshot and derive the net changes between two snapshots."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.capture.envelopes import build_envelope, row_image, build_source_struct
from millrace.functions.envelope import (
    CREATE,
    DELETE,
    LOG_ORDER,
    POSITION,
    SNAPSHOT_READ,
    UPDATE,
)
from millrace.functions.epoch import epoch_millis
from millrace.operators.latest import last_per_key
from millrace.plans.schema import SourceSystem, SourceTable
from millrace.raw.zone import RawZone
from millrace.session import run_concurrently

log = logging.getLogger(__name__)

# Events that bypass the broker use a reserved partition, so their offsets cannot collide with broker offsets.
DIRECT_PARTITION = 999_999
SNAPSHOT_RECORDS_PER_FILE = 1_000_000
_SNAPSHOT_TAG = "snapshot"


def build_snapshot_events(
    df: DataFrame,
    system: SourceSystem,
    table: SourceTable,
    taken_at: datetime,
    lsn: int = 0,
) -> DataFrame:
    """Build a snapshot read event for each row of ``df``. ``lsn`` is the log position of the snapshot.

    ``source.snapshot`` marks the rows with the minimum and maximum key, and is ``true`` for all other rows.
    """
    key = F.col(table.key)
    ts_ms = F.lit(epoch_millis(taken_at))
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    marker = F.when(key == max_key, "last_in_data_collection").when(
        key == min_key, "first_in_data_collection"
    )
    source_fields = {
        "table": table.name,
        "ts_ms": ts_ms,
        "lsn": lsn,
        "sequence": f'[null,"{lsn}"]',
    }
    source = build_source_struct(
        system, snapshot=marker.otherwise("true"), **source_fields
    )
    return df.select(
        *build_envelope(
            F.lit(None).cast(table.image),
            row_image(table),
            source,
            F.lit(SNAPSHOT_READ),
            ts_ms,
        )
    )


def land_snapshot(
    tables: Mapping[str, DataFrame],
    system: SourceSystem,
    zone: RawZone,
    taken_at: datetime,
    lsn: int = 0,
    partition: int = DIRECT_PARTITION,
    records_per_file: int = SNAPSHOT_RECORDS_PER_FILE,
) -> list[str]:
    """Write each table's snapshot to its topic folder unless one exists, and return the names of the tables written.

    Partial snapshots are never visible to readers, and a restart only retries unfinished tables. There is no shuffle
    or sort: each task assigns offsets from its own range, so offsets are not contiguous across tasks.
    """

    def land_table(name: str) -> bool:
        topic = system.topic(name)
        if zone.published(topic, _SNAPSHOT_TAG):
            return False
        events_df = build_snapshot_events(
            tables[name], system, system.table(name), taken_at, lsn
        )
        offset = F.monotonically_increasing_id() + zone.next_offset(topic, partition)
        output_df = events_df.select(
            F.lit(partition).alias("log_partition"),
            offset.alias("log_offset"),
            *events_df.columns,
        )
        zone.publish_in_order(topic, output_df, _SNAPSHOT_TAG, records_per_file)
        log.info("Took the snapshot of %s", name)
        return True

    return [
        name
        for name, was_written in zip(
            tables, run_concurrently(zone.spark, land_table, tables)
        )
        if was_written
    ]


def latest_snapshot_images(events_df: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest row image per key among the snapshot read events in ``events_df``."""
    snapshot_df = events_df.filter(
        (F.col("op") == SNAPSHOT_READ) & F.col("after")[key].isNotNull()
    )
    versions_df = snapshot_df.select(
        F.col("after")[key].alias(key), "source.lsn", *POSITION, "after"
    )
    return last_per_key(versions_df, [key], LOG_ORDER, ["after"]).select("after.*")


def to_row_images(df: DataFrame, table: SourceTable) -> DataFrame:
    """Convert source table rows to the column types used in change events."""
    return df.select(row_image(table).alias("image")).select("image.*")


def derive_change_events(
    old_df: DataFrame,
    new_df: DataFrame,
    system: SourceSystem,
    table: SourceTable,
    taken_at: datetime,
    lsn: int,
) -> DataFrame:
    """Diff the row images in ``old_df`` and ``new_df`` to produce create, update and delete events.

    Use this when the database log cannot be read. Only net changes are detected. ``lsn`` orders these
    events after earlier ones, so it must increase with every run.
    """

    def nest_image(images_df: DataFrame, alias: str) -> DataFrame:
        return images_df.select(
            table.key, F.struct(*table.image.names).cast(table.image).alias(alias)
        )

    before, after = F.col("before"), F.col("after")
    diff_df = (
        nest_image(old_df, "before")
        .join(nest_image(new_df, "after"), table.key, "full")
        .filter(~before.eqNullSafe(after))
    )
    op = F.when(before.isNull(), CREATE).when(after.isNull(), DELETE).otherwise(UPDATE)
    ts_ms = F.lit(epoch_millis(taken_at))
    source = build_source_struct(system, table=table.name, ts_ms=ts_ms, lsn=lsn)
    return diff_df.select(*build_envelope(before, after, source, op, ts_ms))
