"""Tests for change data capture from the write-ahead log (WAL). All WAL lines are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from millrace.capture.snapshot import land_snapshot
from millrace.capture.wal import LogCapture, parse_wal_lines
from millrace.functions.envelope import LOG_SCHEMA
from millrace.operators.frames import create_local_df
from millrace.shape.current import rebuild_table, replay
from millrace.sources.files import stream_files
from millrace.sources.filesystem import FileSystem
from millrace.storefront import EXPORT_TIME, ORDERS, STOREFRONT
from millrace.streaming.runner import await_queries
from tests.support import (
    ORDERS_TOPIC,
    inject_failure,
    list_data_files,
    get_physical_plan,
    values,
)

SNAPSHOT_LSN = 100


def line(lsn, txid, action, **row_images):
    column_lists = {
        key: [{"name": name, "value": value} for name, value in row.items()]
        for key, row in row_images.items()
    }
    return (
        lsn,
        txid,
        None,
        json.dumps(
            {"action": action, "schema": "public", "table": "orders", **column_lists}
        ),
    )


@pytest.fixture
def capture(spark, zone):
    """Land a snapshot of orders 1 and 2 and return a ``LogCapture`` that starts from the snapshot LSN."""
    orders_df = create_local_df(
        spark, [(key, 1, "old", None, None) for key in (1, 2)], ORDERS.columns
    ).coalesce(1)
    land_snapshot(
        {"orders": orders_df}, STOREFRONT, zone, EXPORT_TIME, SNAPSHOT_LSN, partition=0
    )
    return LogCapture(
        zone, STOREFRONT, SNAPSHOT_LSN, f"{zone.root}/capture", partition=0
    )


@pytest.fixture
def follow(spark, zone, capture, tmp_path):
    def run_capture(*lines):
        create_local_df(spark, lines, LOG_SCHEMA).coalesce(1).write.parquet(
            f"{tmp_path}/log", "append"
        )
        await_queries(
            capture.start(stream_files(spark, f"{tmp_path}/log", "parquet", LOG_SCHEMA))
        )
        return zone.read(ORDERS_TOPIC, ORDERS.image)

    return run_capture


def test_rebuild_handles_transaction_spanning_snapshot_and_primary_key_update(
    follow, zone
):
    row = {
        "id": 1,
        "status": 'a "b"',
        "total": 12.5,
        "created_at": "2025-03-09 02:30:00.000001",
    }
    events_df = follow(
        *(line(60, 6, "I", columns={"id": 8}), line(70, 6, "C")),
        *(line(80, 7, "U", columns=row, identity={"id": 1}), line(200, 7, "C")),
        *(
            line(210, 8, "U", columns={"id": 3, "total": "1"}, identity={"id": 2}),
            line(220, 8, "C"),
        ),
    )
    assert values(
        events_df, "log_offset", "op", "before.id", "after.id", "source.snapshot"
    ) == [
        (0, "r", None, 1, "first_in_data_collection"),
        (1, "r", None, 2, "last_in_data_collection"),
        (2, "u", 1, 1, "false"),
        (3, "d", 2, None, "false"),
        (4, "c", None, 3, "false"),
    ]
    file_names = {path.name for path in list_data_files(zone.root, "*.avro")}
    assert file_names == {f"{ORDERS_TOPIC}+0+{offset:018d}.avro" for offset in (0, 2)}
    assert values(
        rebuild_table(events_df, ORDERS), "id", "status", "total", "created_at"
    ) == [
        (1, 'a "b"', Decimal("12.50"), datetime(2025, 3, 9, 2, 30, 0, 1)),
        (3, None, None, None),
    ]


def test_truncate_applies_in_commit_order_regardless_of_arrival_order(follow):
    follow(
        line(105, 9, "I", columns={"id": 6}),
        line(130, 7, "I", columns={"id": 5}),
        line(140, 7, "C"),
    )
    events_df = follow(
        line(110, 7, "I", columns={"id": 4}), line(120, 7, "T"), line(150, 9, "C")
    )
    assert values(replay(events_df, ORDERS), "id") == [5, 6]


def test_changes_land_exactly_once_after_commit_despite_redelivery_and_crash(
    follow, capture, monkeypatch
):
    monkeypatch.setattr(capture._seen, "_folders_per_merge", 2)
    committed = [line(110, 7, "I", columns={"id": 3}), line(120, 7, "C")]
    uncommitted = line(115, 8, "I", columns={"id": 4})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        inject_failure(
            patch, FileSystem, "create_marker", lambda _, path: "/tags/" in path
        )
        follow(*committed, uncommitted, (116, 8, None, '{"action":"I'))
    assert values(follow(*committed), "after.id") == [1, 2, 3]
    assert values(capture.held_back(), "lsn", "reason") == [
        (115, "uncommitted"),
        (116, "damaged"),
    ]
    follow(uncommitted)
    assert values(follow(*committed, line(130, 8, "C")), "log_offset", "after.id") == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
    ]
    assert values(capture._seen.read().filter("line IS NULL"), "lsn") == [110, 120]


def test_non_change_lines_are_filtered_before_deduplication(
    follow, capture, monkeypatch
):
    plans, original_changes = [], capture._changes

    def spy_changes(lines_df):
        plans.append(get_physical_plan(lines_df))
        return original_changes(lines_df)

    monkeypatch.setattr(capture, "_changes", spy_changes)
    lines_with_nulls = [
        (111, 7, None, None),
        line(112, None, "I", columns={"id": 4}),
        line(113, 7, "I", columns={"id": None}),
    ]
    events_df = follow(
        line(110, 7, "B"),
        *[line(110, 7, "I", columns={"id": 3})] * 2,
        *lines_with_nulls,
        line(120, 7, "C"),
    )
    assert values(events_df.filter("op != 'r'"), "log_offset", "after.id") == [
        (2, 3),
        (3, None),
    ]
    assert "IN (I,U,D,T)" in plans[0].partition("partial_min_by")[2]


def test_parse_wal_lines_extracts_lsn_and_timestamp_and_fails_on_malformed_json(spark):
    text = json.dumps(
        {"action": "C", "xid": 7, "timestamp": "1970-01-01 02:00:01.5+02", "lsn": "1/A"}
    )
    lines_df = parse_wal_lines(
        create_local_df(spark, [(text,), (" ",)], "value string")
    )
    assert values(lines_df, *LOG_SCHEMA.names) == [
        (2**32 + 10, 7, datetime(1970, 1, 1, 0, 0, 1, 500_000), text)
    ]
    with pytest.raises(SparkRuntimeException, match="no JSON object"):
        parse_wal_lines(
            create_local_df(spark, [(text[:-1],)], "value string")
        ).collect()
