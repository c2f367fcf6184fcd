"""End-to-end pipeline tests run through the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from millrace.cli.main import BAD_INPUT, CHECK_FAILED, main
from millrace.operators.frames import create_local_df
from millrace.plans.spec import write_spec
from millrace.raw.inventory import list_raw_files
from millrace.sources.files import spark_format
from millrace.sources.listing import list_folder
from millrace.storefront import STOREFRONT, StorefrontExport, stage_spec
from millrace.streaming.sinks import TopicConsumer
from tests.support import (
    ORDERS_TOPIC,
    list_data_files,
    event,
    make_message,
    make_messages_df,
    values,
)


def millrace(*args: object) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def sample(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def in_lake(lake):
    return "--lake", lake.root, "--namespace", lake.source


@pytest.fixture
def broker(spark, sample, tmp_path):
    """Provide deduplicated sample messages, since landing drops duplicates but direct staging keeps them."""
    StorefrontExport(spark, str(sample)).messages().distinct().write.parquet(
        str(tmp_path / "broker")
    )
    return "--messages", tmp_path / "broker"


def test_pipeline_from_snapshot_to_verified_stage_and_serving_tables(
    spark, sample, zone, lake, in_lake, tmp_path, capsys
):
    raw_args = ("--raw", zone.root)
    spec_args = ("--spec", tmp_path / "stage.yaml")
    payments_args = (*spec_args, *in_lake, "--table", "payments")
    assert millrace("snapshot", "--export", sample, *raw_args) == 0
    assert millrace("verify-raw", "--export", sample, *raw_args) == 0
    assert millrace("infer-spec", *raw_args, "--output", spec_args[1]) == 0
    assert millrace("verify-stage", *payments_args) == CHECK_FAILED
    assert millrace("stage", *spec_args, *in_lake, "--side-by-side") == 0
    assert millrace("verify-stage", *spec_args, *in_lake) == 0

    assert millrace("stage", *payments_args) == 0
    assert millrace("compact", *payments_args) == 0
    capsys.readouterr()
    assert millrace("verify-stage", *spec_args, *in_lake) == CHECK_FAILED
    stdout, stderr = capsys.readouterr()
    assert all(table.name in stdout for table in STOREFRONT.tables)
    assert stderr.strip().endswith("failed for payments: counts_match")
    assert (
        millrace(
            "backfill", *payments_args, "--first", "2000-01-01", "--last", "2999-01-01"
        )
        == 0
    )
    assert millrace("verify-stage", *payments_args) == 0

    assert (
        millrace("shape", *raw_args, *in_lake)
        == millrace("serve", *raw_args, *in_lake)
        == 0
    )
    orders_df = StorefrontExport(spark, str(sample)).source("orders")
    assert values(lake.table("shape", "orders").read(), *orders_df.columns) == values(
        orders_df, *orders_df.columns
    )
    assert values(lake.stage("orders").read(), "total") == values(orders_df, "total")
    for command, *options in (
        ("profile", *payments_args),
        ("preview", *payments_args),
        ("sample", *raw_args),
        ("topics", *raw_args),
    ):
        assert millrace(command, *options) == 0
        assert "payments" in capsys.readouterr().out


def test_verify_raw_fails_on_changes_after_initial_load(
    spark, sample, zone, in_lake, broker, tmp_path
):
    spec_path = str(tmp_path / "stage.yaml")
    write_spec(
        spark,
        spec_path,
        "shop",
        [stage_spec("orders", zone.topic_path(ORDERS_TOPIC), "avro")],
    )
    source_args = ("--export", sample, "--raw", zone.root)
    assert millrace("full-load", *source_args, "--spec", spec_path, *in_lake) == 0
    assert (
        millrace("snapshot", *source_args) == millrace("verify-raw", *source_args) == 0
    )
    assert millrace("land-archive", *broker, "--raw", zone.root) == 0
    assert millrace("verify-raw", *source_args) == CHECK_FAILED


def test_staging_from_raw_zone_matches_direct_staging(
    zone, lake, in_lake, broker, tmp_path
):
    spec_args = ("--spec", tmp_path / "stage.yaml", "--table", "orders")
    assert millrace("land", *broker, "--raw", zone.root) == 0
    assert millrace("infer-spec", "--raw", zone.root, "--output", spec_args[1]) == 0
    assert (
        millrace("stage-new", *spec_args, *in_lake)
        == millrace("stage-new", *spec_args, *in_lake)
        == 0
    )
    staged_rows = values(lake.stage("orders").read(), "id", "total", "event_date")
    assert millrace("stage-direct", *spec_args, *in_lake, *broker) == 0
    assert staged_rows
    assert values(lake.stage("orders").read(), "id", "total", "event_date") == [
        row for row in staged_rows for _ in "12"
    ]
    assert (
        millrace("evolve", *spec_args, *in_lake)
        == millrace("erase", *spec_args, *in_lake)
        == 0
    )


def test_snapshot_and_incremental_changes_share_raw_zone(
    spark, sample, zone, lake, in_lake, tmp_path
):
    raw_args = ("--raw", zone.root)
    spec_args = ("--spec", tmp_path / "stage.yaml", "--table", "orders")
    statuses = dict(
        values(StorefrontExport(spark, str(sample)).source("orders"), "id", "status")
    )
    updated_id, deleted_id = list(statuses)[:2]
    # The messages and WAL lines are synthetic.
    changes = [
        event(5, "u", updated_id, status="new"),
        event(6, "d", deleted_id),
        event(7, "c", -1),
    ]
    make_messages_df(
        spark, (make_message(n, change) for n, change in enumerate(changes))
    ).write.parquet(f"{tmp_path}/broker")
    insert = {
        "action": "I",
        "schema": "public",
        "table": "orders",
        "columns": [{"name": "id", "value": -2}],
    }
    wal_lines = [
        {**insert, "xid": 3, "lsn": "0/8"},
        {"action": "C", "xid": 3, "lsn": "0/9"},
    ]
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "0.json").write_text("\n".join(map(json.dumps, wal_lines)))

    assert (
        millrace("shop-spec", *raw_args, "--output", spec_args[1])
        == millrace("snapshot", "--export", sample, *raw_args)
        == 0
    )
    assert (
        millrace("stage-new", *spec_args, *in_lake)
        == millrace("land", "--messages", tmp_path / "broker", *raw_args)
        == 0
    )
    assert [
        millrace("capture", "--log", tmp_path / "log", *raw_args) for _ in range(2)
    ] == [0, 0]
    assert (
        millrace("stage-new", *spec_args, *in_lake)
        == millrace("verify-stage", *spec_args, *in_lake)
        == 0
    )
    assert millrace("shape", *raw_args, *in_lake) == 0

    assert values(lake.stage("orders").read(), "id") == sorted(
        [*statuses, updated_id, -1, -2]
    )
    del statuses[deleted_id]
    current_statuses = dict(
        values(lake.table("shape", "orders").read(), "id", "status")
    )
    assert current_statuses == statuses | {updated_id: "new", -1: None, -2: None}
    assert None not in values(
        list_raw_files(list_folder(spark, zone.root)), "first_offset"
    )


def test_stages_connector_output_with_empty_files_and_schema_evolution(
    spark, zone, lake, in_lake, tmp_path
):
    partition_dir = Path(zone.partition_path(ORDERS_TOPIC, 0))
    spec_args = ("--spec", tmp_path / "stage.yaml")
    partition_dir.mkdir(parents=True)
    old_rows = [(None, {"id": key}, {"lsn": 1}, "c", 0) for key in (1, 2)]
    new_rows = [
        ({"id": 1}, None, {"lsn": 1}, "d", 0),
        (None, {"id": 3, "note": "x"}, {"lsn": 2}, "c", 0),
    ]
    for offset, rows, image_schema in (
        (10, old_rows, "struct<id: int>"),
        (30, new_rows, "struct<id: int, note: string>"),
    ):
        schema = f"before {image_schema}, after {image_schema}, source struct<lsn: long, ts_ms: long>, op string, ts_ms long"
        events_df = create_local_df(spark, rows, schema)
        events_df.coalesce(1).write.save(f"{tmp_path}/{offset}", spark_format("avro"))
        list_data_files(f"{tmp_path}/{offset}", "*.avro").pop().rename(
            partition_dir / f"{ORDERS_TOPIC}+0+{offset:010d}.avro"
        )
    for offset in (0, 5, 20, 25, 40, 45):
        (partition_dir / f"{ORDERS_TOPIC}+0+{offset:010d}.avro").touch()
    Path(zone.partition_path("only.empty", 0)).mkdir(parents=True)
    Path(zone.partition_path("only.empty", 0), "only.empty+0+0.avro").touch()

    assert (
        millrace(
            "infer-spec",
            "--raw",
            zone.root,
            "--output",
            tmp_path / "guess.yaml",
            "--sample",
            5,
        )
        == 0
    )
    assert (
        millrace("infer-spec", "--raw", zone.root, "--output", spec_args[1])
        == millrace("stage", *spec_args, *in_lake)
        == 0
    )
    assert (
        millrace("verify-stage", *spec_args, *in_lake)
        == millrace("erase", *spec_args, "--table", "orders", *in_lake)
        == 0
    )
    assert values(lake.stage("orders").read(), "id", "note") == [(2, None), (3, "x")]


def test_consume_and_reset(spark, broker, tmp_path):
    sink_args = ("--sink", tmp_path / "sink")
    consumer = TopicConsumer(spark, str(sink_args[1]))
    assert millrace("consume", ORDERS_TOPIC, *broker, *sink_args) == 0
    assert set(values(consumer.read(), "topic")) == {ORDERS_TOPIC}
    assert millrace("reset", *sink_args) == 0
    assert consumer.generation() == 1
    assert consumer.read().isEmpty()


def test_builtin_job_writes_output(spark, sample, tmp_path):
    assert (
        millrace("run", "table_row_counts", sample, "--output", tmp_path / "counts")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == len(
        STOREFRONT.tables
    )


def test_invalid_input_prints_single_line_error(in_lake, tmp_path, capsys):
    assert millrace("stage", "--spec", tmp_path / "absent.yaml", *in_lake) == BAD_INPUT
    assert millrace("snapshot", "--raw", tmp_path) == BAD_INPUT
    stage_error, snapshot_error = capsys.readouterr().err.splitlines()
    assert "absent.yaml does not exist" in stage_error
    assert "exactly one of --export and --jdbc-url" in snapshot_error
