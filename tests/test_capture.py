"""Tests for snapshots, snapshot diffs, event routing and message decoding. All messages are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from millrace.capture.decode import decode_messages
from millrace.capture.registry import decode_registry_messages, read_schemas
from millrace.capture.routing import route_events
from millrace.capture.snapshot import derive_change_events, land_snapshot
from millrace.functions.json_text import first_integer
from millrace.operators.frames import create_local_df
from millrace.raw.landing import land_messages
from millrace.sources.broker import normalize_kafka_records
from millrace.sources.filesystem import FileSystem
from millrace.storefront import EXPORT_TIME, ORDERS, STOREFRONT, StorefrontExport
from tests.support import (
    ORDERS_TOPIC,
    Interrupted,
    list_data_files,
    event,
    make_events_df,
    make_message,
    make_messages_df,
    get_physical_plan,
    values,
)


def test_registry_messages_use_writer_schema_and_resolve_fields_by_name(
    spark, zone, tmp_path
):
    def fake_from_avro(payload, schema):
        """Parse JSON in place of Spark's Avro decoder, which ships as a separate package."""
        return F.from_json(payload.cast("string"), schema)

    def encode_message(schema_id, after):
        return (
            b"\0"
            + schema_id.to_bytes(4)
            + json.dumps({"after": after, "op": "c"}).encode()
        )

    image_schemas = {
        1: "customer_id: int, id: int",
        70_000: "id: long, total: decimal(12,3), gift: boolean",
    }
    for schema_id, image_schema in image_schemas.items():
        (tmp_path / f"{schema_id}.avsc").write_text(
            f"after struct<{image_schema}>, op string"
        )
    first = encode_message(1, {"customer_id": 9, "id": 5})
    second = encode_message(70_000, {"id": 2**40, "total": -1.5, "gift": True})
    payloads = [
        first,
        second,
        second[:-9],
        b"\1" + first[1:],
        b"\0\0\0\0\2" + first[5:],
        b"",
        None,
    ]

    messages_df = create_local_df(
        spark, enumerate(payloads), "log_offset long, msg_value binary"
    )
    decode = partial(
        decode_registry_messages,
        schemas=read_schemas(spark, str(tmp_path)),
        from_avro=fake_from_avro,
    )
    decoded_df = decode(messages_df, ORDERS.image)
    assert values(
        decoded_df,
        "log_offset",
        "schema_id",
        "is_valid",
        "after.id",
        "after.customer_id",
        "after.total",
    ) == [
        (0, 1, True, 5, 9, None),
        (1, 70_000, True, 2**40, None, Decimal("-1.50")),
        (2, 70_000, False, None, None, None),
        (3, None, False, None, None, None),
        (4, 2, False, None, None, None),
        (5, None, False, None, None, None),
    ]

    messages_df = messages_df.withColumns(
        {"topic": F.lit(ORDERS_TOPIC), "log_partition": F.lit(0)}
    )
    land_messages(messages_df, {ORDERS_TOPIC: ORDERS.image}, zone, decode)
    assert values(zone.read(ORDERS_TOPIC, ORDERS.image), "after.id") == [5, 2**40]
    assert values(spark.read.parquet(zone.quarantine_path), "log_offset") == [
        2,
        3,
        4,
        5,
    ]


def test_string_and_decimal_fields_require_matching_json_types(spark):
    expected = {
        '"total":"12,50","status":"ok"': (None, "ok"),
        '"total":"1,2,3","status":{"a":1}': (None, None),
        '"total":"12.50","status":5': (None, None),
        '"total":12.5,"status":[1,2]': (Decimal("12.50"), None),
        '"total":1e2,"status":true': (Decimal("100.00"), None),
        '"total":1e400,"status":null': (None, None),
        '"total":123456789,"status":"null"': (None, "null"),
    }
    messages = (
        make_message(n, f'{{"after":{{{fields},"id":{n}}},"op":"c"}}')
        for n, fields in enumerate(expected)
    )
    decoded_df = decode_messages(make_messages_df(spark, messages), ORDERS.image)
    actual = values(decoded_df, "after.id", "after.total", "after.status")
    assert actual == [(n, *row) for n, row in enumerate(expected.values())]


def test_rejects_trailing_content_after_json_value(spark):
    suffixes = [
        ",null]}",
        ',null],"x":[1',
        ",{}",
        ",[]",
        "]}",
        '],"pair":[{"op":"c"}',
        " \n",
    ]
    rows = (
        (n, '{"op":"c"}' + suffix, "[1]" + suffix) for n, suffix in enumerate(suffixes)
    )
    df = create_local_df(spark, rows, "n int, msg_value string, list string")
    decoded_df = decode_messages(df, ORDERS.image).withColumn(
        "head", first_integer(F.col("list"))
    )
    assert values(decoded_df, "n", "is_valid", "head") == [
        *((n, False, None) for n in range(6)),
        (6, True, 1),
    ]


def test_field_alias_requires_explicit_mapping(spark):
    messages_df = make_messages_df(
        spark, [make_message(0, {"op": "c", "source": {"txId": 7}})]
    )
    assert values(decode_messages(messages_df, ORDERS.image), "source.txid") == [None]
    assert values(
        decode_messages(messages_df, ORDERS.image, {"txid": "txId"}), "source.txid"
    ) == [7]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    messages = [
        make_message(
            0, {"after": {"total": "n/a", "id": [1], "status": "ok"}, "op": "u"}
        ),
        make_message(1, '{"op":"u"}}'),
    ]
    decoded_df = decode_messages(make_messages_df(spark, messages), ORDERS.image)
    assert values(decoded_df, "is_valid", "op", "after.status", "after.total") == [
        (False, None, None, None),
        (True, "u", "ok", None),
    ]


def test_normalizes_kafka_records_to_message_schema(spark):
    kafka_df = spark.sql(
        "SELECT 't' topic, 2 partition, 7L offset, timestamp_seconds(60) timestamp, X'6B' key, NULL::binary value"
    )
    assert tuple(normalize_kafka_records(kafka_df).first()) == (
        "t",
        2,
        7,
        datetime(1970, 1, 1, 0, 1),
        "k",
        None,
    )


def test_snapshot_is_atomic_and_idempotent(spark, zone, monkeypatch):
    tables = {
        "orders": create_local_df(
            spark,
            [(4, 1, "pending", None, datetime(1970, 1, 1, 0, 0, 1))],
            ORDERS.columns,
        )
    }

    def crash(*_):
        raise Interrupted

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(FileSystem, "rename", crash)
        land_snapshot(tables, STOREFRONT, zone, EXPORT_TIME)
    assert zone.read(ORDERS_TOPIC, ORDERS.image).isEmpty()

    assert land_snapshot(tables, STOREFRONT, zone, EXPORT_TIME, lsn=9) == ["orders"]
    assert land_snapshot(tables, STOREFRONT, zone, EXPORT_TIME, lsn=10) == []
    landed_df = zone.read(ORDERS_TOPIC, ORDERS.image)
    assert values(landed_df, "op", "before", "after.created_at", "source.lsn") == [
        ("r", None, 1_000_000, 9)
    ]


def test_snapshot_writes_offset_named_files_without_sorting(spark, zone, monkeypatch):
    null_columns = (
        F.lit(None).cast(column.dataType).alias(column.name)
        for column in ORDERS.columns
        if column.name != "id"
    )
    orders_df = spark.range(0, 15, 1, 3).filter("id >= 5").select("id", *null_columns)
    plans, original_save = [], DataFrameWriter.save

    def spy_save(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    land_snapshot(
        {"orders": orders_df},
        STOREFRONT,
        zone,
        EXPORT_TIME,
        partition=0,
        records_per_file=2,
    )
    assert plans and not any("Sort" in plan for plan in plans)
    start_offsets = [(task << 33) + row for task in (1, 2) for row in (0, 2, 4)]
    file_names = {
        path.name for path in list_data_files(zone.topic_path(ORDERS_TOPIC), "*.avro")
    }
    assert file_names == {
        f"{ORDERS_TOPIC}+0+{offset:018d}.avro" for offset in start_offsets
    }
    assert values(zone.read(ORDERS_TOPIC, ORDERS.image), "after.id") == list(
        range(5, 15)
    )
    assert zone.next_offset(ORDERS_TOPIC, 0) == start_offsets[-1] + 1


def make_orders_source(ids_df):
    null_columns = (
        F.lit(None).cast(column.dataType).alias(column.name)
        for column in ORDERS.columns
        if column.name != "id"
    )
    return {"orders": ids_df.select("id", *null_columns)}


def add_post_save_hook(patch, hook):
    original_save = DataFrameWriter.save

    def save_with_hook(writer, path, *args, **kwargs):
        original_save(writer, path, *args, **kwargs)
        hook(path)

    patch.setattr(DataFrameWriter, "save", save_with_hook)


def test_snapshot_file_naming_reads_only_first_file_per_task(spark, zone, monkeypatch):
    def corrupt_later_files(directory):
        for path in list_data_files(directory, "*.avro") - list_data_files(
            directory, "*-c000.*"
        ):
            path.write_bytes(b"corrupted on purpose, so that reading it would fail")

    add_post_save_hook(monkeypatch, corrupt_later_files)
    tables = make_orders_source(spark.range(0, 10, 1, 2))
    land_snapshot(
        tables, STOREFRONT, zone, EXPORT_TIME, partition=0, records_per_file=2
    )
    start_offsets = [(task << 33) + row for task in (0, 1) for row in (0, 2, 4)]
    file_names = {path.name for path in list_data_files(zone.root, "*.avro")}
    assert file_names == {
        f"{ORDERS_TOPIC}+0+{offset:018d}.avro" for offset in start_offsets
    }


@pytest.mark.parametrize("row_count", [0, 70])
def test_snapshot_files_are_named_by_min_offset_with_null_or_duplicate_ids(
    spark, zone, row_count
):
    ids_df = spark.range(0, row_count, 1, 3).select(
        F.nullif(F.col("id") % 4, F.lit(0)).alias("id")
    )
    land_snapshot(
        make_orders_source(ids_df),
        STOREFRONT,
        zone,
        EXPORT_TIME,
        partition=0,
        records_per_file=2,
    )
    landed_df = zone.read(ORDERS_TOPIC, ORDERS.image).withColumn(
        "path", F.input_file_name()
    )
    assert values(landed_df, "after.id") == values(ids_df, "id")
    file_offsets = landed_df.groupBy("path").min("log_offset").collect()
    assert len(file_offsets) == len(list_data_files(zone.root, "*.avro"))
    assert all(
        path.endswith(f"+0+{min_offset:018d}.avro") for path, min_offset in file_offsets
    )


def test_snapshot_fails_when_file_offset_cannot_be_determined(spark, zone, monkeypatch):
    def rename_second_file(directory):
        (path,) = list_data_files(directory, "*-c001.*")
        path.rename(path.with_name("other.avro"))

    add_post_save_hook(monkeypatch, rename_second_file)
    with pytest.raises(SparkRuntimeException, match="no position"):
        land_snapshot(
            make_orders_source(spark.range(0, 4, 1, 1)),
            STOREFRONT,
            zone,
            EXPORT_TIME,
            records_per_file=2,
        )
    assert zone.read(ORDERS_TOPIC, ORDERS.image).isEmpty()


TABLE_STATES = st.dictionaries(st.integers(0, 6), st.sampled_from([None, "", "a", "A"]))


@given(old=TABLE_STATES, new=TABLE_STATES)
@hypothesis_settings(deadline=None, database=None, max_examples=12)
def test_applying_diff_to_old_snapshot_produces_new_snapshot(spark, old, new):
    def make_snapshot_df(state):
        return create_local_df(
            spark,
            ((key, 1, status, None, None) for key, status in state.items()),
            ORDERS.image,
        )

    state = dict(old)
    for change in derive_change_events(
        make_snapshot_df(old),
        make_snapshot_df(new),
        STOREFRONT,
        ORDERS,
        EXPORT_TIME,
        lsn=1,
    ).collect():
        assert change.before != change.after
        if change.op != "c":
            assert state.pop(change.before.id) == change.before.status
        if change.op != "d":
            state[change.after.id] = change.after.status
    assert state == new


def test_events_without_source_table_go_to_unrouted_partition(spark, tmp_path):
    routable_event = {
        **event(0, "c", 1),
        "source": {"schema": "public", "table": "orders"},
    }
    route_events(
        [make_events_df(spark, [routable_event, event(1, "c", 2)])], "eu", str(tmp_path)
    )
    assert {path.parent.name for path in list_data_files(str(tmp_path))} == {
        "route=eu.public.orders",
        "route=unrouted",
    }


def test_routing_preserves_per_table_row_image_schema(spark, data_root, tmp_path):
    export = StorefrontExport(spark, str(data_root / "sf0.001"))
    route_events(
        [export.events("customers"), export.events("orders")], "eu", str(tmp_path)
    )
    routed_df = spark.read.parquet(
        f"{tmp_path}/route=eu.public.orders", mergeSchema=True
    )
    assert routed_df.select("after.*").columns == ORDERS.image.names
