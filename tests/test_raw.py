"""Tests for landing and listing raw files."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import batched, chain
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.inference.specs import infer_specs, list_raw_topics
from millrace.operators.frames import create_local_df
from millrace.raw import landing
from millrace.raw.inventory import discover_topics, list_raw_files
from millrace.raw.landing import land_with_original_schemas, land_messages, roll_files
from millrace.raw.peek import preview_topics
from millrace.raw.zone import RawZone
from millrace.sources.byte_ranges import read_avro_header
from millrace.sources.files import infer_file_schema, spark_format
from millrace.sources.filesystem import FileSystem
from millrace.sources.listing import list_folder
from millrace.stage.load import load_all_tables
from millrace.storefront import ORDERS
from tests.support import (
    ORDERS_TOPIC,
    Interrupted,
    inject_failure,
    list_data_files,
    event,
    make_events_df,
    make_message,
    make_messages_df,
    get_physical_plan,
    settings,
    values,
)

IMAGE_SCHEMAS = {ORDERS_TOPIC: ORDERS.image}
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_offsets_by_file(zone):
    """Return the offsets in each landed orders file, in stored order."""
    offsets_by_file = defaultdict(list)
    for path, offset in (
        zone.read(ORDERS_TOPIC, ORDERS.image)
        .select(F.input_file_name(), "log_offset")
        .collect()
    ):
        assert f"/kafka/{ORDERS_TOPIC}/partition=0/" in path
        offsets_by_file[path].append(offset)
    return sorted(offsets_by_file.values())


def test_landing_writes_sorted_size_limited_files_and_is_idempotent(spark, zone):
    inserts = [
        make_message(offset, {"op": "c", "after": {"id": offset}})
        for offset in range(200)
    ]
    # The truncated JSON payload is synthetic test data.
    edge_cases = [
        make_message(500, '{"op":"c","aft'),
        make_message(501, None),
        make_message(502, {"op": "c"}, f"{ORDERS_TOPIC}_old"),
    ]
    for batch in (inserts[:150], inserts + inserts):
        shuffled = random.Random(0).sample(batch, len(batch))
        with settings(spark, NO_COALESCE_SETTINGS):
            land_messages(
                make_messages_df(spark, shuffled + edge_cases),
                IMAGE_SCHEMAS,
                zone,
                records_per_file=10,
            )

    offsets_by_file = read_offsets_by_file(zone)
    assert list(chain(*offsets_by_file)) == list(range(200))
    assert max(map(len, offsets_by_file)) == 10
    assert zone.topics() == [ORDERS_TOPIC]
    assert values(
        spark.read.parquet(zone.quarantine_path), "log_offset", "msg_value"
    ) == [(500, '{"op":"c","aft')]


def land_two_records_per_file(spark, zone, n_messages):
    messages_df = make_messages_df(
        spark, (make_message(offset, {"op": "c"}) for offset in range(n_messages))
    )
    land_messages(messages_df, IMAGE_SCHEMAS, zone, records_per_file=2)


def test_large_batch_files_are_renamed_on_executors(spark, zone, monkeypatch):
    inject_failure(
        monkeypatch, FileSystem, "rename", lambda _, src, dst: dst.endswith(".avro")
    )
    land_two_records_per_file(spark, zone, 80)
    assert zone.next_offset(ORDERS_TOPIC, 0) == 80
    with pytest.raises(FileExistsError):
        roll_files(
            zone.read(ORDERS_TOPIC, ORDERS.image),
            zone,
            ORDERS_TOPIC,
            records_per_file=2,
        )
    assert read_offsets_by_file(zone) == list(map(list, batched(range(80), 2)))


def test_partially_committed_large_batch_is_hidden_until_recovered(
    spark, zone, monkeypatch
):
    land_two_records_per_file(spark, zone, 2)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        inject_failure(
            patch, FileSystem, "create_marker", lambda _, path: path.endswith(".done")
        )
        land_two_records_per_file(spark, zone, 80)
    topic_dir = Path(zone.topic_path(ORDERS_TOPIC))
    for src, dst in spark.read.parquet(f"{topic_dir}/_batches/manifests/*").take(20):
        (topic_dir / dst).rename(topic_dir / src)
    assert values(
        zone.read(ORDERS_TOPIC, ORDERS.image).filter("_metadata.file_size > 0"),
        "log_offset",
    ) == [0, 1]
    land_two_records_per_file(spark, zone, 2)
    assert read_offsets_by_file(zone) == list(map(list, batched(range(80), 2)))


def test_large_batch_lands_on_hadoop_only_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landing.link./zone", tmp_path.as_uri()
    )
    zone = RawZone(spark, "viewfs://landing/zone/raw")
    land_two_records_per_file(spark, zone, 80)
    assert read_offsets_by_file(zone) == list(map(list, batched(range(80), 2)))


def test_rerun_reads_only_files_with_overlapping_offsets(spark, zone):
    def land_offsets(*offsets):
        land_messages(
            make_messages_df(spark, (make_message(n, {"op": "c"}) for n in offsets)),
            IMAGE_SCHEMAS,
            zone,
            records_per_file=10,
        )

    land_offsets(1, 11, 25)
    (unrelated_file,) = list_data_files(zone.root, "*011.avro")
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_bytes(b"corrupted on purpose, so that reading it would fail")
    land_offsets(0, 1, 25, 26)
    unrelated_file.write_bytes(original_bytes)
    assert read_offsets_by_file(zone) == [[0], [1], [11], [25], [26]]


def test_deduplicates_map_side_before_single_shuffle(spark):
    plan = get_physical_plan(
        landing._group_into_blocks(
            make_messages_df(spark, [make_message(0, {"op": "c"})] * 99), 10
        )
    )
    assert plan.count("Exchange") == 1
    assert "partial_collect_set" in plan.partition("Exchange")[2]


def test_avro_header_is_read_without_scanning_whole_file(spark, tmp_path):
    class CountingReader(pa.BufferReader):
        bytes_read = 0

        def read_at(self, length, offset):
            self.bytes_read += length
            return super().read_at(length, offset)

    spark.range(200_000, numPartitions=1).write.save(
        str(tmp_path / "large"), spark_format("avro")
    )
    reader = CountingReader(list_data_files(str(tmp_path), "*.avro").pop().read_bytes())
    assert b'"name":"id"' in read_avro_header(reader)
    assert reader.bytes_read < reader.size() / 10


@pytest.mark.parametrize("records_per_file", [7, 1000])
def test_rolled_files_are_full_despite_offset_gaps_and_duplicates(
    spark, zone, records_per_file
):
    offsets = random.Random(0).sample(range(10**12), 2500)
    events_df = make_events_df(
        spark, (event(offset, "c", 1) for offset in offsets + offsets[:300])
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        roll_files(events_df, zone, ORDERS_TOPIC, records_per_file)
    assert read_offsets_by_file(zone) == list(
        map(list, batched(sorted(offsets), records_per_file))
    )


def test_topic_read_excludes_other_topics_with_same_prefix(spark, zone):
    roll_files(make_events_df(spark, [event(0, "c", 1)]), zone, f"{ORDERS_TOPIC}_old")
    assert zone.read(ORDERS_TOPIC, ORDERS.image).isEmpty()


def test_partition_and_offset_are_derived_from_sink_connector_file_names(
    spark, zone, tmp_path
):
    partition_dir = Path(zone.partition_path(ORDERS_TOPIC, 2))
    partition_dir.mkdir(parents=True)
    for first_offset, ids in ((1000, [4, 8]), (0, [9, 3, 5])):
        rows = (({"id": key}, {"txId": 7}, "c") for key in ids)
        events_df = create_local_df(
            spark, rows, "after struct<id: int>, source struct<txId: long>, op string"
        )
        events_df.coalesce(1).write.save(
            str(tmp_path / str(first_offset)), spark_format("avro")
        )
        list_data_files(str(tmp_path / str(first_offset)), "*.avro").pop().rename(
            partition_dir / f"{ORDERS_TOPIC}+2+{first_offset:010d}.avro"
        )

    landed_df = zone.read(ORDERS_TOPIC, ORDERS.image)
    assert set(values(landed_df, "log_partition", "source.txid")) == {(2, 7)}
    assert values(preview_topics({"orders": landed_df}, 4), "log_offset", "row_id") == [
        (0, 9),
        (1, 3),
        (2, 5),
        (1000, 4),
    ]


def test_files_with_different_schemas_are_inferred_and_staged_as_one_table(
    spark, zone, lake
):
    rows = [
        {"id": 1, "status": "old"},
        {"total": 912.40, "id": 2},
        {"id": 3, "total": None},
    ]
    messages_df = make_messages_df(
        spark,
        (
            make_message(n, {"op": "c", "ts_ms": 0, "after": row})
            for n, row in enumerate(rows)
        ),
    )
    land_with_original_schemas(messages_df, ORDERS.image, zone, ORDERS_TOPIC)
    os.makedirs(zone.topic_path("without.files"))

    stored_schemas = (
        infer_file_schema(spark, str(path), "avro")["after"].dataType
        for path in list_data_files(zone.root, "*.avro")
    )
    assert {tuple(schema.names) for schema in stored_schemas} == {
        ("id", "status"),
        ("id", "total"),
    }
    (spec,) = infer_specs(spark, list_raw_topics(zone))
    assert [(column.name, column.type) for column in spec.columns] == [
        ("id", "bigint"),
        ("status", "string"),
        ("total", "decimal(7,2)"),
    ]
    load_all_tables(lake, [spec])
    stage_df = (
        lake.stage("orders").read().withColumn("total", F.col("total").cast("string"))
    )
    assert values(stage_df, "id", "status", "total") == [
        (1, "old", None),
        (2, None, "912.40"),
        (3, None, None),
    ]


def test_sampled_spec_infers_decimal_type_from_last_sampled_value(spark, zone):
    totals = ["912.40", "37.50", "55555.55"]
    events = [
        event(offset, "c", 1, total=Decimal(total))
        for offset, total in enumerate(totals)
    ]
    roll_files(
        make_events_df(spark, [*events, {**events[0], "log_partition": 1}]),
        zone,
        ORDERS_TOPIC,
    )
    specs = [
        infer_specs(spark, list_raw_topics(zone), sample_size)[0]
        for sample_size in (2, None)
    ]
    assert [spec.columns[-1].type for spec in specs] == ["decimal(6,2)", "decimal(9,2)"]


def test_list_folder_returns_all_files_recursively(spark, tmp_path):
    root = tmp_path / "raw bucket"
    sizes = {
        "kafka/a.orders/partition=2/a.orders+2+007.avro": 0,
        "kafka/a.orders/_upload/1/2/3/deep.avro": 3,
        "kafka/a.orders/partition=2/.hidden": 1,
        "top.txt": 2,
    }
    for key, size in sizes.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(b"x" * size)
        os.utime(root / key, (86_400, 86_400))
    (root / "kafka" / "empty").mkdir()

    listing_df = list_folder(spark, str(root))
    assert values(listing_df, *listing_df.columns) == [
        (*entry, datetime(1970, 1, 2)) for entry in sorted(sizes.items())
    ]
    assert values(list_raw_files(listing_df), "log_partition", "first_offset") == [
        (None, None),
        (2, 7),
    ]
    assert values(list_raw_files(listing_df, "top", None), "object_key") == ["top.txt"]
    assert values(
        discover_topics(listing_df), "table_name", "object_count", "avro_count"
    ) == [("orders", 3, 2)]
