"""Tests for streaming jobs and merges under failures, restarts and late-arriving events."""

from __future__ import annotations

import os
import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.functions.envelope import MESSAGE_SCHEMA, event_schema, row_id
from millrace.functions.epoch import DAY_MS, HOUR_MS
from millrace.operators.frames import create_local_df
from millrace.plans.spec import ColumnSpec, TableSpec
from millrace.raw import landing
from millrace.raw.landing import land_messages
from millrace.raw.zone import MAX_PRUNING_BLOCKS, RawZone
from millrace.shape.current import Replica
from millrace.sources import files as file_sources
from millrace.sources.files import spark_format, stream_files
from millrace.sources.filesystem import FileSystem
from millrace.sources.tables import Table
from millrace.sources.versions import VersionedState
from millrace.stage.load import load_events, load_table
from millrace.storefront import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    STOREFRONT,
    StorefrontExport,
    stage_spec,
)
from millrace.streaming import sinks
from millrace.streaming.playback import run_simulated_stream
from millrace.streaming.runner import start, await_queries
from millrace.streaming.sinks import (
    TopicConsumer,
    deduplicate_changes,
    land_stream,
    read_sink_output,
)
from millrace.streaming.staging import fan_out, stage_new_files
from millrace.streaming.views import OrderTotals, PaymentMatches
from tests.support import (
    DAY_US,
    ORDERS_TOPIC,
    Interrupted,
    inject_failure,
    list_data_files,
    event,
    make_events_df,
    get_executed_plan,
    make_message,
    make_messages_df,
    get_physical_plan,
    settings,
    values,
)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def append_input_file(df, directory, file_format="parquet"):
    df.coalesce(1).write.save(directory, spark_format(file_format), "append")


def insert(offset, topic=ORDERS_TOPIC):
    return make_message(offset, {"op": "c", "ts_ms": 0, "after": {"id": offset}}, topic)


def test_simulated_stream_delivers_each_row_once_across_batches_and_restarts(
    spark, tmp_path
):
    runs = []

    def start_query(stream):
        runs.append([])
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: runs[-1].append(values(batch_df, "ts_ms"))
        )
        return start(spark, writer, str(tmp_path))

    run_simulated_stream(
        [
            make_events_df(
                spark, (event(n, "c", n, ts_ms=n) for n in range(30))
            ).coalesce(1)
        ],
        start_query,
    )
    assert [len(batches) for batches in runs] == [1, 1, 1]
    assert sorted(
        ts_ms for batches in runs for batch in batches for ts_ms in batch
    ) == list(range(30))


def test_consumer_resumes_from_checkpoint_and_reprocesses_after_reset(
    spark, inbox, tmp_path
):
    def consume():
        consumer = TopicConsumer(spark, str(tmp_path / "sink"))
        query = consumer.start(
            stream_files(spark, inbox, "parquet", MESSAGE_SCHEMA, 1), ORDERS_TOPIC
        )
        await_queries(query)
        return [progress.numInputRows for progress in query.recentProgress], values(
            consumer.read(), "log_offset"
        )

    append_input_file(make_messages_df(spark, [insert(0), insert(1)]), inbox)
    assert consume() == ([2], [0, 1])
    append_input_file(make_messages_df(spark, [insert(0), insert(2), insert(2)]), inbox)
    assert consume() == ([3], [0, 1, 2])
    TopicConsumer(spark, str(tmp_path / "sink")).reset()
    assert consume() == ([2, 3], [0, 1, 2])


def test_stream_applies_default_batch_size_limit_and_processes_all_input(
    spark, inbox, tmp_path, monkeypatch
):
    for offset in range(4):
        append_input_file(make_messages_df(spark, [insert(offset)]), inbox)
    monkeypatch.setattr(
        file_sources,
        "BYTES_PER_BATCH",
        2 * max(path.stat().st_size for path in list_data_files(inbox)),
    )
    batch_sizes = []
    stream = stream_files(spark, inbox, "parquet", MESSAGE_SCHEMA)
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    await_queries(start(spark, writer, f"{tmp_path}/progress"))
    assert batch_sizes == [2, 2]


def test_continuous_landing_writes_full_files_regardless_of_shuffle_partitions(
    spark, inbox, zone, tmp_path
):
    make_messages_df(
        spark, [*map(insert, range(2431)), *[insert(7)] * 3000]
    ).repartition(6).write.parquet(inbox)
    stream = stream_files(spark, inbox, "parquet", MESSAGE_SCHEMA)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        query = land_stream(
            stream, STOREFRONT.images, zone, str(tmp_path / "progress"), "1 second"
        )
        query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert len(list_data_files(zone.root, "*.avro")) == 3
    assert values(zone.read(ORDERS_TOPIC, ORDERS.image), "log_offset") == list(
        range(2431)
    )


@pytest.fixture
def land_batch(spark, inbox, zone):
    def run(*messages):
        append_input_file(make_messages_df(spark, messages), inbox)
        stream = stream_files(spark, inbox, "parquet", MESSAGE_SCHEMA)
        await_queries(
            land_stream(
                stream,
                STOREFRONT.images,
                zone,
                f"{zone.root}/progress",
                None,
                records_per_file=10,
            )
        )

    return run


def test_subsequent_batch_uses_one_scan_and_one_shuffle_per_topic(
    land_batch, monkeypatch
):
    def capture_plans(method_name):
        plans = []
        original = getattr(RawZone, method_name)

        def spy(zone, topic, df, *args):
            plans.append(get_physical_plan(df))
            return original(zone, topic, df, *args)

        monkeypatch.setattr(RawZone, method_name, spy)
        return plans

    payments_topic = STOREFRONT.topic("payments")
    land_batch(insert(0), insert(0, payments_topic))
    lookup_plans = capture_plans("positions")
    write_plans = capture_plans("publish")
    land_batch(insert(1), insert(1, payments_topic))
    assert [plan.split()[0] for plan in lookup_plans] == ["LocalTableScan"] * 2
    assert [
        [plan.count(operator) for operator in ("Exchange", "Join", "array_contains")]
        for plan in write_plans
    ] == [[1, 0, 1]] * 2


@pytest.mark.parametrize("most_blocks", [1, MAX_PRUNING_BLOCKS])
def test_landing_drops_late_duplicates_and_skips_or_quarantines_invalid_messages(
    spark, zone, land_batch, monkeypatch, most_blocks
):
    monkeypatch.setattr(landing, "MAX_PRUNING_BLOCKS", most_blocks)
    monkeypatch.setattr("millrace.raw.zone.MAX_PRUNING_BLOCKS", most_blocks)
    # The truncated JSON payload is synthetic test data.
    edge_cases = [
        make_message(3, None),
        make_message(4, '{"op":"c'),
        make_message(5, ""),
        insert(6, topic=None),
    ]
    land_batch(insert(1), insert(11), insert(25), *edge_cases)
    land_batch(make_message(7, None))
    land_batch(
        insert(0),
        insert(0),
        insert(1),
        insert(25),
        insert(None),
        make_message(1, {"op": "c"}, partition=1),
        *edge_cases,
    )
    landed = values(
        zone.read(ORDERS_TOPIC, ORDERS.image), "log_partition", "log_offset"
    )
    assert landed == [(0, 0), (0, 1), (0, 11), (0, 25), (1, 1)]
    assert values(spark.read.parquet(zone.quarantine_path), "log_offset") == [4, 5]
    assert zone.topics() == [ORDERS_TOPIC]


def test_partial_micro_batch_is_hidden_until_retried_and_coexists_with_batch_files(
    spark, inbox, zone, lake, monkeypatch
):
    images = {ORDERS_TOPIC: ORDERS.image}
    spec = stage_spec("orders", zone.topic_path(ORDERS_TOPIC), "avro")

    def run_landing_stream():
        stream = stream_files(spark, inbox, "parquet", MESSAGE_SCHEMA)
        await_queries(
            land_stream(
                stream, images, zone, f"{zone.root}/progress", None, records_per_file=10
            )
        )

    land_messages(
        make_messages_df(spark, [insert(0)]), images, zone, records_per_file=10
    )
    append_input_file(make_messages_df(spark, map(insert, range(40))), inbox)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        inject_failure(
            patch, FileSystem, "rename", lambda _, src, dst: dst.endswith("020.avro")
        )
        run_landing_stream()
    assert len(list_data_files(zone.partition_path(ORDERS_TOPIC, 0), "*.avro")) == 3
    load_table(lake, spec)
    assert (
        values(lake.stage("orders").read(), "id")
        == values(zone.read(ORDERS_TOPIC, ORDERS.image), "after.id")
        == [0]
    )

    run_landing_stream()
    land_messages(make_messages_df(spark, [insert(39), insert(40)]), images, zone)
    assert values(zone.read(ORDERS_TOPIC, ORDERS.image), "after.id") == list(range(41))


def test_deduplicated_changes_are_complete_events_that_can_be_staged(
    spark, data_root, lake, tmp_path, monkeypatch
):
    events_df = StorefrontExport(spark, str(data_root / "sf0.001")).events(
        "order_items"
    )
    output_dir = str(tmp_path / "changes")
    append_input_file(events_df, inbox := str(tmp_path / "inbox"))

    def deduplicate():
        stream = stream_files(spark, inbox, "parquet", events_df.schema)
        await_queries(deduplicate_changes(stream, output_dir, f"{tmp_path}/progress"))

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        inject_failure(patch, FileSystem, "discard", lambda *_: True)
        deduplicate()
    deduplicate()
    changes_df = read_sink_output(spark, output_dir, events_df.schema)
    assert changes_df.exceptAll(events_df).isEmpty()
    assert (
        changes_df.count()
        == events_df.select(row_id(), "source.lsn", "op").distinct().count()
    )
    load_table(lake, stage_spec("order_items", output_dir, "parquet"))
    assert values(lake.stage("order_items").read(), "id") == values(
        changes_df.filter("op != 'd'"), "after.id"
    )


@pytest.fixture
def deduplicate_batch(spark, inbox, tmp_path):
    def run(*events):
        append_input_file(make_events_df(spark, events), inbox)
        stream = stream_files(spark, inbox, "parquet", event_schema(ORDERS.image))
        await_queries(
            deduplicate_changes(stream, f"{tmp_path}/changes", f"{tmp_path}/progress")
        )
        return spark.read.parquet(f"{tmp_path}/changes").drop("batch")

    return run


def test_deduplicated_batch_joins_stored_keys_without_extra_shuffle(
    spark, deduplicate_batch, monkeypatch
):
    plans, without_keys_of = [], sinks.without_keys_of

    def spy(*args):
        plans.append(get_executed_plan(new_rows_df := without_keys_of(*args)))
        return new_rows_df

    monkeypatch.setattr(sinks, "without_keys_of", spy)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        deduplicate_batch(event(0, "c", 1), event(1, "c", 2))
        assert values(
            deduplicate_batch(event(2, "c", 2, lsn=1), event(3, "c", 3)), "log_offset"
        ) == [0, 1, 3]
    # One shuffle groups the batch by key; the other co-partitions the stored keys for the join.
    shuffle_keys = set(re.findall(r"Exchange hashpartitioning\(([^,]+)", plans[1]))
    assert [column.partition("#")[0] for column in shuffle_keys] == ["_key", "_key"]
    assert not re.search(
        r"Exchange .*\n(.*Project .*\n)?.*TableCacheQueryStage", plans[1]
    )
    assert "GreaterThanOrEqual(source.lsn,1)" in plans[1]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_deduplication_is_null_safe_for_each_key_column(
    spark, deduplicate_batch, broadcast_limit
):
    keys = [
        (key, lsn, op)
        for key in (None, 0)
        for lsn in (None, 0)
        for op in (None, "", "d")
    ]
    changes = [{**event(0, op, key), "source": {"lsn": lsn}} for key, lsn, op in keys]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        deduplicate_batch(*changes[::2] * 2)
        deduplicate_batch()
        deduplicate_batch(*changes, *changes)
        stored_df = deduplicate_batch(*changes, {"log_offset": 9})
    assert stored_df.schema == event_schema(ORDERS.image)
    assert (
        values(stored_df.withColumn("id", row_id()), "id", "source.lsn", "op") == keys
    )


@pytest.mark.parametrize("catalog_was_told", [True, False])
def test_retry_completes_partial_load_without_adding_duplicates(
    spark, inbox, lake, monkeypatch, catalog_was_told
):
    spec = stage_spec("orders", inbox, "avro")
    table = lake.stage("orders")
    load_events(lake, spec, make_events_df(spark, [event(0, "c", 1)]))
    append_input_file(
        make_events_df(
            spark, [event(0, "c", 1), *[event(1, "c", 2, created_at=DAY_US)] * 3]
        ),
        inbox,
        "avro",
    )
    original_append = Table.append

    def append_one_row_then_fail(target, df):
        original_append(target, df.filter("id = 2").limit(1))
        if not catalog_was_told:
            spark.sql(
                f"ALTER TABLE {target.name} DROP PARTITION (event_date = '1970-01-02')"
            )
        raise Interrupted

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        patch.setattr(Table, "append", append_one_row_then_fail)
        await_queries(stage_new_files(lake, spec))
    await_queries(stage_new_files(lake, spec))
    assert values(table.read(), "id") == [1, 1, 2, 2, 2]

    files_before = list_data_files(table.location)
    await_queries(stage_new_files(lake, spec))
    assert list_data_files(table.location) == files_before


def test_restored_file_is_staged_regardless_of_modification_time(spark, inbox, lake):
    spec = stage_spec("orders", inbox, "parquet")
    append_input_file(make_events_df(spark, [event(0, "c", 1)]), inbox)
    await_queries(stage_new_files(lake, spec))
    loaded_files = list_data_files(inbox)
    append_input_file(make_events_df(spark, [event(1, "c", 2)]), inbox)
    os.utime((list_data_files(inbox) - loaded_files).pop(), (86_400, 86_400))
    await_queries(stage_new_files(lake, spec))
    assert values(lake.stage("orders").read(), "id") == [1, 2]


def test_streaming_load_splits_skewed_partition_and_coalesces_small_partition(
    spark, inbox, lake
):
    skewed_df = spark.range(60_000, numPartitions=6).withColumn(
        "ts_ms", (F.col("id") % 1000 == 0).cast("long") * DAY_MS
    )
    skewed_df.write.parquet(inbox)
    spec = TableSpec(
        "skewed",
        inbox,
        "parquet",
        (ColumnSpec("id", "bigint", "id"),),
        partitions=("event_date",),
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB"}):
        await_queries(stage_new_files(lake, spec))
    hot_partition_files, small_partition_files = (
        list_data_files(f"{lake.stage('skewed').location}/event_date=1970-01-0{day}")
        for day in (1, 2)
    )
    assert len(hot_partition_files) > 2
    assert len(small_partition_files) == 1


def test_fan_out_retry_is_idempotent_after_failure_between_table_writes(
    spark, inbox, lake, monkeypatch
):
    specs = {
        STOREFRONT.topic(name): stage_spec(name, "unused", "avro")
        for name in ("orders", "payments")
    }
    messages = [
        insert(0),
        insert(0),
        insert(1, STOREFRONT.topic("payments")),
        make_message(2, "[]"),
        make_message(3, None),
    ]
    append_input_file(make_messages_df(spark, messages), inbox)

    def run_fan_out():
        await_queries(
            fan_out(
                lake,
                stream_files(spark, inbox, "parquet", MESSAGE_SCHEMA),
                specs,
                STOREFRONT.images,
            )
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        inject_failure(
            patch, Table, "append", lambda table, _: "payments" in table.name
        )
        run_fan_out()
    assert (
        lake.stage("orders").read().count(),
        lake.stage("payments").read().count(),
    ) == (2, 0)
    run_fan_out()
    assert [
        values(lake.stage(name).read(), "id") for name in ("orders", "payments")
    ] == [[0, 0], [1]]
    assert values(
        lake.table("quarantine", "messages").read(), "log_offset", "msg_value"
    ) == [(2, "[]")]


def test_order_totals_recover_from_failure_between_lines_and_totals_commits(
    spark, inbox, tmp_path, monkeypatch
):
    def make_line_event(offset, op, line_id, order_id, **kwargs):
        return event(
            offset,
            op,
            line_id,
            order_id=order_id,
            quantity=2,
            price_at_purchase=Decimal("1.25"),
            **kwargs,
        )

    def process_batch(*changes):
        batch_df = make_events_df(spark, changes, ORDER_ITEMS)
        append_input_file(batch_df, inbox)
        totals = OrderTotals(spark, str(tmp_path / "totals"))
        await_queries(
            totals.start(stream_files(spark, inbox, "parquet", batch_df.schema))
        )
        return values(totals.read(), "order_id", "line_count", "total")

    large_id = 5_000_000
    assert process_batch(
        make_line_event(1, "c", 1, 7),
        make_line_event(2, "c", large_id, 7),
        make_line_event(3, "c", 3, 8),
    ) == [(7, 2, 5), (8, 1, Decimal("2.5"))]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        inject_failure(
            patch,
            FileSystem,
            "create_marker",
            lambda _, path: "/totals/totals/" in path,
        )
        process_batch(
            make_line_event(4, "u", 1, large_id), make_line_event(5, "d", 3, 8)
        )
    assert process_batch(make_line_event(6, "c", 3, 8, lsn=3)) == [
        (7, 1, Decimal("2.5")),
        (large_id, 1, Decimal("2.5")),
    ]


def test_payments_match_within_deadline_regardless_of_arrival_order(spark, tmp_path):
    def with_arrival_time(arrival_ms, change):
        return {**change, "ts_ms": arrival_ms}

    order_ts_ms = 5000
    delays = {1: -1, 2: 0, 3: HOUR_MS, 4: HOUR_MS + 1}
    orders = [
        with_arrival_time(-key, event(key, "c", key, ts_ms=order_ts_ms))
        for key in delays
    ]
    payments = [
        event(key, "c", key, ts_ms=order_ts_ms + delay_ms, order_id=key, status="paid")
        for key, delay_ms in delays.items()
    ]
    matches = PaymentMatches(spark, str(tmp_path))
    run_simulated_stream(
        [
            make_events_df(spark, orders).coalesce(1),
            make_events_df(spark, payments * 2, PAYMENTS).coalesce(1),
        ],
        matches.start,
    )
    assert values(matches.read(), "order_id", "payment_count", "overdue") == [
        (1, 0, True),
        (2, 1, False),
        (3, 1, False),
        (4, 0, True),
    ]


def test_merge_is_atomic_and_ignores_stale_events(spark, tmp_path, monkeypatch):
    replica = Replica(spark, str(tmp_path), ORDERS.image, folders_per_merge=2)
    large_id = 5_000_000
    replica.merge(
        make_events_df(
            spark,
            [
                event(1, "c", 1, status="a"),
                event(2, "c", 2),
                event(3, "c", large_id, status="a"),
            ],
        )
    )
    changes_df = make_events_df(spark, [event(4, "u", 1, status="b"), event(5, "d", 2)])

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        inject_failure(patch, FileSystem, "create_marker", lambda *_: True)
        replica.merge(changes_df)
    assert values(replica.read(), "id", "status") == [
        (1, "a"),
        (2, None),
        (large_id, "a"),
    ]

    replica.merge(changes_df)
    replica.merge(
        make_events_df(
            spark, [event(6, "c", 1, lsn=1, status="a"), event(7, "c", 2, lsn=2)]
        )
    )
    assert values(replica.read(), "id", "status") == [(1, "b"), (large_id, "a")]
    with pytest.raises(ValueError, match="another checkpoint"):
        replica.merge(changes_df, version=0)


def test_sparse_update_writes_one_row_per_changed_key(spark, inbox, tmp_path):
    def upsert_and_count_written_rows(keys, lsn):
        line_events = (
            event(
                key,
                "u",
                key,
                lsn,
                order_id=key,
                quantity=lsn,
                price_at_purchase=Decimal(1),
            )
            for key in keys
        )
        batch_df = make_events_df(spark, line_events, ORDER_ITEMS)
        existing_files = list_data_files(f"{tmp_path}/state")
        append_input_file(batch_df, inbox)
        Replica(spark, f"{tmp_path}/state/replica", ORDER_ITEMS.image).merge(batch_df)
        await_queries(
            OrderTotals(spark, f"{tmp_path}/state").start(
                stream_files(spark, inbox, "parquet", batch_df.schema)
            )
        )
        new_files = (
            list_data_files(f"{tmp_path}/state/{name}") - existing_files
            for name in ("replica", "lines", "totals")
        )
        return [spark.read.parquet(*map(str, paths)).count() for paths in new_files]

    assert upsert_and_count_written_rows(range(30_000), lsn=1) == [30_000] * 3
    assert (
        upsert_and_count_written_rows([*range(0, 30_000, 300)] * 2, lsn=2) == [100] * 3
    )


def test_state_compaction_deletes_only_directories_created_by_same_writer(
    spark, tmp_path
):
    def open_state() -> VersionedState:
        return VersionedState(
            spark, str(tmp_path), schema, "id", sum_by_id, folders_per_merge=2
        )

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    schema = "id long, n long"
    current_writer = open_state()
    for version in [*range(9), 8]:
        (current_writer if version else open_state()).append(
            create_local_df(spark, [(1, 1 << version)], schema), version
        )
        assert values(current_writer.read(before=version), "n") == [
            (1 << version) - 1
        ] * (version > 0)

    assert values(open_state().read(), "n") == [511]
    assert len({Path(path).parent for path in open_state().read().inputFiles()}) == 2
    superseded_prefixes = [
        Path(directory).name[:12] for directory in current_writer.superseded_folders()
    ]
    assert (
        "0000000000-0" in superseded_prefixes
        and "0000000001-0" not in superseded_prefixes
    )
    with pytest.raises(ValueError, match="not made in this run"):
        FileSystem(spark).discard(str(tmp_path))
