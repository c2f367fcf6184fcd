"""Tests for loading and maintaining stage tables."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, ArithmeticException
from pyspark.sql import functions as F

from millrace.audit.reconcile import VerificationError
from millrace.operators.frames import create_local_df
from millrace.plans.documents import SpecError
from millrace.plans.spec import ColumnSpec, TableSpec
from millrace.sources.files import spark_format
from millrace.sources.tables import CODEC_PROPERTY, Table
from millrace.stage.browse import filter_date_range, reorder_columns, read_stage_folder
from millrace.stage.compaction import compact, get_partition_stats
from millrace.stage.first_load import first_load
from millrace.stage.load import load_all_tables, load_events, load_table
from millrace.stage.maintenance import backfill, get_deleted_keys, erase, evolve
from millrace.stage.transform import build_stage_rows
from millrace.storefront import STOREFRONT, StorefrontExport, stage_spec
from tests.support import (
    DAY_US,
    ORDERS_TOPIC,
    Interrupted,
    list_data_files,
    event,
    make_events_df,
    get_executed_plan,
    settings,
    values,
)

SPEC = stage_spec("orders", "unused", "parquet")


def make_orders_for_days(spark, *days, first_id=0):
    """Return one order insert event for each of ``days``, given as days since the Unix epoch."""
    events = [
        event(n, "c", n, created_at=day and day * DAY_US)
        for n, day in enumerate(days, first_id)
    ]
    return make_events_df(spark, events)


def list_partition_files(table, event_date):
    return list_data_files(f"{table.location}/event_date={event_date}")


def test_staging_keeps_all_versions_drops_deletes_and_returns_null_on_overflow(spark):
    events = [
        event(0, "c", 1, total=Decimal("0.00")),
        event(1, "u", 1, total=Decimal("99999.99"), created_at=-1),
        event(2, "u", 1, total=Decimal("123456.78"), created_at=DAY_US),
        event(3, "d", 1),
    ]
    assert values(
        build_stage_rows(make_events_df(spark, events), SPEC),
        "event_date",
        "total",
        "event_date_source",
    ) == [
        (None, Decimal("0.00"), "created_at"),
        (date(1969, 12, 31), Decimal("99999.99"), "created_at"),
        (date(1970, 1, 2), None, "created_at"),
    ]


def test_non_cdc_export_derives_event_date_from_timestamp(spark):
    df = create_local_df(
        spark, [(datetime(2025, 3, 1, 23, 59),)], "created_at timestamp_ntz"
    )
    spec = TableSpec(
        "plain",
        "unused",
        "parquet",
        (ColumnSpec("created_at", "timestamp_ntz", "created_at"),),
    )
    assert values(build_stage_rows(df, spec), "event_date") == [date(2025, 3, 1)]


@pytest.mark.parametrize(
    "spec",
    [
        SPEC.with_columns(ColumnSpec("note", "string", "after.note")),
        SPEC.with_columns(ColumnSpec("id", "whole number", "after.id")),
        SPEC.with_columns(ColumnSpec("event_date", "string", "op")),
        replace(SPEC, partitions=("region",)),
    ],
)
def test_invalid_spec_is_rejected_before_writing(spark, lake, spec):
    with pytest.raises(SpecError):
        load_events(lake, spec, make_orders_for_days(spark, 1))
    assert not lake.stage("orders").exists()


def test_empty_load_creates_no_database_or_table(spark, lake, tmp_path):
    assert not load_events(lake, SPEC, make_events_df(spark, [event(0, "d", 1)]))
    assert not load_table(lake, replace(SPEC, source_path=str(tmp_path), format="avro"))
    assert not spark.catalog.databaseExists(f"stage_{lake.source}")


def test_table_creation_applies_properties_and_later_loads_only_append_by_name(
    spark, lake
):
    load_events(
        lake,
        replace(SPEC, properties={CODEC_PROPERTY: "zstd", "team": "it's ours"}),
        make_orders_for_days(spark, 1),
    )
    table = lake.stage("orders")
    initial_files = list_data_files(table.location)
    updated_spec = replace(
        SPEC,
        columns=SPEC.columns[::-1],
        partitions=("status",),
        properties={"format-version": "1"},
    )
    load_events(lake, updated_spec, make_orders_for_days(spark, 1, first_id=5))

    assert table.layout().partitions == ("event_date",)
    assert table.layout().properties == {
        "format-version": "2",
        CODEC_PROPERTY: "zstd",
        "team": "it's ours",
    }
    assert initial_files < list_data_files(table.location, "*.zstd.parquet")
    assert values(table.read(), "id", "created_at") == [(0, DAY_US), (5, DAY_US)]


def test_load_all_tables_fails_fast_and_keeps_already_loaded_tables(
    spark, lake, tmp_path
):
    make_orders_for_days(spark, 1, 2).write.save(
        str(tmp_path / "orders"), spark_format("avro")
    )
    (tmp_path / "orders" / "upload.avro.tmp").write_text(
        "a half-written file, made up for the test"
    )
    valid_spec = replace(SPEC, source_path=str(tmp_path / "orders"), format="avro")
    with pytest.raises(AnalysisException):
        load_all_tables(
            lake,
            [
                valid_spec,
                replace(valid_spec, name="lost", source_path=str(tmp_path / "no")),
                replace(valid_spec, name="late"),
            ],
        )
    assert {
        name: df.count()
        for name, df in lake.stage_tables(["orders", "lost", "late"]).items()
    } == {"orders": 2}


def test_recreating_dropped_table_recovers_existing_partitions(spark, lake):
    load_events(lake, SPEC, make_orders_for_days(spark, 1, None))
    spark.sql(f"DROP TABLE {lake.stage('orders').name}")
    with pytest.raises(ValueError, match="not partitioned by"):
        load_events(lake, replace(SPEC, partitions=()), make_orders_for_days(spark, 2))
    load_events(lake, SPEC, make_orders_for_days(spark, 2, first_id=2))
    assert values(lake.stage("orders").read(), "id") == [0, 1, 2]


def test_append_does_not_commit_orphaned_temporary_files(spark, lake):
    load_events(lake, SPEC, make_orders_for_days(spark, 1))
    table = lake.stage("orders")
    (data_file,) = list_data_files(table.location)
    shutil.copytree(
        data_file.parent,
        data_file.parents[1]
        / "_temporary/0/task_1_0001_m_000000"
        / data_file.parent.name,
    )
    data_file.rename(data_file.with_name("renamed.parquet"))
    load_events(lake, SPEC, make_orders_for_days(spark, 1, first_id=1))
    assert values(table.read(), "id") == [0, 1]


def test_only_skewed_partition_is_split_across_write_tasks(spark, lake):
    df = spark.range(60_000, numPartitions=6).select(
        "id", (F.col("id") % 1000 == 0).cast("int").alias("day")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB"}):
        written_df = lake.stage("skewed").replace(df, ["day"])
    file_counts = dict(
        values(get_partition_stats(written_df, "day"), "day", "file_count")
    )
    assert file_counts[0] > 2
    assert file_counts[1] == 1


@pytest.mark.parametrize("partitions", [[], ["id"]])
def test_replace_removes_all_existing_rows(spark, lake, partitions):
    table = lake.table("serve", "facts")
    table.replace(spark.range(3).withColumn("run", F.lit(1)), partitions)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        replaced_df = table.replace(
            spark.range(2, 4).withColumn("run", F.lit(2)), partitions
        )
    path_df = spark.read.parquet(table.layout().location)
    assert (
        values(replaced_df, "id", "run")
        == values(path_df, "id", "run")
        == [(2, 2), (3, 2)]
    )


def test_failed_replace_preserves_existing_rows(spark, lake):
    table = lake.table("serve", "facts")
    table.replace(spark.range(3))
    with pytest.raises(ArithmeticException):
        table.replace(spark.range(3).selectExpr("1 div (id - 2) AS id"))
    assert values(table.read(), "id") == [0, 1, 2]


@pytest.mark.parametrize("failing", ["write", "rename"])
def test_replace_preserves_existing_rows_on_write_or_rename_failure(
    spark, lake, monkeypatch, failing
):
    table = lake.table("serve", "facts")
    original_append = Table.append
    table.replace(spark.range(3).withColumn("run", F.lit(1)), ["run"])

    def append_then_fail(target, df):
        original_append(target, df)
        if failing == "write":
            raise Interrupted
        spark.sql(f"DROP TABLE {target.name}")

    monkeypatch.setattr(Table, "append", append_then_fail)
    with pytest.raises((Interrupted, AnalysisException)):
        table.replace(spark.range(9).withColumn("run", F.lit(2)))
    assert values(table.read(), "id", "run") == [(0, 1), (1, 1), (2, 1)]
    assert [
        catalog_table.name
        for catalog_table in spark.catalog.listTables(f"serve_{lake.source}")
    ] == ["facts"]


def test_staging_uses_predicate_pushdown_and_column_pruning(spark, data_root):
    spec = replace(SPEC, columns=(ColumnSpec("id", "bigint", "after.id"),))
    plan = get_executed_plan(
        build_stage_rows(
            StorefrontExport(spark, str(data_root / "sf0.001")).events("orders"), spec
        )
    )
    assert "PushedFilters: [In(op, [c,r,u])]" in plan
    assert "ReadSchema: struct<after:struct<id:bigint>,op:string,ts_ms:bigint>" in plan


def test_date_range_filter_prunes_partitions_for_catalog_and_path_reads(spark, lake):
    load_events(lake, SPEC, make_orders_for_days(spark, 1, 2, 3))
    table = lake.stage("orders")
    catalog_df = table.read()
    path_df = read_stage_folder(spark, table.location)
    for path in list_partition_files(table, "1970-01-04"):
        path.write_bytes(b"corrupted on purpose, so that reading it would fail")
    for df in (catalog_df, path_df):
        filtered_df = filter_date_range(
            reorder_columns(df, SPEC), date(1970, 1, 2), date(1970, 1, 3)
        )
        assert filtered_df.columns[-2:] == ["event_date", "event_date_source"]
        assert values(filtered_df, "id") == [0, 1]


def test_backfill_replaces_adds_and_clears_only_partitions_in_range(spark, lake):
    load_events(lake, SPEC, make_orders_for_days(spark, 1, 2, 3, None))
    table = lake.stage("orders")
    out_of_range_files = list_partition_files(table, "1970-01-02")
    for _ in range(2):
        backfill(
            table,
            build_stage_rows(make_orders_for_days(spark, 1, 2, 4, first_id=10), SPEC),
            date(1970, 1, 3),
            date(1970, 1, 5),
        )
        assert (
            values(table.read(), "id")
            == values(read_stage_folder(spark, table.location), "id")
            == [0, 3, 11, 12]
        )
    assert list_partition_files(table, "1970-01-02") == out_of_range_files


def test_erase_physically_deletes_rows_and_skips_unaffected_partitions(spark, lake):
    events = [
        event(10, "d", 1),
        event(11, "d", 3),
        event(12, "d", 4),
        event(13, "d", 0),
        event(14, "c", 0),
    ]
    load_events(lake, SPEC, make_orders_for_days(spark, 1, 2, 2, 3, None))
    table = lake.stage("orders")
    deleted_keys_df = get_deleted_keys(make_events_df(spark, events))
    unaffected_files = list_partition_files(table, "1970-01-02")

    assert erase(table, deleted_keys_df) == 3
    remaining_files = list_data_files(table.location)
    assert sorted(
        key
        for path in remaining_files
        for key in pq.ParquetFile(path).read()["id"].to_pylist()
    ) == [0, 2]
    assert unaffected_files < remaining_files
    assert erase(table, deleted_keys_df) == 0
    assert list_data_files(table.location) == remaining_files


def test_maintenance_handles_sentinel_dates_in_any_year(spark, lake):
    before_year_1 = -800_000
    in_calendar_gap = -141_432
    after_year_9999 = 3_500_000
    for _ in range(2):
        load_events(
            lake,
            SPEC,
            make_orders_for_days(
                spark, before_year_1, in_calendar_gap, after_year_9999, after_year_9999
            ),
        )
    table = lake.stage("orders")
    assert len(compact(table)) == 3
    assert erase(table, spark.range(3)) == 6
    assert values(table.read(), "id") == [3, 3]
    assert len(list_data_files(table.location)) == 1


def test_schema_evolution_widens_and_adds_columns_without_rewrite_and_rejects_narrowing(
    spark, lake
):
    events_df = make_events_df(
        spark,
        [
            event(0, "c", 1, total=Decimal("5.25")),
            event(1, "c", 2, total=Decimal("123456.78")),
        ],
    )
    load_events(lake, SPEC, events_df)
    table = lake.stage("orders")
    old_files = list_data_files(table.location)
    old_layout = table.layout()
    widened_spec = SPEC.with_columns(
        ColumnSpec("total", "decimal(22,3)", "after.total"),
        ColumnSpec("op", "string", "op"),
    )
    with pytest.raises(ValueError, match="evolve"):
        load_events(lake, widened_spec, events_df)

    evolve(table, build_stage_rows(events_df, widened_spec).schema)
    assert (list_data_files(table.location), table.layout()) == (old_files, old_layout)
    load_events(lake, widened_spec, events_df)
    assert values(table.read(), "op", "total") == [
        (None, None),
        (None, Decimal("5.25")),
        ("c", Decimal("5.25")),
        ("c", Decimal("123456.78")),
    ]
    with pytest.raises(SpecError, match="cannot change"):
        evolve(table, build_stage_rows(events_df, SPEC).schema)


@pytest.fixture
def fragmented(spark, lake):
    """Return a table with two files each in one date partition and the null partition, and one in a third."""
    load_events(lake, SPEC, make_orders_for_days(spark, 1, None, 2))
    load_events(lake, SPEC, make_orders_for_days(spark, 1, None))
    return lake.stage("orders")


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    fragmented, lake
):
    unaffected_files = list_partition_files(fragmented, "1970-01-03")
    assert set(compact(fragmented)) == {"1970-01-02", None}
    files = list_data_files(lake.root)
    assert len(files) == 3
    assert unaffected_files < files
    assert compact(fragmented) == []
    assert list_data_files(lake.root) == files


@pytest.mark.parametrize("moves_before_crash", range(4))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, fragmented, monkeypatch, moves_before_crash
):
    move_counter = count()
    original_point_partition = Table.point_partition

    def point_partition_or_fail(*args):
        if next(move_counter) >= moves_before_crash:
            raise Interrupted
        original_point_partition(*args)

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Table, "point_partition", point_partition_or_fail)
        compact(fragmented)
    assert values(fragmented.read(), "id") == [0, 0, 1, 1, 2]
    compact(fragmented)
    assert (
        values(fragmented.read(), "id")
        == values(read_stage_folder(spark, fragmented.location), "id")
        == [0, 0, 1, 1, 2]
    )
    assert all("/orders/" in path for path in fragmented.read().inputFiles())


def test_compaction_splits_large_partition_of_identical_rows(spark, lake):
    df = spark.range(1200, numPartitions=12).select(
        F.lit(7).alias("id"), F.lit("a b/c").alias("day")
    )
    table = lake.stage("copies")
    table.create(df.schema, ["day"], {"write.distribution-mode": "none"})
    table.append(df)
    max_file_bytes = max(
        path.stat().st_size for path in list_data_files(table.location)
    )
    assert compact(table, target_bytes=3 * max_file_bytes) == ["a b/c"]
    assert values(table.read().groupBy("day").count(), "day", "count") == [
        ("a b/c", 1200)
    ]
    assert len(list_data_files(table.location)) <= 4


def test_first_load_is_idempotent_and_stops_on_verification_failure(
    spark, lake, zone, data_root
):
    orders_df = StorefrontExport(spark, str(data_root / "sf0.001")).source("orders")
    specs = [stage_spec("orders", zone.topic_path(ORDERS_TOPIC), "avro")]
    for _ in range(2):
        report_df = first_load(
            {"orders": orders_df}, STOREFRONT, zone, lake, specs, datetime(2025, 1, 1)
        )
        assert values(report_df, "stage_count", "verified") == [
            (orders_df.count(), True)
        ]

    other_lake = replace(lake, source=f"{lake.source}_other")
    with pytest.raises(VerificationError, match="raw zone"):
        first_load(
            {"orders": orders_df.union(orders_df)},
            STOREFRONT,
            zone,
            other_lake,
            specs,
            datetime(2025, 1, 1),
        )
    assert not other_lake.stage("orders").exists()


def test_large_partition_is_split_across_write_tasks_by_default(spark, lake):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    noise_cols = (F.xxhash64("id", F.lit(i)).alias(f"noise_{i}") for i in range(6))
    df = session.range(0, 1_200_000, 1, 8).select(
        *noise_cols, F.lit(date(2025, 4, 12)).alias("event_date")
    )
    stage_table = lake.stage("lines")
    table = Table(session, stage_table.name, stage_table.location)
    table.replace(df, ["event_date"])
    rows_per_file = values(table.read().groupBy("_metadata.file_name").count(), "count")
    assert sum(rows_per_file) == 1_200_000 and max(rows_per_file) <= 600_000
