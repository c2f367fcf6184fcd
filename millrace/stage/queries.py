"""Built-in stage jobs for a storefront export. Jobs that write data use a new scratch lake."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from millrace.capture.decode import decode_valid_events
from millrace.functions.envelope import (
    IMAGE_OPS,
    POSITION,
    SNAPSHOT_READ,
    UPDATE,
    row_id,
)
from millrace.functions.epoch import epoch_millis
from millrace.functions.money import money_sum
from millrace.operators.changes import deduplicate_messages
from millrace.operators.frames import union_tables, union_all
from millrace.plans.spec import (
    EVENT_DATE,
    EVENT_DATE_SOURCE,
    ColumnSpec,
    TableSpec,
    read_spec,
    write_spec,
)
from millrace.raw.zone import RawZone
from millrace.session import run_concurrently, materialize
from millrace.sources.lake import Lake
from millrace.sources.tables import CODEC_PROPERTY, Table
from millrace.stage.browse import (
    filter_date_range,
    reorder_columns,
    preview,
    profile_tables,
)
from millrace.stage.compaction import compact, get_partition_stats
from millrace.stage.first_load import first_load
from millrace.stage.load import ensure_table, load_all_tables, load_events, load_table
from millrace.stage.maintenance import backfill, get_deleted_keys, erase, evolve
from millrace.stage.transform import filter_by_ops, build_stage_rows
from millrace.stage.validation import ACCEPTED, validate_and_load
from millrace.storefront import (
    EXPORT_TIME,
    ORDERS,
    STOREFRONT,
    StorefrontExport,
    money_value,
    stage_spec,
)

# Jobs that simulate an earlier, stale load use the events captured before this timestamp.
EARLIER_RUN_CUTOFF = datetime(2025, 3, 20)

_POSITION_COLUMNS = (
    ColumnSpec("log_partition", "int", "log_partition"),
    ColumnSpec("log_offset", "bigint", "log_offset"),
)
_PRICE_UPDATE_COLUMNS = (
    ColumnSpec("id", "bigint", "after.id"),
    ColumnSpec("old_price", "decimal(10,2)", "before.price"),
    ColumnSpec("new_price", "decimal(10,2)", "after.price"),
    ColumnSpec("txid", "bigint", "source.txid"),
    ColumnSpec("place", "bigint", "transaction.total_order"),
)
_CHANGE_LOG_COLUMNS = (
    ColumnSpec("order_id", "bigint", "after.id"),
    ColumnSpec("old_id", "bigint", "before.id"),
    ColumnSpec("status", "string", "after.status"),
    ColumnSpec("old_status", "string", "before.status"),
    ColumnSpec("total", "decimal(10,2)", "after.total"),
    ColumnSpec("ordered_us", "bigint", "after.created_at"),
    ColumnSpec("op", "string", "op"),
    ColumnSpec("lsn", "bigint", "source.lsn"),
    ColumnSpec("txid", "bigint", "source.txid"),
)


def stage_ingest_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job: stage all five topics from a YAML spec and summarize each table by date."""
    export = StorefrontExport(spark, sf_dir)
    lake = Lake.scratch(spark, "ingest")
    spec_path = lake.path("stage.yaml")
    write_spec(spark, spec_path, STOREFRONT.database, export.all_stage_specs())
    load_all_tables(lake, read_spec(spark, spec_path))
    return summarize_stage(
        _stage_all_tables(export, lake), EVENT_DATE, EVENT_DATE_SOURCE
    )


def stage_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage every captured version of each customer, partitioned by account creation date."""
    return _load_and_read(
        spark, StorefrontExport(spark, sf_dir).stage_spec("customers")
    )


def stage_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage every captured version of each product, partitioned by listing date."""
    return _load_and_read(spark, StorefrontExport(spark, sf_dir).stage_spec("products"))


def stage_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage every captured version of each order, partitioned by order date."""
    return _load_and_read(spark, StorefrontExport(spark, sf_dir).stage_spec("orders"))


def stage_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage every captured version of each order item, partitioned by capture date as items have no timestamp."""
    return _load_and_read(
        spark, StorefrontExport(spark, sf_dir).stage_spec("order_items")
    )


def stage_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage every captured version of each payment, partitioned by capture date."""
    return _load_and_read(spark, StorefrontExport(spark, sf_dir).stage_spec("payments"))


def stage_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage orders as an audit trail, using a custom spec that keeps deletes and log positions."""
    orders_spec = StorefrontExport(spark, sf_dir).stage_spec("orders")
    return _load_and_read(
        spark,
        replace(
            orders_spec, name="order_change_log", columns=_CHANGE_LOG_COLUMNS, ops=()
        ),
    )


def stage_undated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage a plain export of the order items, which has no CDC envelope or timestamp."""
    export = StorefrontExport(spark, sf_dir)
    columns = tuple(
        replace(column, source=column.name)
        for column in export.stage_spec("order_items").columns
    )
    return _load_and_read(
        spark,
        TableSpec("order_items", export.path("shop_order_items"), "parquet", columns),
    )


def stage_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a partial and then a full load of payments, showing that a plain load appends without deduplicating."""
    export = StorefrontExport(spark, sf_dir)
    lake = Lake.scratch(spark, "append")
    spec = export.stage_spec("payments")
    events = export.events("payments")
    load_events(lake, spec, events.filter(_in_earlier_run()))
    load_events(lake, spec, events)
    return _staged(lake, spec, events)


def stage_scan(
    spark: SparkSession,
    sf_dir: str,
    start_date: date = date(2025, 3, 10),
    end_date: date = date(2025, 3, 23),
) -> DataFrame:
    """Stage all order items, then read a date range using partition pruning."""
    return filter_date_range(stage_order_items(spark, sf_dir), start_date, end_date)


def stage_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five staged orders in a deterministic order."""
    export = StorefrontExport(spark, sf_dir)
    return preview(
        build_stage_rows(export.events("orders"), export.stage_spec("orders"))
    )


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage all five topics and profile each written table's schema, rows, dates and files."""
    lake = Lake.scratch(spark, "profile")
    loaded_specs = load_all_tables(
        lake, StorefrontExport(spark, sf_dir).all_stage_specs(), side_by_side=True
    )
    return profile_tables(spark, lake.stage_tables(spec.name for spec in loaded_specs))


def source_to_stage_full_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot the database to Avro files, stage them, and verify the row counts after each step."""
    export = StorefrontExport(spark, sf_dir)
    lake = Lake.scratch(spark, "first-load")
    zone = RawZone(spark, lake.path("raw"))
    sources = export.all_sources()
    specs = [
        stage_spec(name, zone.topic_path(STOREFRONT.topic(name)), zone.file_format)
        for name in sources
    ]
    counts = first_load(sources, STOREFRONT, zone, lake, specs, EXPORT_TIME)
    table_stats = union_tables(
        _with_money_column(_stage_all_tables(export, lake)),
        lambda df: df.agg(
            F.min(EVENT_DATE).alias("first_date"),
            F.max(EVENT_DATE).alias("last_date"),
            F.count_if(F.col(EVENT_DATE).isNull()).alias("undated_count"),
            money_sum("money_value").alias("money_sum"),
        ),
    )
    return counts.join(table_stats, "table_name")


def stage_validated_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the orders that satisfy the source constraints, and return each message's validation result."""
    export = StorefrontExport(spark, sf_dir)
    spec = export.stage_spec("orders").with_columns(*_POSITION_COLUMNS)
    stage, quarantine = validate_and_load(
        Lake.scratch(spark, "validated"),
        spec,
        ORDERS,
        export.events("orders"),
        export.all_events(),
    )
    accepted_df = stage.read().withColumn("verdict", F.lit(ACCEPTED))
    rejected_df = quarantine.read().select(*POSITION, "after.*", "verdict")
    return union_all(
        df.select(*POSITION, "id", "customer_id", "status", "total", "verdict")
        for df in (accepted_df, rejected_df)
    )


def stage_backfill_dates(
    spark: SparkSession,
    sf_dir: str,
    start_date: date = date(2025, 3, 16),
    end_date: date = date(2025, 3, 24),
) -> DataFrame:
    """Backfill a date range of a stale orders table, and report row counts per date before and after."""
    export = StorefrontExport(spark, sf_dir)
    lake = Lake.scratch(spark, "backfill")
    spec = export.stage_spec("orders")
    events = export.events("orders")
    table = _ensure_and_load_table(lake, spec, events.filter(_in_earlier_run()))
    before_df = table.read().groupBy(EVENT_DATE).agg(F.count("*").alias("rows_before"))
    before_df = materialize(before_df, lake.path("rows-before"))
    backfill(table, build_stage_rows(events, spec), start_date, end_date)
    after_df = (
        table.read()
        .groupBy(EVENT_DATE)
        .agg(F.count("*").alias("rows_after"), money_sum("total").alias("total"))
    )
    return after_df.join(
        before_df, after_df[EVENT_DATE].eqNullSafe(before_df[EVENT_DATE]), "left"
    ).select(
        after_df[EVENT_DATE],
        F.zeroifnull("rows_before").alias("rows_before"),
        "rows_after",
        F.col("total").alias("total_sum"),
    )


def stage_schema_evolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evolve the orders schema after a migration: widen ``total``, add two columns and append the newer messages."""
    export = StorefrontExport(spark, sf_dir)
    lake = Lake.scratch(spark, "evolution")
    old_spec = export.stage_spec("orders")
    landed_events = export.events("orders")
    table = _ensure_and_load_table(
        lake, old_spec, landed_events, tags={"spec_version": 1}
    )

    new_spec = old_spec.with_columns(
        ColumnSpec("total", "decimal(10,2)", "after.total"),
        ColumnSpec("channel", "string", "after.channel"),
        ColumnSpec("gift", "boolean", "after.gift"),
    )
    new_image_schema = ORDERS.image.add("channel", StringType()).add(
        "gift", BooleanType()
    )
    messages = deduplicate_messages(export.table_messages("orders"))
    new_messages = messages.join(
        landed_events.select(*POSITION).distinct(), list(POSITION), "anti"
    )
    new_rows = build_stage_rows(
        decode_valid_events(new_messages, new_image_schema),
        new_spec,
        tags={"spec_version": 2},
    )
    evolve(table, new_rows.schema)
    table.append(new_rows)
    return table.read().select(
        "spec_version",
        "id",
        "customer_id",
        "status",
        "total",
        "channel",
        "gift",
        EVENT_DATE,
    )


def stage_compact_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append order items by topic partition, compact the table and report file counts per date before and after."""
    export = StorefrontExport(spark, sf_dir)
    lake = Lake.scratch(spark, "compaction")
    spec = export.stage_spec("order_items")
    events = export.events("order_items")
    partition = F.col("log_partition")
    for batch_filter in (partition < 1, partition == 1, partition > 1):
        table = _ensure_and_load_table(lake, spec, events.filter(batch_filter))
    before_df = get_partition_stats(table.read(), EVENT_DATE).select(
        EVENT_DATE, F.col("file_count").alias("files_before")
    )
    before_df = materialize(before_df, lake.path("files-before"))
    compact(table)
    grouped_by_date = table.read().groupBy(EVENT_DATE)
    after_df = grouped_by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("id_count"),
        F.sum("quantity").alias("quantity_sum"),
        F.count_distinct("_metadata.file_name").alias("files_after"),
    )
    return after_df.join(
        before_df, after_df[EVENT_DATE].eqNullSafe(before_df[EVENT_DATE])
    ).select(
        after_df[EVENT_DATE],
        "row_count",
        "id_count",
        "quantity_sum",
        "files_before",
        "files_after",
    )


def stage_erase_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage customers, erase all versions of deleted customers and return the remaining rows."""
    export = StorefrontExport(spark, sf_dir)
    events = export.events("customers")
    table = _ensure_and_load_table(
        Lake.scratch(spark, "erasure"), export.stage_spec("customers"), events
    )
    erase(table, get_deleted_keys(events))
    return table.read().select(
        "id", "full_name", "email", "address", "city", "country", EVENT_DATE
    )


def stage_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the products table from a spec that overrides the codec, and report its catalog metadata."""
    export = StorefrontExport(spark, sf_dir)
    spec = replace(export.stage_spec("products"), properties={CODEC_PROPERTY: "zstd"})
    table = _ensure_and_load_table(
        Lake.scratch(spark, "create"), spec, export.events("products")
    )
    layout = table.layout()
    return table.read().agg(
        F.lit(",".join(layout.partitions)).alias("partitioned_by"),
        F.lit(layout.properties["format-version"]).alias("format_version"),
        F.lit(layout.properties[CODEC_PROPERTY]).alias("codec"),
        F.count("*").alias("row_count"),
    )


def stage_skip_empty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the snapshots taken after the initial one. No table is created for topics without a later snapshot."""
    export = StorefrontExport(spark, sf_dir)
    lake = Lake.scratch(spark, "resnapshots")

    def load_resnapshots(spec: TableSpec) -> tuple[str, DataFrame]:
        snapshot_events = filter_by_ops(export.events(spec.name), [SNAPSHOT_READ])
        resnapshot_events = snapshot_events.filter(
            F.col("source.lsn") > snapshot_events.agg(F.min("source.lsn")).scalar()
        )
        created = F.lit(load_events(lake, spec, resnapshot_events)).alias("created")
        return spec.name, _staged(lake, spec, snapshot_events).agg(
            created, F.count("*").alias("row_count")
        )

    return union_tables(
        dict(run_concurrently(spark, load_resnapshots, export.all_stage_specs()))
    )


def stage_clustered_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage orders and count rows and files per date, to show how well the write is clustered by partition."""
    export = StorefrontExport(spark, sf_dir)
    table = _ensure_and_load_table(
        Lake.scratch(spark, "clustered"),
        export.stage_spec("orders"),
        export.events("orders"),
    )
    rows_per_file = table.read().groupBy(EVENT_DATE, "_metadata.file_name").count()
    return rows_per_file.groupBy(EVENT_DATE).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("file_count")
    )


def filter_ops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the events from all five topics that pass the stage specs' operation filter."""
    return union_tables(
        StorefrontExport(spark, sf_dir).all_events(),
        lambda events: filter_by_ops(events, IMAGE_OPS).select(
            *POSITION, "op", row_id().alias("row_id")
        ),
    )


def flatten_project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten product updates by selecting nested fields from all four structs by dotted path."""
    export = StorefrontExport(spark, sf_dir)
    spec = replace(
        export.stage_spec("products"),
        columns=_POSITION_COLUMNS + _PRICE_UPDATE_COLUMNS,
        ops=(UPDATE,),
    )
    return build_stage_rows(export.events("products"), spec).drop(
        EVENT_DATE, EVENT_DATE_SOURCE
    )


def typed_cast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each staged order's total at source and stage precision, to trace totals that overflow to null."""
    export = StorefrontExport(spark, sf_dir)
    spec = export.stage_spec("orders").with_columns(
        *_POSITION_COLUMNS, ColumnSpec("source_total", "decimal(10,2)", "after.total")
    )
    return build_stage_rows(export.events("orders"), spec).select(
        *POSITION, "id", "source_total", "total"
    )


def event_date_business(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the partition date of each row version for tables with a business timestamp."""
    return _get_event_dates(
        StorefrontExport(spark, sf_dir), "customers", "products", "orders"
    )


def event_date_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the partition date of each row version for tables that fall back to the capture time."""
    return _get_event_dates(StorefrontExport(spark, sf_dir), "order_items", "payments")


def summarize_stage(tables: Mapping[str, DataFrame], *group_cols: str) -> DataFrame:
    """Return the row count, distinct ID count and money total of each storefront stage table by ``group_cols``."""
    combined_df = union_tables(
        _with_money_column(tables),
        lambda df: df.select(*group_cols, "id", "money_value"),
    )
    return combined_df.groupBy("table_name", *group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("id_count"),
        money_sum("money_value").alias("money_sum"),
    )


def _get_event_dates(export: StorefrontExport, *table_names: str) -> DataFrame:
    staged_dfs = {
        name: build_stage_rows(export.events(name), export.stage_spec(name))
        for name in table_names
    }
    return union_tables(
        staged_dfs, lambda df: df.select("id", EVENT_DATE, EVENT_DATE_SOURCE)
    )


def _with_money_column(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        name: df.select("*", money_value(STOREFRONT.table(name)))
        for name, df in tables.items()
    }


def _in_earlier_run() -> Column:
    return F.col("ts_ms") < epoch_millis(EARLIER_RUN_CUTOFF)


def _ensure_and_load_table(
    lake: Lake,
    spec: TableSpec,
    events: DataFrame,
    tags: Mapping[str, object] | None = None,
) -> Table:
    """Append events to a stage table, creating it even for empty input because later steps depend on it."""
    staged_df = build_stage_rows(events, spec, tags)
    table = ensure_table(lake, spec, staged_df.schema)
    table.append(staged_df)
    return table


def _load_and_read(spark: SparkSession, spec: TableSpec) -> DataFrame:
    lake = Lake.scratch(spark, spec.name)
    if load_table(lake, spec):
        return reorder_columns(lake.stage(spec.name).read(), spec)
    return build_stage_rows(spark.read.load(spec.source_path, spec.format), spec).limit(
        0
    )


def _staged(lake: Lake, spec: TableSpec, events: DataFrame) -> DataFrame:
    """Read a stage table, or return an empty DataFrame with the expected schema if it does not exist."""
    table = lake.stage(spec.name)
    return (
        reorder_columns(table.read(), spec)
        if table.exists()
        else build_stage_rows(events, spec).limit(0)
    )


def _stage_all_tables(export: StorefrontExport, lake: Lake) -> dict[str, DataFrame]:
    return {
        spec.name: _staged(lake, spec, export.events(spec.name))
        for spec in export.all_stage_specs()
    }
