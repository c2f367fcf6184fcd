"""Predefined shape jobs for a storefront export directory. Jobs that write output use a new scratch lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.envelope import SNAPSHOT_READ
from millrace.functions.epoch import period_number
from millrace.operators.frames import union_tables
from millrace.plans.schema import SourceTable
from millrace.session import run_concurrently, new_scratch_path
from millrace.shape.current import (
    LIVE,
    Replica,
    classify_rows_after_resnapshot,
    cast_to_source_schema,
    rebuild_table,
)
from millrace.shape.history import (
    get_column_changes,
    get_rows_as_of,
    summarize_status_transitions,
    build_scd2_history,
)
from millrace.shape.identity import find_identity_clusters
from millrace.shape.transactions import find_replay_groups, summarize_transactions
from millrace.sources.lake import Lake
from millrace.storefront import (
    CUSTOMER_ATTRIBUTES,
    ORDERS,
    PRODUCT_ATTRIBUTES,
    PRODUCTS,
    STOREFRONT,
    StorefrontExport,
    money_value,
    text_value,
    time_value,
)

# Start times of the second and third batches of order changes.
MERGE_RUNS = (datetime(2025, 3, 15), datetime(2025, 4, 1))


def shape_current_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild all five source tables from their CDC topics and return a common projection of the written rows."""
    export = StorefrontExport(spark, sf_dir)
    lake = Lake.scratch(spark, "current")

    def write_table(table: SourceTable) -> tuple[str, DataFrame]:
        rows = lake.table("shape", table.name).replace(
            rebuild_table(export.events(table.name), table)
        )
        time_col = time_value(table, "timestamp_ntz").alias("time_value")
        text_col = text_value(table, "email", "name", "status")
        return table.name, rows.select(
            "id", "last_lsn", text_col, money_value(table), time_col
        )

    return union_tables(dict(run_concurrently(spark, write_table, STOREFRONT.tables)))


def shape_orders_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the order snapshot and three batches of changes into a replica; one batch is delivered twice."""
    events = StorefrontExport(spark, sf_dir).events("orders")
    batch_id_col = F.when(F.col("op") == SNAPSHOT_READ, 0).otherwise(
        period_number(F.col("ts_ms"), MERGE_RUNS)
    )
    replica = Replica(spark, new_scratch_path(spark, "orders-replica"), ORDERS.image)
    for batch_id in (0, 1, 2, 3, 1):
        replica.merge(events.filter(batch_id_col == batch_id))
    return cast_to_source_schema(replica.read(), ORDERS)


def shape_customers_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer history, with one row per interval of unchanged customer attributes."""
    history = build_scd2_history(
        StorefrontExport(spark, sf_dir).events("customers"), CUSTOMER_ATTRIBUTES
    )
    return (
        Lake.scratch(spark, "history")
        .table("shape", "customers_history")
        .replace(history)
    )


def shape_products_as_of(
    spark: SparkSession, sf_dir: str, as_of: datetime = datetime(2025, 3, 20, 18)
) -> DataFrame:
    """Reconstruct the products table at time ``as_of`` from the change log."""
    return get_rows_as_of(
        StorefrontExport(spark, sf_dir).events("products"), as_of, PRODUCT_ATTRIBUTES
    )


def resnapshot_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the products table after a second snapshot and classify each row as live, deleted or vanished."""
    lake = Lake.scratch(spark, "recovery")
    classified = classify_rows_after_resnapshot(
        StorefrontExport(spark, sf_dir).events("products")
    )
    classified = lake.table("shape", "product_fates").replace(classified)
    lake.table("shape", "products").replace(
        cast_to_source_schema(classified.filter(F.col("fate") == LIVE), PRODUCTS)
    )
    return classified.select(
        "id", "fate", F.col("lsn").alias("last_lsn"), *PRODUCT_ATTRIBUTES
    )


def cdc_column_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a column-level audit trail of changes to customer attributes."""
    return get_column_changes(
        StorefrontExport(spark, sf_dir).events("customers"), CUSTOMER_ATTRIBUTES
    )


def order_status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and duration statistics for each order status transition."""
    return summarize_status_transitions(
        StorefrontExport(spark, sf_dir).events("orders")
    ).withColumnRenamed("row_count", "order_count")


def cdc_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize source transactions across the five CDC topics."""
    return summarize_transactions(StorefrontExport(spark, sf_dir).all_events())


def transaction_replay_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the captured transactions into groups that can be replayed independently."""
    return find_replay_groups(StorefrontExport(spark, sf_dir).all_events())


def customer_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the accounts that ever shared an email, or a name and address."""
    return find_identity_clusters(StorefrontExport(spark, sf_dir).events("customers"))
