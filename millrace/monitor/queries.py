"""Predefined monitoring reports over a storefront export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.envelope import IMAGE_OPS, op_in
from millrace.monitor.sketches import profile_columns, find_hot_keys
from millrace.monitor.timing import (
    compute_lag_quantiles,
    summarize_late_arrivals,
    compute_volume_baseline,
)
from millrace.operators.frames import union_tables, union_all
from millrace.stage.transform import BUSINESS_TIME_COLUMN
from millrace.storefront import STOREFRONT, StorefrontExport

# Partition keys of the storefront's largest joins and windows.
MONITORED_KEYS = (
    ("order_items", "product_id"),
    ("orders", "customer_id"),
    ("products", "id"),
)


def capture_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail latency between commit and capture, per table and day."""
    return compute_lag_quantiles(StorefrontExport(spark, sf_dir).all_events())


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report late-arriving rows per business date, to help decide when a date can be treated as complete."""
    export = StorefrontExport(spark, sf_dir)
    dated_tables = (
        table.name
        for table in STOREFRONT.tables
        if BUSINESS_TIME_COLUMN in table.columns.names
    )
    return summarize_late_arrivals({name: export.events(name) for name in dated_tables})


def change_volume_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each topic's hourly volume against its baseline to detect outages and spikes."""
    return compute_volume_baseline(StorefrontExport(spark, sf_dir).all_events())


def approx_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls and estimate distinct values in every captured column, to help choose keys and partitions."""
    return union_tables(
        StorefrontExport(spark, sf_dir).all_events(),
        lambda events: profile_columns(
            events.filter(op_in(IMAGE_OPS)).select("after.*")
        ),
    )


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the hot product and customer keys in the change topics, with estimated event counts."""
    export = StorefrontExport(spark, sf_dir)
    return find_hot_keys(
        union_all(
            export.events(table).select(
                F.lit(f"{table}.{column}").alias("key_name"),
                F.col("after")[column].alias("key_value"),
            )
            for table, column in MONITORED_KEYS
        )
    )
