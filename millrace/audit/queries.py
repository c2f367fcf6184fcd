"""Predefined audit queries for a storefront export. Violations are reported rather than raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.audit import constraints, delivery, orders, reconcile
from millrace.operators.frames import union_tables, build_and_union
from millrace.plans.schema import SourceTable
from millrace.plans.spec import EVENT_DATE
from millrace.stage.transform import build_stage_rows
from millrace.storefront import CUSTOMERS, STOREFRONT, StorefrontExport


def table_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in each source table."""
    return reconcile.count_table_rows(StorefrontExport(spark, sf_dir).all_sources())


def reconcile_source_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each source table's row count with its topic's record count in the raw zone."""
    export = StorefrontExport(spark, sf_dir)
    return reconcile.reconcile_raw_counts(export.all_sources(), export.all_events())


def reconcile_row_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the state rebuilt from the change log with the source database, column by column."""
    export = StorefrontExport(spark, sf_dir)

    def reconcile_table(table: SourceTable) -> DataFrame:
        return reconcile.find_row_mismatches(
            export.source(table.name), export.events(table.name), table
        )

    return build_and_union(spark, reconcile_table, STOREFRONT.tables)


def cast_loss_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and sum the values that overflow the stage specs' decimal types and become null."""
    export = StorefrontExport(spark, sf_dir)
    specs = filter(reconcile.decimal_specs, export.all_stage_specs())
    return build_and_union(
        spark,
        lambda spec: reconcile.measure_cast_losses(export.events(spec.name), spec),
        specs,
    )


def event_date_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Before a load, count how many of each table's stage rows would have a non-null event date."""
    export = StorefrontExport(spark, sf_dir)
    n_dated = F.count(EVENT_DATE)
    return union_tables(
        {
            spec.name: build_stage_rows(export.events(spec.name), spec)
            for spec in export.all_stage_specs()
        },
        lambda df: df.agg(
            F.count("*").alias("row_count"),
            n_dated.alias("dated_count"),
            (n_dated > 0).alias("passed"),
        ),
    )


def check_primary_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find null and duplicate primary keys among create and snapshot events."""
    return constraints.primary_key_violations(
        STOREFRONT.tables, StorefrontExport(spark, sf_dir).all_events()
    )


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate email addresses among current customers."""
    (email_col,) = CUSTOMERS.unique
    dupes = constraints.unique_violations(
        CUSTOMERS, StorefrontExport(spark, sf_dir).events("customers"), email_col
    )
    return dupes.withColumnRenamed("row_count", "customer_count")


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the nulls in each required column of the captured rows."""
    return constraints.required_column_null_counts(
        STOREFRONT.tables, StorefrontExport(spark, sf_dir).all_events()
    )


def check_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find order and payment statuses that are not among the accepted values."""
    violations = constraints.accepted_values_violations(
        STOREFRONT.tables, StorefrontExport(spark, sf_dir).all_events()
    )
    return violations.drop("column_name").withColumnRenamed("value", "status")


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find current rows whose customer, order or product is missing or deleted."""
    return constraints.foreign_key_violations(
        STOREFRONT.tables, StorefrontExport(spark, sf_dir).all_events()
    )


def raw_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count raw records per table, date and operation, separating distinct changes from duplicates and resends."""
    return delivery.event_counts(StorefrontExport(spark, sf_dir).all_events())


def offset_gap_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offset ranges missing from the raw zone so that they can be replayed."""
    return delivery.find_offset_gaps(StorefrontExport(spark, sf_dir).all_events())


def cdc_lifecycle_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rows whose events form an invalid sequence or arrived out of order."""
    return delivery.find_lifecycle_violations(
        StorefrontExport(spark, sf_dir).all_events()
    )


def landing_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how far the raw zone lags behind the broker and how many messages were skipped."""
    export = StorefrontExport(spark, sf_dir)
    events_by_topic = {
        STOREFRONT.topic(name): events for name, events in export.all_events().items()
    }
    return delivery.compute_backlog(export.messages(), events_by_topic)


def purchase_price_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each new order line against its product's list price at the time of purchase."""
    export = StorefrontExport(spark, sf_dir)
    return orders.check_purchase_prices(
        export.events("order_items"), export.events("products")
    )


def order_payment_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each current order's total with its order lines and payments."""
    export = StorefrontExport(spark, sf_dir)
    return orders.reconcile_payments(
        export.events("orders"), export.events("order_items"), export.events("payments")
    )
