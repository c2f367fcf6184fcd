"""Jobs that apply the shop's business rules to a storefront export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.envelope import CREATE, LOG_ORDER, POSITION
from millrace.shop import inserts, orders
from millrace.storefront import EXPORT_TIME, PRODUCTS, StorefrontExport


def price_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price every order line at its product's current list price."""
    export = StorefrontExport(spark, sf_dir)
    return orders.price_lines(export.source("order_items"), export.source("products"))


def order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate order lines into a line count and total per order."""
    return orders.order_totals(StorefrontExport(spark, sf_dir).source("order_items"))


def apply_order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute each order's total and flag orders whose stored total differs."""
    export = StorefrontExport(spark, sf_dir)
    return orders.with_totals(export.source("orders"), export.source("order_items"))


def derive_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one payment per order from its computed total and the outcome of its latest payment attempt."""
    outcomes = orders.get_latest_payments(
        StorefrontExport(spark, sf_dir).source("payments"), "payment_method", "status"
    )
    return orders.build_payments(
        apply_order_totals(spark, sf_dir), outcomes, EXPORT_TIME
    )


def apply_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill in the default stock quantity and creation time for product inserts that omit them."""
    rows = inserts.parse_inserts_with_defaults(
        StorefrontExport(spark, sf_dir).table_messages("products"),
        PRODUCTS,
        EXPORT_TIME,
    )
    return rows.withColumns(
        {
            "stock_defaulted": F.array_contains("defaulted", "stock_quantity"),
            "created_defaulted": F.array_contains("defaulted", "created_at"),
        }
    ).drop("defaulted")


def assign_serial_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign ids to captured order line inserts in log order, starting after the source table's maximum id."""
    export = StorefrontExport(spark, sf_dir)
    create_events = export.events("order_items").filter(F.col("op") == CREATE)
    lines = create_events.select(
        "source.lsn", *POSITION, "after.order_id", "after.product_id"
    )
    return inserts.with_serial_ids(
        lines, LOG_ORDER, export.source("order_items").select("id")
    ).drop("lsn")
