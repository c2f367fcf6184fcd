"""Predefined serving queries over a storefront export. Queries that write output use a new scratch lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.serve import sales
from millrace.serve.payment_risk import TRAIN, FailureModel, label_payments
from millrace.serve.stock import compute_daily_stock
from millrace.sources.lake import Lake
from millrace.storefront import StorefrontExport


def serve_order_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a denormalized fact table of order lines, partitioned by order date."""
    return sales.publish(
        Lake.scratch(spark, "serve"),
        "order_facts",
        StorefrontExport(spark, sf_dir).all_events(),
    )


def serve_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish daily sales by product category, using only the latest version of each order line."""
    return sales.publish(
        Lake.scratch(spark, "serve"),
        "daily_revenue",
        StorefrontExport(spark, sf_dir).all_events(),
    )


def serve_customer_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the order count, ordered total and paid total for each current customer."""
    return sales.publish(
        Lake.scratch(spark, "serve"),
        "customer_summary",
        StorefrontExport(spark, sf_dir).all_events(),
    )


def serve_customer_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish weekly retention and spend for customer cohorts, defined by the week of their first order."""
    return sales.publish(
        Lake.scratch(spark, "serve"),
        "customer_cohorts",
        StorefrontExport(spark, sf_dir).all_events(),
    )


def serve_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the top ten co-purchased products for each product, with confidence and lift."""
    return sales.publish(
        Lake.scratch(spark, "serve"),
        "bought_together",
        StorefrontExport(spark, sf_dir).all_events(),
    )


def serve_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top ten products by revenue for each week and category."""
    export = StorefrontExport(spark, sf_dir)
    return sales.rank_top_products(
        export.source("order_items"), export.source("orders"), export.source("products")
    )


def serve_daily_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild each category's end-of-day inventory, carrying unchanged products forward."""
    return compute_daily_stock(StorefrontExport(spark, sf_dir).events("products"))


def payment_failure_model(
    spark: SparkSession, sf_dir: str, test_start: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Train the failure model on settled payments for orders before ``test_start``, then score all payments."""
    export = StorefrontExport(spark, sf_dir)
    payments = label_payments(
        export.source("payments"), export.source("orders"), test_start
    )
    model = FailureModel.fit(payments.filter(F.col("split") == TRAIN))
    return model.score(payments).select(
        "payment_id", "failed", "split", "failure_probability"
    )
