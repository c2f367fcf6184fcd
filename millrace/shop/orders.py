"""Order line pricing, order totals and payments. Inputs use the source table schemas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.epoch import utc_literal
from millrace.functions.money import line_amount, money_or_zero, money_sum
from millrace.operators.latest import last_per_key

PAID = "paid"
FAILED = "failed"
CANCELLED = "cancelled"


def not_cancelled() -> Column:
    """Return a predicate for orders that count towards sales, including those with a null status."""
    return ~F.col("status").eqNullSafe(CANCELLED)


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price each order line at its product's list price. Lines with no matching product are dropped."""
    prices = products.select(
        F.col("id").alias("product_id"), F.col("price").alias("price_at_purchase")
    )
    priced = lines.drop("price_at_purchase").join(prices, "product_id")
    return priced.select(
        "id",
        "order_id",
        "product_id",
        "quantity",
        "price_at_purchase",
        line_amount().alias("line_amount"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate order lines into a ``line_count`` and ``total`` per ``order_id``."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        money_or_zero(F.sum(line_amount())).alias("total"),
    )


def with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recompute each order's total from its lines and set ``changed`` where it differs from the stored total."""
    totals = order_totals(lines).withColumnRenamed("order_id", "id")
    total = money_or_zero("total")
    return (
        orders.withColumnRenamed("total", "booked")
        .join(totals, "id", "left")
        .select(
            *(name for name in orders.columns if name != "total"),
            total.alias("total"),
            F.zeroifnull("line_count").alias("line_count"),
            (~total.eqNullSafe(F.col("booked"))).alias("changed"),
        )
    )


def compute_paid_totals(payments: DataFrame) -> DataFrame:
    """Sum successful payments into a ``paid_total`` per ``order_id``."""
    return (
        payments.filter(F.col("status") == PAID)
        .groupBy("order_id")
        .agg(money_sum("amount").alias("paid_total"))
    )


def get_latest_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest payment attempt (highest id) for each ``order_id``."""
    return last_per_key(payments, ["order_id"], ["id"], columns)


def build_payments(orders: DataFrame, outcomes: DataFrame, now: datetime) -> DataFrame:
    """Build one payment for the total of each order with an outcome. ``paid_at`` is null unless the status is paid."""
    amounts = orders.select(
        F.col("id").alias("order_id"), F.col("total").alias("amount")
    )
    paid_at = F.when(F.col("status") == PAID, utc_literal(now))
    return amounts.join(outcomes, "order_id").select(
        "order_id", "payment_method", "status", "amount", paid_at.alias("paid_at")
    )
