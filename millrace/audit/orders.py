"""Reconcile prices, order totals and payments across topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.envelope import CREATE, LOG_ORDER, POSITION
from millrace.functions.money import money_or_zero
from millrace.operators.changes import get_current_rows
from millrace.operators.latest import first_per_key
from millrace.shape.history import join_as_of
from millrace.shop.orders import order_totals, compute_paid_totals


def check_purchase_prices(
    line_events: DataFrame, product_events: DataFrame
) -> DataFrame:
    """Compare each new order line's purchase price with the product's list price as of that log position."""
    fields = ["product_id", "price_at_purchase"]
    inserts = line_events.filter(F.col("op") == CREATE).select(
        "after.*", "source.lsn", *POSITION
    )
    lines = first_per_key(
        inserts.dropna(subset=["id", "lsn"]), ["id"], LOG_ORDER, [*fields, *LOG_ORDER]
    )
    prices_match = F.col("price_at_purchase") == F.col("price")
    return join_as_of(
        lines, "product_id", product_events, ["price"], like=inserts
    ).select(
        "id",
        *fields,
        F.col("price").alias("list_price"),
        F.when(prices_match, "match")
        .when(~prices_match, "mismatch")
        .otherwise("unknown")
        .alias("verdict"),
    )


def reconcile_payments(
    order_events: DataFrame, line_events: DataFrame, payment_events: DataFrame
) -> DataFrame:
    """Compare each current order's total with its line total and paid total, and classify the result."""
    line_totals = order_totals(
        get_current_rows(line_events, ["order_id", "quantity", "price_at_purchase"])
    )
    paid_totals = compute_paid_totals(
        get_current_rows(payment_events, ["order_id", "status", "amount"])
    )
    orders = get_current_rows(order_events, ["status", "total"]).withColumnRenamed(
        "id", "order_id"
    )
    total = F.col("total")
    line_total = money_or_zero("line_total")
    paid_total = money_or_zero("paid_total")
    finding = (
        F.when(total.isNull(), "no_total")
        .when(total != line_total, "total_mismatch")
        .when(paid_total == total, "settled")
        .when(paid_total == 0, "unpaid")
        .when(paid_total < total, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.join(
            line_totals.select("order_id", F.col("total").alias("line_total")),
            "order_id",
            "left",
        )
        .join(paid_totals, "order_id", "left")
        .select(
            "order_id",
            "status",
            total,
            line_total.alias("line_total"),
            paid_total.alias("paid_total"),
            finding.alias("finding"),
        )
    )
