"""The shop's sales tables. ``events`` maps table names to their change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.epoch import date_from_micros
from millrace.functions.money import line_amount, money_or_zero, money_sum
from millrace.operators.changes import Events, get_current_rows
from millrace.operators.joins import join_lookup
from millrace.serve.loyalty import bought_together, customer_cohorts
from millrace.shop.orders import get_latest_payments, not_cancelled, compute_paid_totals
from millrace.sources.lake import Lake


def _current(events: Events, table: str, key_alias: str, *fields: str) -> DataFrame:
    return get_current_rows(events[table], fields).withColumnRenamed("id", key_alias)


def _get_lines_with_category(events: Events) -> DataFrame:
    lines = _current(
        events,
        "order_items",
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        "price_at_purchase",
    )
    return join_lookup(
        lines, _current(events, "products", "product_id", "category"), "product_id"
    )


def _order_date() -> Column:
    return date_from_micros(F.col("created_at")).alias("order_date")


def order_facts(events: Events) -> DataFrame:
    """Return one row per current line of a current order, with order, customer, product and latest payment details.

    Orders are enriched first, so the much larger order line table is shuffled for only two joins.
    """
    payments = get_latest_payments(
        get_current_rows(events["payments"], ["order_id", "status"]), "status"
    )
    orders = _current(
        events, "orders", "order_id", "customer_id", "status", "created_at"
    )
    orders = orders.select(
        "order_id", _order_date(), F.col("status").alias("order_status"), "customer_id"
    )
    orders = orders.join(
        payments.withColumnRenamed("status", "payment_status"), "order_id", "left"
    )
    orders = join_lookup(
        orders, _current(events, "customers", "customer_id", "country"), "customer_id"
    )
    return join_lookup(
        _get_lines_with_category(events), orders, "order_id", "inner"
    ).select(
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        line_amount().alias("line_amount"),
        "order_date",
        "order_status",
        "customer_id",
        "country",
        "category",
        "payment_status",
    )


def daily_revenue(events: Events) -> DataFrame:
    """Aggregate orders, lines, units and revenue by order date and product category, excluding cancelled orders."""
    orders = _current(events, "orders", "order_id", "status", "created_at").filter(
        not_cancelled()
    )
    lines = join_lookup(
        _get_lines_with_category(events),
        orders.select("order_id", _order_date()),
        "order_id",
        "inner",
    )
    return lines.groupBy("order_date", "category").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count("*").alias("line_count"),
        F.zeroifnull(F.sum("quantity")).alias("units"),
        money_or_zero(F.sum(line_amount())).alias("revenue"),
    )


def customer_summary(events: Events) -> DataFrame:
    """Return each current customer's order count, first and last order dates, and ordered and paid totals."""
    orders = _current(
        events, "orders", "order_id", "customer_id", "status", "total", "created_at"
    )
    paid_totals = compute_paid_totals(
        get_current_rows(events["payments"], ["order_id", "status", "amount"])
    )
    order_stats = (
        orders.filter(not_cancelled())
        .join(paid_totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.min("created_at").alias("first_us"),
            F.max("created_at").alias("last_us"),
            F.sum("total").alias("ordered"),
            F.sum("paid_total").alias("paid"),
        )
    )
    return (
        _current(events, "customers", "customer_id", "country")
        .join(order_stats, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            F.zeroifnull("orders").alias("order_count"),
            date_from_micros(F.col("first_us")).alias("first_order_date"),
            date_from_micros(F.col("last_us")).alias("last_order_date"),
            money_or_zero("ordered").alias("ordered_total"),
            money_or_zero("paid").alias("paid_total"),
        )
    )


# Maps each serving table to its builder function and partition columns.
SERVING_TABLES = {
    "order_facts": (order_facts, ("order_date",)),
    "daily_revenue": (daily_revenue, ()),
    "customer_summary": (customer_summary, ()),
    "customer_cohorts": (customer_cohorts, ()),
    "bought_together": (bought_together, ()),
}


def publish(lake: Lake, table_name: str, events: Events) -> DataFrame:
    """Build a serving table from ``events``, overwrite the stored table and read it back."""
    build_table, partition_cols = SERVING_TABLES[table_name]
    return lake.table("serve", table_name).replace(build_table(events), partition_cols)


def rank_top_products(
    lines: DataFrame, orders: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each week and category, computed from source table rows.

    Spark applies the rank limit in every task before the shuffle, which avoids a full sort of large categories.
    """
    order_date = F.col("created_at").cast("date")
    order_weeks = orders.filter(not_cancelled() & order_date.isNotNull()).select(
        F.col("id").alias("order_id"),
        F.date_sub(order_date, F.weekday(order_date)).alias("week_start"),
    )
    weekly_sales = (
        lines.join(order_weeks, "order_id")
        .groupBy("week_start", "product_id")
        .agg(
            F.sum("quantity").alias("units"), money_sum(line_amount()).alias("revenue")
        )
        .join(
            products.select(F.col("id").alias("product_id"), "category", "name"),
            "product_id",
        )
    )
    revenue_window = Window.partitionBy("week_start", "category").orderBy(
        F.desc("revenue"), "product_id"
    )
    rank = F.row_number().over(revenue_window).alias("sales_rank")
    ranked = weekly_sales.select(
        "week_start", "category", rank, "product_id", "name", "units", "revenue"
    )
    return ranked.filter(F.col("sales_rank") <= top_n)
