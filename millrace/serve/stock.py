"""End-of-day inventory derived from the product change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.envelope import DELETE, LOG_ORDER
from millrace.functions.epoch import date_from_millis
from millrace.functions.money import MONEY_TOTAL
from millrace.operators.changes import row_changes
from millrace.operators.latest import last_per_key

_FIELDS = ("category", "price", "stock_quantity")
_MEASURES = ("product_count", "out_of_stock_count", "units", "stock_value")


def compute_daily_stock(product_events: DataFrame) -> DataFrame:
    """Compute end-of-day product count, out-of-stock count, units and stock value per category on days with changes.

    To avoid a row per product per day, each daily change emits a negative delta for the product's old state and
    a positive delta for its new state. Running sums of the deltas per category give the stock levels. Each window
    partition holds at most one row per day, however often a product changes.
    """
    changes = row_changes(product_events, _FIELDS).withColumn(
        "day", date_from_millis(F.col("commit_ms"))
    )
    changes = changes.filter(F.col("day").isNotNull())
    latest_per_day = last_per_key(
        changes, ["id", "day"], LOG_ORDER, [*LOG_ORDER, "op", *_FIELDS]
    )

    # Log order takes precedence over commit date: an older change with a later date is ignored.
    product_window = Window.partitionBy("id").orderBy("day")
    states = latest_per_day.select(
        "id",
        "day",
        F.max(F.struct(*LOG_ORDER, "op", *_FIELDS)).over(product_window).alias("new"),
    )
    states = states.withColumn("old", F.lag("new").over(product_window))
    deltas = states.select(
        "day",
        F.inline(
            F.array(_stock_delta(F.col("new"), 1), _stock_delta(F.col("old"), -1))
        ),
    )
    daily_deltas = (
        deltas.filter("listed")
        .groupBy("category", "day")
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )

    category_window = Window.partitionBy("category").orderBy("day")
    stock_levels = daily_deltas.select(
        "category",
        "day",
        F.lead("day").over(category_window).alias("next_day"),
        *(F.sum(name).over(category_window).alias(name) for name in _MEASURES),
    ).withColumn("calendar", changes.agg(F.collect_set("day")).scalar())
    effective_dates = F.filter(
        "calendar",
        lambda day: (day >= F.col("day"))
        & F.coalesce(day < F.col("next_day"), F.lit(True)),
    )
    return (
        stock_levels.filter(F.col("product_count") > 0)
        .select(F.explode(effective_dates).alias("stock_date"), "category", *_MEASURES)
        .withColumn("stock_value", F.col("stock_value").cast(MONEY_TOTAL))
    )


def _stock_delta(state: Column, sign: int) -> Column:
    quantity = state["stock_quantity"]
    return F.struct(
        (state["op"] != DELETE).alias("listed"),
        state["category"].alias("category"),
        F.lit(sign).alias("product_count"),
        F.when(quantity <= 0, sign).otherwise(0).alias("out_of_stock_count"),
        (F.zeroifnull(quantity).cast("bigint") * sign).alias("units"),
        (F.zeroifnull(quantity * state["price"]) * sign).alias("stock_value"),
    )
