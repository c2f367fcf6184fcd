"""Customer loyalty analytics: weekly cohort retention and market basket analysis."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.epoch import date_from_micros
from millrace.functions.money import money_or_zero
from millrace.operators.changes import Events, get_current_rows
from millrace.operators.frames import union_all
from millrace.operators.joins import join_lookup
from millrace.session import materialize, new_scratch_path
from millrace.shop.orders import not_cancelled

PRODUCTS_PER_SLICE = 256
PAIRS_PER_TASK = 1_000_000


def customer_cohorts(events: Events) -> DataFrame:
    """Compute weekly retention and order value for customer cohorts, defined by the week of their first order.

    Excludes cancelled orders and those with a null customer or timestamp. Weeks start on Monday, in UTC.
    """
    orders = get_current_rows(
        events["orders"], ["customer_id", "status", "total", "created_at"]
    )
    order_date = date_from_micros(F.col("created_at"))
    # Pre-aggregate so both windows process one row per week, however many orders a customer or cohort has.
    weekly_orders = (
        orders.filter(not_cancelled())
        .dropna(subset=["customer_id", "created_at"])
        .groupBy(
            "customer_id", F.date_sub(order_date, F.weekday(order_date)).alias("week")
        )
        .agg(F.count("*").alias("orders"), F.sum("total").alias("total"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = weekly_orders.groupBy(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
    ).agg(
        F.count("*").alias("active_customers"),
        F.sum("orders").alias("order_count"),
        money_or_zero(F.sum("total")).alias("ordered_total"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    retention = (F.col("active_customers") / cohort_size).alias("retention")
    return cohorts.select(
        *("cohort_week", "week_no", cohort_size.alias("cohort_size")),
        *("active_customers", retention, "order_count", "ordered_total"),
    )


def bought_together(
    events: Events,
    count: int = 10,
    products_per_slice: int = PRODUCTS_PER_SLICE,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Return the top ``count`` co-purchased products for each product, with confidence and lift.

    Products are ranked by shared orders, with ties broken by lowest id. A basket is the set of distinct products
    on an order's current lines. Cancelled orders are excluded.

    Exact counts require every product pair in a basket, and pairs far outnumber lines, so the task count scales
    with the pair count. Each task processes about ``pairs_per_task`` pairs. This setting does not affect the result.
    """
    orders = (
        get_current_rows(events["orders"], ["status"])
        .filter(not_cancelled())
        .select(F.col("id").alias("order_id"))
    )
    lines = (
        get_current_rows(events["order_items"], ["order_id", "product_id"])
        .drop("id")
        .dropna()
    )
    spark = lines.sparkSession
    baskets = materialize(
        join_lookup(lines, orders, "order_id", "left_semi").distinct(),
        new_scratch_path(spark, "baskets"),
    )
    basket_sizes = baskets.groupBy("order_id").agg(F.count("*").alias("size"))
    baskets_with_size = materialize(
        join_lookup(baskets, basket_sizes, "order_id"),
        new_scratch_path(spark, "sized-baskets"),
    )
    product_stats = baskets_with_size.groupBy("product_id").agg(
        F.count("*").alias("orders"), F.sum("size").alias("pairs")
    )
    product_stats = materialize(product_stats, new_scratch_path(spark, "popularity"))

    rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "partner_id")
    )
    top_pairs = union_all(
        pair_counts.withColumn("partner_rank", rank).filter(
            F.col("partner_rank") <= count
        )
        for pair_counts in _count_shared_orders(
            baskets_with_size, product_stats, products_per_slice, pairs_per_task
        )
    )
    for side in ("product", "partner"):
        top_pairs = join_lookup(
            top_pairs,
            product_stats.drop("pairs").toDF(f"{side}_id", f"{side}_orders"),
            f"{side}_id",
        )
    confidence = F.col("shared_orders") / F.col("product_orders")
    return top_pairs.select(
        *(
            "product_id",
            "partner_rank",
            "partner_id",
            "shared_orders",
            "product_orders",
            "partner_orders",
        ),
        confidence.alias("confidence"),
        (confidence * basket_sizes.count() / F.col("partner_orders")).alias("lift"),
    )


def _count_shared_orders(
    baskets: DataFrame,
    product_stats: DataFrame,
    products_per_slice: int,
    pairs_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Count ``shared_orders`` per product pair, returning separate DataFrames for non-skewed and skewed products.

    Partners are collected into one array per basket slice and repartitioned by product, so pairs can be counted
    and ranked without shuffling the exploded rows. Skewed products, which exceed ``pairs_per_task``, are salted
    across several tasks and their partial counts are summed.
    """
    slice_count = F.ceil(F.col("size") / products_per_slice)
    slices = baskets.groupBy(
        "order_id", F.pmod(F.xxhash64("product_id"), slice_count).alias("slice")
    )
    slices = slices.agg(F.collect_list("product_id").alias("partners"))
    products = baskets.select(
        "order_id",
        "product_id",
        F.explode(F.sequence(F.lit(0), slice_count - 1)).alias("slice"),
    )

    def count_pairs(
        df: DataFrame, pair_count: int | None, *salt_cols: Column
    ) -> DataFrame:
        num_partitions = max(
            math.ceil((pair_count or 0) / pairs_per_task),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        partner_lists = df.join(slices, ["order_id", "slice"]).repartition(
            num_partitions, "product_id", *salt_cols
        )
        pairs = partner_lists.select(
            "product_id", F.explode("partners").alias("partner_id")
        )
        pairs = pairs.filter(F.col("product_id") != F.col("partner_id"))
        return pairs.groupBy("product_id", "partner_id").agg(
            F.count("*").alias("shared_orders")
        )

    fits_one_task = F.col("pairs") <= pairs_per_task
    non_skewed_count, skewed_count = product_stats.agg(
        *(
            F.sum(F.when(cond, F.col("pairs")))
            for cond in (fits_one_task, ~fits_one_task)
        )
    ).first()
    # Safe to broadcast: each skewed product fills at least one task, so there are fewer of them than tasks.
    skewed_products = F.broadcast(product_stats.filter(~fits_one_task))
    salt = F.pmod(
        F.xxhash64("order_id", "slice"), F.ceil(F.col("pairs") / pairs_per_task)
    )
    return (
        count_pairs(
            products.join(skewed_products, "product_id", "left_anti"), non_skewed_count
        ),
        count_pairs(products.join(skewed_products, "product_id"), skewed_count, salt),
    )
