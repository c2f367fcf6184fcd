"""Test product co-purchase metrics against brute-force counts."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from millrace.serve.loyalty import bought_together
from millrace.storefront import STOREFRONT
from tests.support import event, make_events_df, values


def make_basket_events(spark, baskets):
    order_items = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    item_events = (
        event(n, "c", n, order_id=order, product_id=product)
        for n, (order, product) in enumerate(order_items)
    )
    return {
        "orders": make_events_df(
            spark, (event(order, "c", order) for order in range(len(baskets)))
        ),
        "order_items": make_events_df(
            spark, item_events, STOREFRONT.table("order_items")
        ),
    }


@pytest.mark.parametrize(
    "baskets",
    [[], [range(12), [40], [3, 3, None, 5], *([0, 1, n] for n in range(2, 30))]],
)
def test_counts_are_exact_for_skewed_products_and_sliced_baskets(spark, baskets):
    product_sets = [set(basket) - {None} for basket in baskets]
    order_counts = Counter(product for basket in product_sets for product in basket)
    pair_counts = Counter(
        pair for basket in product_sets for pair in permutations(basket, 2)
    )
    expected = []
    for product in sorted(order_counts):
        top_partners = sorted(
            (-count, partner)
            for (antecedent, partner), count in pair_counts.items()
            if antecedent == product
        )[:10]
        for rank, (_, partner) in enumerate(top_partners, 1):
            counts = (
                pair_counts[product, partner],
                order_counts[product],
                order_counts[partner],
            )
            confidence = counts[0] / counts[1]
            expected.append(
                (
                    product,
                    rank,
                    partner,
                    *counts,
                    confidence,
                    confidence * len(product_sets) / counts[2],
                )
            )
    result_df = bought_together(
        make_basket_events(spark, baskets), products_per_slice=4, pairs_per_task=20
    )
    assert values(result_df, *result_df.columns) == expected


def test_partition_count_scales_with_pair_count(spark):
    baskets = [range(start, start + 20) for start in range(0, 1000, 20)]
    result_df = bought_together(
        make_basket_events(spark, baskets), count=19, pairs_per_task=500
    )
    partition_sizes = values(result_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 19_000 and max(partition_sizes) <= 1000
