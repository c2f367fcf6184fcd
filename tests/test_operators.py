"""Test generic operators against native windows and brute-force searches, and check partition balance under skew."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators.components import group_linked_nodes
from millrace.operators.frames import evaluate_once, create_local_df
from millrace.operators.joins import join_partitioned, join_lookup
from millrace.operators.latest import take_first_distinct, first_per_key, last_per_key
from millrace.operators.sequences import MAX_SEGMENTS, SegmentedWindow
from tests.brute_force import find_connected_components
from tests.support import get_executed_plan, to_multiset, settings, values


@pytest.fixture(scope="module")
def skewed(spark):
    """Build 3,000 rows plus duplicates. Keys 1 and null each hold about a third; key 1 has a constant ``a``."""
    rng = random.Random(0)
    rows = []
    for b in range(3000):
        key = rng.choice([1, None, rng.randrange(2, 300)])
        a = 7 if key == 1 else rng.choice([None, rng.randrange(-50, 50)])
        rows.append((key, a, b, rng.choice([None] * 30 + [rng.randrange(10_000)])))
    return create_local_df(
        spark, rows + rng.choices(rows, k=300), "k long, a long, b int, v long"
    )


@pytest.mark.parametrize("key", [["k"], []])
@pytest.mark.parametrize("segments", [1, 40, 150])
def test_segmented_window_matches_native_window(skewed, key, segments):
    segmented_window = SegmentedWindow.fit(skewed, key, ["a", "b"], segments)
    value = F.col("v")
    assert bool(segmented_window.cuts) == (segments > 1)
    actual_df = segmented_window.scan(
        skewed,
        previous=segmented_window.previous(value),
        following=segmented_window.following("b"),
        highest=segmented_window.highest_before(value),
        number=segmented_window.running_count(),
        filled=segmented_window.running_count(value.isNotNull()),
    ).withColumn("following", F.col("following.b"))
    window = Window.partitionBy(*key).orderBy("a", "b")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.distinct().select(
        "*",
        F.last(value, True).over(preceding_window),
        F.lead("b").over(window),
        F.max(value).over(preceding_window),
        F.row_number().over(window),
        F.count(value).over(window),
    )
    assert to_multiset(
        actual_df.drop(segmented_window.segment_column).toArrow()
    ) == to_multiset(expected_df.toArrow())


def test_hot_keys_are_split_into_small_window_partitions(skewed):
    segmented_window = SegmentedWindow.fit(skewed, ["k"], ["a", "b"], segments=60)
    sizes = values(
        segmented_window.scan(skewed)
        .groupBy("k", segmented_window.segment_column)
        .count(),
        "count",
    )
    assert sum(sizes) == 3000
    assert max(sizes) < 3000 / 20


def test_segmented_window_can_be_planned_at_max_segments(spark):
    df = spark.range(200_000)
    segmented_window = SegmentedWindow.fit(df, [], ["id"], segments=10 * MAX_SEGMENTS)
    assert len(segmented_window.cuts) == pytest.approx(MAX_SEGMENTS, rel=0.05)
    numbered_df = segmented_window.scan(df, n=segmented_window.running_count())
    assert numbered_df.filter(F.col("n") == F.col("id") + 1).count() == 200_000


def test_heavily_duplicated_rows_are_deduplicated_before_window(spark):
    df = spark.range(3000).select(
        F.lit(1).alias("k"), F.least("id", F.lit(2000)).alias("a")
    )
    segmented_window = SegmentedWindow.fit(df, ["k"], ["a"])
    assert segmented_window.has_hot_copies
    assert values(
        segmented_window.scan(df, n=segmented_window.running_count()), "a", "n"
    ) == [(a, a + 1) for a in range(2001)]


def test_first_and_last_per_key_sort_nulls_first(spark):
    df = create_local_df(
        spark,
        [(1, None, "unknown"), (1, -5, "old"), (1, 3, None)],
        "k int, lsn int, v string",
    )
    assert values(first_per_key(df, ["k"], ["lsn"], ["v"]), "v") == ["unknown"]
    assert values(last_per_key(df, ["k"], ["lsn"], ["lsn", "v"]), "lsn", "v") == [
        (3, None)
    ]


def test_take_first_distinct_handles_many_leading_duplicates(spark):
    df = create_local_df(
        spark, [(0, 1)] * 40 + [(0, 2)] * 40 + [(1, 0), (1, 5), (2, 0)], "p int, o long"
    )
    assert values(take_first_distinct(df, ["p", "o"], 3), "p", "o") == [
        (0, 1),
        (0, 2),
        (1, 0),
    ]
    assert take_first_distinct(df, ["p", "o"], 9).count() == 5


def test_join_lookup_on_aggregate_enables_aqe_skew_join(spark):
    df = spark.range(90_000, numPartitions=6).withColumn(
        "k", F.least("id", F.lit(45_000))
    )
    df = df.withColumn("payload", F.sha2(F.col("id").cast("string"), 256))
    lookup_df = spark.range(100_000).groupBy((F.col("id") % 50_000).alias("k")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" not in get_executed_plan(
            df.join(lookup_df, "k", "left").agg(F.max("payload"), F.sum("count"))
        )
        assert "skew=true" in get_executed_plan(
            join_lookup(df, lookup_df, "k").agg(F.max("payload"), F.sum("count"))
        )


def test_evaluate_once_prevents_recomputation_in_filter(spark):
    df = evaluate_once(
        spark.range(9), digest=F.sha1(F.col("id").cast("string"))
    ).filter("digest > 'a'")
    assert get_executed_plan(df).count("sha1(") == 1


def test_connected_components_are_exact_for_long_chains_and_high_degree_hub(spark):
    rng = random.Random(0)
    chain_edges = [
        *pairwise(range(1500)),
        *pairwise(rng.sample(range(2000, 2**62), 1500)),
    ]
    random_edges = [
        (-rng.randrange(1, 900), -rng.randrange(1, 900)) for _ in range(1000)
    ]
    memberships = [
        (node, link)
        for link, edge in enumerate(chain_edges + random_edges)
        for node in edge
    ]
    memberships += [(node, -1) for node in range(-4000, -2000)] + [
        (-9000, None),
        (-9001, None),
    ]
    components_df = group_linked_nodes(
        create_local_df(spark, memberships, "node long, link long")
    )
    assert to_multiset(components_df.toArrow()) == find_connected_components(
        memberships
    )


def test_join_partitioned_matches_left_join_and_bounds_partition_size(spark):
    df = spark.range(4000).select(F.nullif("id", F.lit(0)).alias("id"))
    lookup_dfs = [
        spark.range(0, 4000, step).withColumn(f"by_{step}", F.col("id") / step)
        for step in (2, 3)
    ]
    joined_df = join_partitioned(df, lookup_dfs, "id", 4000, keys_per_task=200)
    expected_df = df.join(lookup_dfs[0], "id", "left").join(lookup_dfs[1], "id", "left")
    assert values(joined_df, *joined_df.columns) == values(
        expected_df, *expected_df.columns
    )
    assert max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 300
