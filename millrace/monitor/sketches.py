"""Single-pass profiling with fixed-size sketches. Only the sketches are shuffled, never the raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.frames import aggregate_to_rows

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# With 50 counters per possible hot key, the count error stays below 10% of the threshold.
_COUNTERS_PER_HOT_KEY = 50


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column."""

    def build_metrics(name: str) -> dict[str, Column]:
        column = df[name]
        # Hash first so that the sketch supports every data type and counts empty strings, which it otherwise skips.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _HLL_PRECISION
        )
        return {
            "column_name": F.lit(name),
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(column),
            "distinct_estimate": F.least(
                F.hll_sketch_estimate(sketch), F.count(column)
            ),
        }

    return aggregate_to_rows(df, [build_metrics(name) for name in df.columns])


def find_hot_keys(keys: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find each ``key_value`` that accounts for at least ``min_share`` of the non-null rows for its ``key_name``.

    Regardless of input order, there are no false negatives, and no value below 80% of ``min_share`` is reported.
    """
    k = math.ceil(1.5 / min_share)
    num_counters = math.ceil(_COUNTERS_PER_HOT_KEY / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("key_value"), F.lit(k), F.lit(num_counters)
    )
    grouped = keys.filter(F.col("key_value").isNotNull()).groupBy("key_name")
    candidates = grouped.agg(
        F.count("*").alias("total_count"), top_k.alias("top")
    ).select("*", F.inline("top"))
    return candidates.filter(
        F.col("count") >= 0.9 * min_share * F.col("total_count")
    ).select(
        "key_name",
        F.col("item").alias("key_value"),
        "total_count",
        F.col("count").alias("count_estimate"),
    )
