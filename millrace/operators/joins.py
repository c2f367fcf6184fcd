"""Joins between large DataFrames and smaller lookup tables or key sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEYS_PER_TASK = 500_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to ``lookup_df``, which has one row per key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if its runtime size allows, and otherwise splits
    the skewed partitions of ``df``. Skew splitting requires a shuffle directly before the join on both sides,
    but an aggregate by ``key`` would reuse its existing partitioning. Wrapping the join key in an identity
    expression forces that shuffle for ``lookup_df``.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    return df.join(
        lookup_df.withColumns({name: F.greatest(name, name) for name in key_cols}),
        key_cols,
        how,
    )


def join_partitioned(
    df: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    key: str,
    key_count: int,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Left-join ``lookup_dfs`` to ``df``, where each input has about one row per key and up to ``key_count`` keys.

    AQE plans by compressed size, so millions of narrow rows can end up in a single task's sort or in a broadcast.
    This join derives the partition count from the number of keys instead.
    """
    num_partitions = key_count // keys_per_task + 1
    joined = df.repartition(num_partitions, key)
    for lookup_df in lookup_dfs:
        partitioned = (
            lookup_df.repartition(num_partitions, key)
            .withColumnRenamed(key, "_detail_key")
            .hint("merge")
        )
        joined = joined.join(
            partitioned, F.col(key) == F.col("_detail_key"), "left"
        ).drop("_detail_key")
    return joined


def filter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``history`` whose ``key`` occurs in ``batch``, using a null-safe semi join.

    The batch's min/max range for the first key column, or its first field if it is a struct, is pushed down to the
    scan. Cache or materialize the batch so that Spark knows its size and can broadcast it if it is small enough,
    which avoids shuffling the history.
    """
    first_key = F.col(key[0])
    if isinstance(first_key_type := batch.schema[key[0]].dataType, StructType):
        first_key = first_key[first_key_type.names[0]]
    low, high = batch.agg(F.min(first_key), F.max(first_key)).first()
    return _join_on_key(
        history.filter(first_key.between(low, high) | first_key.isNull()),
        batch,
        key,
        "left_semi",
    )


def without_keys_of(
    batch: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join ``batch`` against ``history`` on ``key``, at a cost comparable to :func:`filter_by_batch_keys`."""
    return _join_on_key(
        batch, filter_by_batch_keys(history, batch, key), key, "left_anti"
    )


def _join_on_key(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key``, treating nulls as equal.

    Non-nullable columns use plain equality, because null-safe equality stops Spark from reusing existing partitioning.
    """

    def build_condition(name: str) -> Column:
        left, right = F.col(name), F.col(f"_other_{name}")
        return (
            left.eqNullSafe(right) if left_df.schema[name].nullable else left == right
        )

    right_keys = right_df.select(*(F.col(name).alias(f"_other_{name}") for name in key))
    return left_df.join(right_keys, list(map(build_condition, key)), how)
