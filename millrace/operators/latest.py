"""Select first, last and top-k rows without sorting an entire table or group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Each top-k pass overfetches by this factor to allow for duplicates.
_DUPLICATE_OVERFETCH_FACTOR = 2


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return each key with the ``keep`` columns of its last row by ``order``. Nulls sort first.

    Partial aggregation lets each task reduce a hot key to one row before the shuffle.
    """
    return _select_row_per_key(df, F.max_by, key, order, keep)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the first row per key; otherwise identical to :func:`last_per_key`."""
    return _select_row_per_key(df, F.min_by, key, order, keep)


def _select_row_per_key(
    df: DataFrame,
    agg_func: Callable[[Column, Column], Column],
    key: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    aggregated = df.groupBy(*key).agg(
        agg_func(F.struct(*keep), F.struct(*order)).alias("picked")
    )
    return aggregated.select(*key, "picked.*")


def take_first_distinct(df: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return one row for each of the ``limit`` smallest distinct values of the non-null ``order`` columns.

    Top-k passes find the cutoff value, so the full table is never shuffled.
    One pass is enough unless the smallest values have many duplicates.
    """
    sort_keys = df.select(*order)
    fetch_size = limit * _DUPLICATE_OVERFETCH_FACTOR

    def is_at_or_before(cutoff: Row) -> Column:
        bound = [
            F.lit(cutoff[field.name]).cast(field.dataType).alias(field.name)
            for field in sort_keys.schema
        ]
        # The second predicate is implied by the first, but it can be pushed down to the file scan.
        return (F.struct(*order) <= F.struct(*bound)) & (F.col(order[0]) <= cutoff[0])

    distinct_keys: list[Row] = []
    while len(distinct_keys) < limit:
        remaining = (
            sort_keys.filter(~is_at_or_before(distinct_keys[-1]))
            if distinct_keys
            else sort_keys
        )
        fetched = remaining.orderBy(*order).take(fetch_size)
        distinct_keys.extend(dict.fromkeys(fetched))
        if len(fetched) < fetch_size:
            break
    if not distinct_keys:
        return df.limit(0)
    return df.filter(is_at_or_before(distinct_keys[:limit][-1])).dropDuplicates(
        list(order)
    )
