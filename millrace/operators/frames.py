"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import Item, run_concurrently


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow embeds them in the plan and avoids Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by column name. With ``fill_missing``, fill missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def build_and_union(
    spark: SparkSession, build: Callable[[Item], DataFrame], items: Iterable[Item]
) -> DataFrame:
    """Union ``build(item)`` for all items. The calls run concurrently because they mostly wait on the JVM."""
    return union_all(run_concurrently(spark, build, items))


def union_tables(
    tables: Mapping[str, DataFrame],
    project: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Map the tables to a common schema with ``project`` and union them with a leading ``table_name`` column."""
    spark = next(iter(tables.values())).sparkSession
    return build_and_union(
        spark,
        lambda name: project(tables[name]).select(F.lit(name).alias("table_name"), "*"),
        tables,
    )


def aggregate_to_rows(
    df: DataFrame, agg_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in ``agg_specs`` in one scan and return one row per spec.

    The specs must have the same keys, which become the column names. Empty input still produces one row per spec.
    """
    structs = [
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in agg_specs
    ]
    return df.agg(F.array(*structs).alias("reports")).select(F.inline("reports"))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that downstream filters do not recompute them.

    The optimizer inlines a projected expression into each filter that uses it, but never a generator's output.
    """
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline_outer(F.array(values)))
