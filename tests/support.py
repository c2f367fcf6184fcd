"""Helpers for building test data and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.envelope import MESSAGE_SCHEMA, event_schema
from millrace.plans.schema import SourceTable
from millrace.session import required_setting
from millrace.storefront import ORDERS, STOREFRONT

DAY_US = 86_400_000_000
ORDERS_TOPIC = STOREFRONT.topic("orders")


class Interrupted(Exception):
    """Raised to simulate a crash at a specific point."""


def inject_failure(patch, target, method_name, predicate):
    """Patch a method of ``target`` to raise ``Interrupted`` instead of running when ``predicate(*args)`` is true."""
    original = getattr(target, method_name)

    def wrapper(*args, **kwargs):
        if predicate(*args):
            raise Interrupted
        return original(*args, **kwargs)

    patch.setattr(target, method_name, wrapper)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def event(
    offset: int,
    op: str,
    row_id: int | None,
    lsn: int | None = None,
    ts_ms: int = 0,
    **fields: object,
) -> dict:
    """Build a raw-zone CDC event for partition 0. The LSN defaults to the offset."""
    return {
        "log_partition": 0,
        "log_offset": offset,
        "before" if op == "d" else "after": {"id": row_id, **fields},
        "source": {"lsn": offset if lsn is None else lsn, "ts_ms": ts_ms},
        "op": op,
        "ts_ms": ts_ms,
    }


def make_events_df(
    spark: SparkSession, events: Iterable[Mapping], table: SourceTable = ORDERS
) -> DataFrame:
    schema = event_schema(table.image)
    return spark.createDataFrame(make_arrow_table(events, schema), schema)


def make_message(
    offset: int,
    value: Mapping | str | None,
    topic: str = ORDERS_TOPIC,
    partition: int = 0,
) -> dict:
    return {
        "topic": topic,
        "log_partition": partition,
        "log_offset": offset,
        "broker_time": datetime(2025, 4, 1),
        "msg_value": json.dumps(value) if isinstance(value, Mapping) else value,
    }


def make_messages_df(spark: SparkSession, messages: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(messages, MESSAGE_SCHEMA), MESSAGE_SCHEMA
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(directory: str, pattern: str = "*.parquet") -> set[Path]:
    return {
        path
        for path in Path(directory.removeprefix("file:")).rglob(pattern)
        if not path.name.startswith(".")
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in changed.items():
            stack.enter_context(required_setting(spark, key, value))
        yield


def database(export_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet dataset in a storefront export."""
    connection = duckdb.connect()
    for path in export_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def to_multiset(table: pa.Table) -> Counter:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(f"{value:.10g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (dict(actual_rows - expected_rows), dict(expected_rows - actual_rows)) == (
        {},
        {},
    )
