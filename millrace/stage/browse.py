"""Reading, previewing and profiling stage tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.frames import create_empty_df, union_tables
from millrace.plans.spec import EVENT_DATE, EVENT_DATE_SOURCE, TableSpec
from millrace.sources.tables import quoted

PROFILE_SCHEMA = (
    "table_name string, schema_text string, row_count bigint, date_count bigint, undated_count bigint, "
    "first_date date, last_date date, file_count bigint"
)


def read_stage_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet stage table from its root path, for callers without catalog access."""
    rows = spark.read.parquet(path)
    # Spark cannot infer the partition column's type when all event dates are null.
    return (
        rows.withColumn(EVENT_DATE, F.col(EVENT_DATE).cast("date"))
        if EVENT_DATE in rows.columns
        else rows
    )


def reorder_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in spec order, followed by the date columns.

    Stored order can differ because Spark moves partition columns to the end.
    """
    column_names = dict.fromkeys(
        (*(column.name for column in spec.columns), EVENT_DATE, EVENT_DATE_SOURCE)
    )
    return rows.select(*(quoted(name) for name in column_names if name in rows.columns))


def filter_date_range(rows: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter rows to an inclusive event date range. Partition pruning skips files for other dates."""
    return rows.filter(F.col(EVENT_DATE).between(start_date, end_date))


def preview(
    rows: DataFrame, limit: int = 5, order_by: Sequence[str] = ("id",)
) -> DataFrame:
    """Return a deterministic preview, sorted by ``order_by`` and then all other columns, nulls last."""
    sort_columns = dict.fromkeys(
        name for name in (*order_by, *rows.columns) if name in rows.columns
    )
    return rows.orderBy(
        *(F.asc_nulls_last(quoted(name)) for name in sort_columns)
    ).limit(limit)


def event_date_or_null(rows: DataFrame) -> Column:
    """Return the event date column, or a null date literal if the column is missing."""
    return F.col(EVENT_DATE) if EVENT_DATE in rows.columns else F.lit(None).cast("date")


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stored table's schema, row count, date statistics and data file count.

    Each table is scanned once, without reading any data columns.
    """
    return (
        union_tables(tables, _profile_table)
        if tables
        else create_empty_df(spark, PROFILE_SCHEMA)
    )


def _profile_table(rows: DataFrame) -> DataFrame:
    file_dates = rows.select(
        event_date_or_null(rows).alias("day"), F.input_file_name().alias("file")
    )
    return (
        file_dates.groupBy("day", "file")
        .count()
        .agg(
            F.lit(
                ", ".join(
                    f"{name} {data_type}" for name, data_type in sorted(rows.dtypes)
                )
            ).alias("schema_text"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.count_distinct("day").alias("date_count"),
            F.zeroifnull(F.sum(F.when(F.col("day").isNull(), F.col("count")))).alias(
                "undated_count"
            ),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count_distinct("file").alias("file_count"),
        )
    )
