"""Reconcile the source database, the raw zone and the stage zone. Each check returns a report DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from millrace.capture.snapshot import to_row_images
from millrace.functions.envelope import CREATE, DELETE, SNAPSHOT_READ, op_in
from millrace.functions.money import money_or_zero
from millrace.operators.changes import get_current_rows
from millrace.operators.frames import aggregate_to_rows, union_tables
from millrace.plans.schema import SourceTable
from millrace.plans.spec import EVENT_DATE, ColumnSpec, TableSpec
from millrace.stage.browse import event_date_or_null
from millrace.stage.transform import filter_by_ops, cast_column

RAW_FLAGS = ("counts_match",)
STAGE_FLAGS = ("counts_match", "schema_match", "event_date_non_null")


class VerificationError(RuntimeError):
    """Raised when data fails a check that downstream jobs depend on."""


def require_passed(report: Iterable[Row], flags: Sequence[str]) -> None:
    """Raise :class:`VerificationError` unless all ``flags`` are true in a report with one row per table."""
    failures = [
        f"{row.table_name}: {flag}" for row in report for flag in flags if not row[flag]
    ]
    if failures:
        raise VerificationError(f"verification failed for {', '.join(failures)}")


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table, including 0 for empty tables."""
    return union_tables(tables, lambda df: df.agg(F.count("*").alias("row_count")))


def reconcile_raw_counts(
    sources: Mapping[str, DataFrame], events: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each source table's row count with its raw record count.

    ``counts_match`` is true only until the first update is captured. ``net_match`` compares the row count
    with inserts minus deletes, so it stays true as long as no event is lost or duplicated.
    """
    row_delta = F.when(op_in([SNAPSHOT_READ, CREATE]), 1).when(
        F.col("op") == DELETE, -1
    )
    raw_counts = union_tables(
        events,
        lambda df: df.agg(
            F.count("*").alias("s3_count"),
            F.zeroifnull(F.sum(row_delta)).alias("net_count"),
        ),
    )
    source_count = F.col("row_count")
    return (
        count_table_rows(sources)
        .join(raw_counts, "table_name")
        .select(
            "table_name",
            source_count.alias("postgres_count"),
            "s3_count",
            (source_count == F.col("s3_count")).alias("counts_match"),
            "net_count",
            (source_count == F.col("net_count")).alias("net_match"),
        )
    )


def audit_stage_table(
    spec: TableSpec, events: DataFrame, stage_df: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Check that a stage table matches its topic's row count and its spec's schema, and has at least one event date.

    Returns one row. Each row of ``events`` counts as ``weight`` events, so it can be pre-aggregated by ``op``.
    """
    issues = find_schema_mismatches(spec, dict(stage_df.dtypes))
    raw_weights = filter_by_ops(events, spec.ops).select(F.lit(weight).alias("weight"))
    stage_dates = stage_df.select(
        F.lit(True).alias("is_staged"), event_date_or_null(stage_df).alias("day")
    )
    raw_count = F.zeroifnull(F.sum("weight"))
    stage_count = F.count_if("is_staged")
    return raw_weights.unionByName(stage_dates, allowMissingColumns=True).agg(
        F.lit(spec.name).alias("table_name"),
        raw_count.alias("raw_avro_count"),
        stage_count.alias("stage_parquet_count"),
        (raw_count == stage_count).alias("counts_match"),
        F.lit(not issues).alias("schema_match"),
        (F.count("day") > 0).alias("event_date_non_null"),
        F.lit("; ".join(issues)).alias("issues"),
    )


def find_schema_mismatches(
    spec: TableSpec, actual_types: Mapping[str, str]
) -> list[str]:
    """List declared columns missing from ``actual_types``, followed by type mismatches. Extra columns are ignored."""
    expected_types = {
        column.name: _canonical_type(column) for column in spec.columns
    } | {EVENT_DATE: "date"}
    issues = {
        name: (
            f"{name}: expected {expected_type}, got {actual_types[name]}"
            if name in actual_types
            else name
        )
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    }
    return [
        issues[name] for name in sorted(issues, key=lambda name: name in actual_types)
    ]


def _canonical_type(column: ColumnSpec) -> str:
    """Return Spark's canonical type string, normalizing case, whitespace and aliases such as ``long``."""
    return DataType.fromDDL(column.type).simpleString()


def reconcile_rows_by_date(expected_df: DataFrame, stage_df: DataFrame) -> DataFrame:
    """Compare two tables as multisets and count the missing and extra rows in ``stage_df`` per date.

    Unlike a row count comparison, this detects a missing row and a duplicate row that cancel out.
    """
    columns = expected_df.columns
    combined_df = expected_df.withColumn("_staged", F.lit(False)).union(
        stage_df.select(*columns, F.lit(True))
    )
    row_counts = combined_df.groupBy(*columns).agg(
        F.count_if(~F.col("_staged")).alias("_wanted"),
        F.count_if("_staged").alias("_held"),
    )
    count_diff = F.col("_held") - F.col("_wanted")
    return row_counts.groupBy(EVENT_DATE).agg(
        F.sum("_wanted").alias("raw_count"),
        F.sum("_held").alias("stage_count"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_count"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("extra_count"),
        F.bool_and(count_diff == 0).alias("rows_match"),
    )


def find_row_mismatches(
    source: DataFrame, events: DataFrame, table: SourceTable
) -> DataFrame:
    """Return the ids and columns that differ between a source table and the state rebuilt from its events."""
    fields = sorted(set(table.columns.names) - {table.key})

    def nest_fields(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(table.key).alias("id"), F.struct(*fields).alias(name))

    source_row = F.col("in_source")
    lake_row = F.col("in_lake")
    lake_df = get_current_rows(events, fields, key=table.key)
    joined = nest_fields(to_row_images(source, table), "in_source").join(
        nest_fields(lake_df, "in_lake"), "id", "full"
    )
    missing_label = F.when(lake_row.isNull(), "missing_in_lake").when(
        source_row.isNull(), "missing_in_source"
    )
    diff_cols = F.concat_ws(
        ",",
        *(
            F.when(~source_row[name].eqNullSafe(lake_row[name]), name)
            for name in fields
        ),
    )
    return joined.filter(~source_row.eqNullSafe(lake_row)).select(
        F.lit(table.name).alias("table_name"),
        "id",
        missing_label.otherwise("different").alias("finding"),
        F.when(missing_label.isNull(), diff_cols).alias("differing_columns"),
    )


def decimal_specs(spec: TableSpec) -> list[ColumnSpec]:
    """Return the columns that ``spec`` declares as decimals."""
    return [
        column
        for column in spec.columns
        if _canonical_type(column).startswith("decimal")
    ]


def measure_cast_losses(events: DataFrame, spec: TableSpec) -> DataFrame:
    """For each decimal column in ``spec``, count and sum the values that become null when cast to its type."""

    def build_metrics(column: ColumnSpec) -> dict[str, Column]:
        value = F.col(column.source)
        cast_failed = value.isNotNull() & cast_column(column).isNull()
        return {
            "table_name": F.lit(spec.name),
            "column_name": F.lit(column.name),
            "declared_type": F.lit(_canonical_type(column)),
            "value_count": F.count(value),
            "lost_count": F.count_if(cast_failed),
            "lost_id_count": F.count_distinct(F.when(cast_failed, F.col("after.id"))),
            "lost_sum": money_or_zero(F.sum(F.when(cast_failed, value))),
            "max_abs_value": F.max(F.abs(value)),
        }

    return aggregate_to_rows(
        filter_by_ops(events, spec.ops),
        [build_metrics(column) for column in decimal_specs(spec)],
    )
