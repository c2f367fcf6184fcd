"""Validate data in the lake against the source database's declared constraints.

Checks take the table definitions and the change events keyed by table name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.envelope import (
    CREATE,
    DELETE,
    IMAGE_OPS,
    POSITION,
    SNAPSHOT_READ,
    op_in,
)
from millrace.operators.changes import (
    Events,
    get_current_rows,
    get_latest_changes,
    drop_deleted_rows,
)
from millrace.operators.frames import aggregate_to_rows, union_all
from millrace.operators.joins import join_lookup
from millrace.plans.schema import SourceTable


def primary_key_violations(tables: Sequence[SourceTable], events: Events) -> DataFrame:
    """Return null and duplicate primary keys among create and snapshot events."""
    new_rows = union_all(
        events[table.name]
        .filter(op_in([CREATE, SNAPSHOT_READ]))
        .select(
            F.lit(table.name).alias("table_name"),
            F.col("after")[table.key].alias("id"),
            *POSITION,
        )
        for table in tables
    )
    is_null = F.col("id").isNull()
    key_counts = new_rows.groupBy("table_name", "id").agg(
        F.when(is_null, "null").otherwise("duplicate").alias("violation"),
        F.count("*").alias("row_count"),
        F.count_distinct(*POSITION).alias("message_count"),
    )
    return key_counts.filter(is_null | (F.col("row_count") > 1))


def unique_violations(table: SourceTable, events: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of ``column`` that appear in more than one current row."""
    grouped = (
        get_current_rows(events, [column], key=table.key)
        .filter(F.col(column).isNotNull())
        .groupBy(column)
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.min(table.key).alias("first_id"),
        F.max(table.key).alias("last_id"),
    ).filter(F.col("row_count") > 1)


def required_column_null_counts(
    tables: Sequence[SourceTable], events: Events
) -> DataFrame:
    """Count the nulls in each required column of the captured rows."""

    def count_nulls(table: SourceTable) -> DataFrame:
        null_counts = {
            name: F.count_if(F.col("after")[name].isNull()) for name in table.required
        }
        column_metrics = [
            {
                "table_name": F.lit(table.name),
                "column_name": F.lit(name),
                "row_count": F.count("*"),
                "null_count": null_count,
                "passed": null_count == 0,
            }
            for name, null_count in null_counts.items()
        ]
        return aggregate_to_rows(
            events[table.name].filter(op_in(IMAGE_OPS)), column_metrics
        )

    return union_all(count_nulls(table) for table in tables if table.required)


def accepted_values_violations(
    tables: Sequence[SourceTable], events: Events
) -> DataFrame:
    """Return captured values that are not among their column's accepted values. Nulls pass, as in SQL."""
    violations = union_all(
        events[table.name]
        .filter(op_in(IMAGE_OPS) & ~F.col("after")[name].isin(*values))
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col("after")[name].alias("value"),
            F.col("after")[table.key].alias("id"),
        )
        for table in tables
        for name, values in table.allowed.items()
    )
    return violations.groupBy("table_name", "column_name", "value").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("id_count"),
        F.min("id").alias("first_id"),
    )


def foreign_key_violations(tables: Sequence[SourceTable], events: Events) -> DataFrame:
    """Return current rows whose parent row was deleted or never captured. Null foreign keys pass."""
    primary_keys = {table.name: table.key for table in tables}
    latest = {
        table.name: get_latest_changes(
            events[table.name], list(table.parents), key=table.key
        )
        for table in tables
    }

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        children = (
            drop_deleted_rows(latest[child])
            .select(primary_keys[child], column)
            .toDF("child_id", "parent_id")
        )
        parents = latest[parent].select(
            F.col(primary_keys[parent]).alias("parent_id"), "op"
        )
        parent_state = F.when(F.col("op").isNull(), "never_seen").when(
            F.col("op") == DELETE, "deleted"
        )
        return (
            join_lookup(
                children.filter(F.col("parent_id").isNotNull()), parents, "parent_id"
            )
            .filter(parent_state.isNotNull())
            .select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("column_name"),
                "child_id",
                "parent_id",
                parent_state.alias("parent_state"),
            )
        )

    return union_all(
        find_orphans(table.name, *fk)
        for table in tables
        for fk in table.parents.items()
    )
