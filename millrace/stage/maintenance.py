"""Stage table maintenance: backfills, erasure and schema evolution.

These jobs need exclusive access to the table, so pause its loads while they run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from millrace.functions.envelope import DELETE
from millrace.operators.changes import get_latest_changes
from millrace.operators.joins import join_lookup
from millrace.plans.documents import SpecError
from millrace.plans.spec import EVENT_DATE
from millrace.session import cached
from millrace.sources.tables import Table, in_partitions, to_partition_value
from millrace.stage.browse import filter_date_range

# Each type can be widened to any later type in its chain.
_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def backfill(table: Table, df: DataFrame, start_date: date, end_date: date) -> None:
    """Overwrite the partitions in the date range with the matching rows of ``df``. Other partitions are untouched."""
    if table.partition_column() != EVENT_DATE:
        raise ValueError(f"{table.name} is not partitioned by {EVENT_DATE}")
    backfill_df = filter_date_range(df, start_date, end_date)
    stale_dates = (
        filter_date_range(table.read(), start_date, end_date)
        .select(EVENT_DATE)
        .distinct()
    )
    stale_dates = stale_dates.join(
        backfill_df.select(EVENT_DATE).distinct(), EVENT_DATE, "anti"
    )
    table.replace_partitions(
        backfill_df,
        [
            day
            for (day,) in stale_dates.select(to_partition_value(EVENT_DATE)).collect()
        ],
    )


def get_deleted_keys(events: DataFrame, key: str = "id") -> DataFrame:
    """Return the keys whose latest event is a delete. Keys reinserted after a delete are excluded."""
    return get_latest_changes(events, key=key).filter(F.col("op") == DELETE).select(key)


def erase(table: Table, keys: DataFrame) -> int:
    """Delete all rows matching ``keys``, a single column of distinct values, and return the deleted row count.

    Only partitions with matching rows are rewritten. The events remain in the raw zone, so rerun the
    erasure after a backfill.
    """
    (key,) = keys.columns
    partition_col = table.partition_column()
    with cached(keys):
        version_counts = table.read().groupBy(key, partition_col).count()
        flagged_df = join_lookup(
            version_counts, keys.withColumn("is_doomed", F.lit(True)), key
        )
        partition_counts = flagged_df.groupBy(
            to_partition_value(partition_col).alias(partition_col)
        ).agg(
            F.sum(F.when(F.col("is_doomed"), F.col("count"))).alias("doomed"),
            F.sum("count").alias("held"),
        )
        affected_partitions = partition_counts.filter(F.col("doomed") > 0).collect()
        if affected_partitions:
            partitions_to_rewrite = [
                row[partition_col]
                for row in affected_partitions
                if row.doomed < row.held
            ]
            retained_df = join_lookup(
                table.read().filter(
                    in_partitions(partition_col, partitions_to_rewrite)
                ),
                keys,
                key,
                "anti",
            )
            table.replace_partitions(
                retained_df,
                [
                    row[partition_col]
                    for row in affected_partitions
                    if row.doomed == row.held
                ],
            )
    return sum(row.doomed for row in affected_partitions)


def evolve(table: Table, target_schema: StructType) -> None:
    """Widen and add columns so that ``table`` accepts rows with ``target_schema``. No data files are rewritten.

    Columns missing from ``target_schema`` are retained, and are null in rows written later.

    Raises:
        SpecError: If a type change could lose data. The table is left unchanged.
    """
    current_types = {field.name: field.dataType for field in table.schema}
    changed_types = {
        field.name: field.dataType
        for field in target_schema
        if field.name in current_types
        and field.dataType.simpleString() != current_types[field.name].simpleString()
    }
    for name, new_type in changed_types.items():
        if not _can_widen_type(current_types[name], new_type):
            raise SpecError(
                f"{name} cannot change from {current_types[name].simpleString()} to {new_type.simpleString()}"
            )
    if changed_types:
        table.widen_columns(changed_types)
    if new_fields := [
        field for field in target_schema if field.name not in current_types
    ]:
        table.add_columns(new_fields)


def _can_widen_type(old: DataType, new: DataType) -> bool:
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return (
            new.scale >= old.scale
            and new.precision - new.scale >= old.precision - old.scale
        )
    old_name = old.simpleString()
    new_name = new.simpleString()
    return any(
        new_name in chain[chain.index(old_name) :]
        for chain in _WIDENING_CHAINS
        if old_name in chain
    )
