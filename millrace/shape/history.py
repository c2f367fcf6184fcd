"""Row history from CDC events. Compares consecutive versions because ``before`` images are often missing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.envelope import DELETE, IMAGE_OPS, LOG_ORDER, POSITION, op_in
from millrace.functions.epoch import epoch_millis
from millrace.operators.changes import get_current_rows, row_changes
from millrace.operators.sequences import SegmentedWindow


def get_rows_as_of(
    events: DataFrame, as_of: datetime, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the table state from changes committed up to ``as_of``, with each row's ``lsn`` and ``commit_ms``."""
    committed = events.filter(F.col("source.ts_ms") <= epoch_millis(as_of))
    return get_current_rows(committed, fields, lineage=["lsn", "commit_ms"])


def get_column_changes(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per event and changed column in ``fields``, with the old and new values as strings."""
    changes = row_changes(events, fields)
    window = SegmentedWindow.fit(changes, ["id"], LOG_ORDER)
    with_previous = window.scan(changes, old=window.previous(F.struct("op", *fields)))
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("old")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in fields
    )
    return (
        with_previous.filter((F.col("op") != DELETE) & (F.col("old.op") != DELETE))
        .select("id", *LOG_ORDER, "commit_ms", F.inline(F.array(*comparisons)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            *POSITION, "column_name", "id", "lsn", "commit_ms", "old_value", "new_value"
        )
    )


def build_scd2_history(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per interval in which a row's ``fields`` are unchanged."""
    changes = row_changes(events, fields)
    window = SegmentedWindow.fit(changes, ["id"], LOG_ORDER)
    is_live = F.col("op") != DELETE
    state = F.struct(is_live.alias("is_live"), *fields)
    with_previous = window.scan(changes, old_state=window.previous(state))
    state_changes = with_previous.filter(~state.eqNullSafe(F.col("old_state"))).drop(
        "old_state"
    )
    intervals = window.scan(
        state_changes,
        version_no=window.running_count(is_live),
        closed=window.following("commit_ms"),
    )
    return intervals.filter(is_live).select(
        "id",
        F.col("version_no").cast("int"),
        *fields,
        F.col("commit_ms").alias("valid_from_ms"),
        F.col("closed.commit_ms").alias("valid_to_ms"),
        F.col("closed").isNull().alias("is_current"),
    )


def summarize_status_transitions(events: DataFrame, field: str = "status") -> DataFrame:
    """Count transitions between values of ``field`` and summarize the time spent in the previous status."""
    versions = events.filter(op_in(IMAGE_OPS)).select(
        "after.id",
        "source.lsn",
        *POSITION,
        F.col("after")[field].alias("status"),
        F.col("source.ts_ms").alias("commit_ms"),
    )
    versions = versions.dropna(subset=["id", "status", "commit_ms"])
    window = SegmentedWindow.fit(versions, ["id"], LOG_ORDER)
    with_previous = window.scan(versions, from_status=window.previous(F.col("status")))
    status_changes = with_previous.filter(
        ~F.col("status").eqNullSafe(F.col("from_status"))
    )
    transitions = window.scan(
        status_changes, since_ms=window.previous(F.col("commit_ms"))
    )
    duration = F.col("commit_ms") - F.col("since_ms")
    return (
        transitions.filter(F.col("from_status").isNotNull())
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("id").alias("row_count"),
            F.min(duration).alias("min_ms"),
            F.avg(duration).alias("mean_ms"),
            F.max(duration).alias("max_ms"),
        )
    )


def join_as_of(
    rows: DataFrame,
    foreign_key: str,
    events: DataFrame,
    fields: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its parent's ``fields`` as of the row's ``lsn``.

    The fields are null if the parent did not exist at that point. Rows and parent versions are unioned
    and sorted in log order, so each row matches at most one version.

    Args:
        rows: Rows with ``foreign_key``, ``lsn``, ``log_partition`` and ``log_offset``.
        foreign_key: The column of ``rows`` that holds the parent's id.
        events: The change events of the parent table.
        fields: The parent's fields to add.
        like: A DataFrame with the same key distribution as ``rows`` that is cheaper to sample.
    """
    join_key = "_parent"
    order_by = ("lsn", "_turn", *POSITION)
    state = F.struct(
        *(F.when(F.col("op") != DELETE, F.col(name)).alias(name) for name in fields)
    )
    versions = row_changes(events, fields).filter(F.col("lsn").isNotNull())
    versions = versions.select(
        F.col("id").alias(join_key),
        *LOG_ORDER,
        F.lit(0).alias("_turn"),
        state.alias("_state"),
    )

    def union_with_versions(child_rows: DataFrame) -> DataFrame:
        keyed = child_rows.withColumns(
            {join_key: F.col(foreign_key), "_turn": F.lit(1)}
        )
        return keyed.unionByName(versions, allowMissingColumns=True)

    window = SegmentedWindow.fit(
        union_with_versions(rows if like is None else like), [join_key], order_by
    )
    joined = window.scan(
        union_with_versions(rows), _version=window.previous(F.col("_state"))
    )
    return joined.filter(F.col("_turn") == 1).select(*rows.columns, "_version.*")
