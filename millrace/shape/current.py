"""Current-state tables, rebuilt in full or updated incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.capture.envelopes import to_source_value
from millrace.functions.envelope import (
    DELETE,
    LOG_ORDER,
    POSITION,
    POSITION_SCHEMA,
    SNAPSHOT_READ,
    TRUNCATE,
    row_id,
)
from millrace.operators.changes import (
    get_current_rows,
    get_latest_changes,
    row_changes,
    get_value_fields,
    drop_deleted_rows,
)
from millrace.operators.latest import last_per_key
from millrace.plans.schema import SourceTable
from millrace.sources.versions import FOLDERS_PER_MERGE, VersionedState

LIVE = "live"


def cast_to_source_schema(states: DataFrame, table: SourceTable) -> DataFrame:
    """Cast row states to the source table's schema and append ``last_lsn``."""
    columns = (to_source_value(F.col(column.name), column) for column in table.columns)
    return states.select(*columns, F.col("lsn").alias("last_lsn"))


def rebuild_table(events: DataFrame, table: SourceTable) -> DataFrame:
    """Rebuild the source table's current state from all of its change events."""
    return cast_to_source_schema(
        get_current_rows(events, lineage=["lsn"], key=table.key), table
    )


def replay(
    events: DataFrame, table: SourceTable, may_have_truncate: bool = True
) -> DataFrame:
    """Like :func:`rebuild_table`, for a topic that also contains write-ahead log (WAL) events.

    Events with the same LSN are applied in their order within the transaction. A truncate removes all earlier rows.
    """
    fields = get_value_fields(events, table.key)
    value_cols = (F.col("after")[name].alias(name) for name in fields)
    post_truncate_events = filter_after_last_truncate(events, may_have_truncate)
    changes = post_truncate_events.select(
        row_id(table.key).alias(table.key), _place(), "source.lsn", "op", *value_cols
    )
    latest_changes = last_per_key(
        changes.dropna(subset=table.key),
        [table.key],
        ["_place"],
        ["op", "lsn", *fields],
    )
    return cast_to_source_schema(drop_deleted_rows(latest_changes), table)


def filter_after_last_truncate(
    events: DataFrame, may_have_truncate: bool = True
) -> DataFrame:
    """Return a table's events after its last truncate, or all events if it was never truncated.

    Finding the truncate requires an extra scan. Pass ``may_have_truncate=False`` to skip it if there is none.
    """
    if not may_have_truncate:
        return events
    truncate_position = (
        events.filter(F.col("op") == TRUNCATE)
        .select(_place())
        .agg(F.max("_place"))
        .scalar()
    )
    return events.filter(F.coalesce(_place() > truncate_position, F.lit(True)))


def _place() -> Column:
    return F.struct("source.lsn", "transaction.total_order", *POSITION).alias("_place")


def classify_rows_after_resnapshot(events: DataFrame, key: str = "id") -> DataFrame:
    """Return each row's status (``fate``), latest ``lsn`` and, for live rows, field values.

    The status is ``deleted`` if the row's latest event is a delete, ``vanished`` if the row is missing from the
    latest snapshot without a delete event, and ``live`` otherwise.
    """
    fields = get_value_fields(events, key)
    snapshot_lsn = (
        events.filter(F.col("op") == SNAPSHOT_READ).agg(F.max("source.lsn")).first()[0]
    )
    is_stale = (
        F.lit(False)
        if snapshot_lsn is None
        else F.col("lsn").isNull() | (F.col("lsn") < snapshot_lsn)
    )
    status = (
        F.when(F.col("op") == DELETE, "deleted")
        .when(is_stale, "vanished")
        .otherwise(LIVE)
    )
    return get_latest_changes(events, fields, ["lsn"], key).select(
        key,
        status.alias("fate"),
        "lsn",
        *(F.when(status == LIVE, F.col(name)).alias(name) for name in fields),
    )


class Replica:
    """A persisted copy of a source table, updated by merging batches of change events.

    Each row stores the log position of its latest change, and deleted rows are kept as tombstones. Merges are
    therefore idempotent and order-independent: an older event never overwrites a row or restores a deleted one.
    Each merge writes one row per key in the batch, and a failed merge leaves the replica unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        image_schema: StructType,
        key: str = "id",
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ) -> None:
        self._key = key
        self._fields = [name for name in image_schema.names if name != key]
        schema = (
            StructType([*image_schema, *POSITION_SCHEMA])
            .add("lsn", "long")
            .add("op", "string")
        )
        self.state = VersionedState(
            spark,
            folder,
            schema,
            key,
            self._newest,
            folders_per_merge=folders_per_merge,
        )

    def merge(self, events: DataFrame, version: int | None = None) -> None:
        """Merge a batch of events. ``version`` defaults to the next version; streaming callers pass their batch ID."""
        version = self.state.next_version() if version is None else version
        self.state.append(row_changes(events, self._fields, self._key), version)

    def read(self) -> DataFrame:
        """Return the non-deleted rows with the log position of their latest change."""
        return drop_deleted_rows(self.state.read())

    def _newest(self, changes: DataFrame) -> DataFrame:
        return last_per_key(
            changes, [self._key], LOG_ORDER, [*self._fields, *LOG_ORDER, "op"]
        )
