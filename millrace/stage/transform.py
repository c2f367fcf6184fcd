"""Transform raw events into stage rows. The transformations are stateless, so they work in batch and streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from millrace.functions.envelope import op_in
from millrace.functions.epoch import date_from_micros, date_from_millis
from millrace.plans.documents import SpecError
from millrace.plans.spec import EVENT_DATE, EVENT_DATE_SOURCE, ColumnSpec, TableSpec

BUSINESS_TIME_COLUMN = "created_at"
CAPTURE_TIME_COLUMN = "ts_ms"


def filter_by_ops(events: DataFrame, ops: Sequence[str]) -> DataFrame:
    """Return the events whose operation is in ``ops``, or all rows if ``ops`` is empty."""
    return events.filter(op_in(ops)) if ops else events


def cast_column(column: ColumnSpec) -> Column:
    """Cast a column's source value to its declared type. Values that cannot be cast become null."""
    return F.col(column.source).try_cast(column.type)


def build_stage_rows(
    events: DataFrame, spec: TableSpec, tags: Mapping[str, object] | None = None
) -> DataFrame:
    """Filter, flatten and cast ``events`` according to ``spec``, adding the event date and literal ``tags`` columns.

    The event date comes from ``created_at`` if the table has that column, or else from the capture time
    ``ts_ms`` if the input has it. With neither, no date columns are added. The choice applies to the whole
    table and is recorded in ``event_date_source``.

    Raises:
        SpecError: If a source path, type or partition column is incompatible with the input.
    """
    try:
        columns = {column.name: cast_column(column) for column in spec.columns}
        derived_columns = {
            **_derive_date_columns(events, columns),
            **{name: F.lit(tag) for name, tag in (tags or {}).items()},
        }
        if name_conflicts := [
            name for name in columns if name.lower() in derived_columns
        ]:
            raise SpecError(
                f"table {spec.name} declares {name_conflicts}, which staging adds itself"
            )
        staged_df = filter_by_ops(events, spec.ops).select(
            *(expr.alias(name) for name, expr in {**columns, **derived_columns}.items())
        )
    except AnalysisException as error:
        raise SpecError(
            f"table {spec.name} does not fit its input: {str(error).strip().splitlines()[0]}"
        ) from error
    if missing_columns := [
        name for name in spec.partitions if name not in staged_df.columns
    ]:
        raise SpecError(
            f"table {spec.name} is partitioned by {missing_columns}, which are not among its columns"
        )
    return staged_df


def _derive_date_columns(
    events: DataFrame, columns: Mapping[str, Column]
) -> dict[str, Column]:
    if BUSINESS_TIME_COLUMN in columns:
        business_time = columns[BUSINESS_TIME_COLUMN]
        event_date = _to_business_date(
            business_time, events.select(business_time).schema[0].dataType
        )
        return {EVENT_DATE: event_date, EVENT_DATE_SOURCE: F.lit(BUSINESS_TIME_COLUMN)}
    if CAPTURE_TIME_COLUMN in events.columns:
        event_date = date_from_millis(F.col(CAPTURE_TIME_COLUMN).try_cast("bigint"))
        return {EVENT_DATE: event_date, EVENT_DATE_SOURCE: F.lit(CAPTURE_TIME_COLUMN)}
    return {}


def _to_business_date(time_col: Column, data_type: DataType) -> Column:
    """Convert to a date. Change events use epoch microseconds; plain table exports may use native timestamps."""
    if isinstance(data_type, DateType | TimestampNTZType):
        return time_col.cast("date")
    return date_from_micros(
        F.unix_micros(time_col)
        if isinstance(data_type, TimestampType)
        else time_col.try_cast("bigint")
    )
