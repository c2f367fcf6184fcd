"""Emulate database insert behavior: column defaults and serial ids."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from millrace.capture.decode import parse_message_value
from millrace.capture.envelopes import to_source_value
from millrace.functions.envelope import CREATE, POSITION
from millrace.functions.epoch import epoch_millis
from millrace.functions.json_text import member_names
from millrace.operators.frames import evaluate_once
from millrace.operators.sequences import SegmentedWindow
from millrace.plans.schema import NOW, SourceTable


def parse_inserts_with_defaults(
    messages: DataFrame, table: SourceTable, now: datetime
) -> DataFrame:
    """Parse and deduplicate the inserts in JSON ``messages``, filling omitted columns with their defaults.

    Explicit nulls are preserved. ``defaulted`` lists the columns that were set to their default.
    """
    parsed = evaluate_once(
        messages,
        event=parse_message_value(
            StructType().add("op", "string").add("after", table.image)
        ),
    )
    inserts = parsed.filter(
        (F.col("event.op") == CREATE) & F.col("event.after").isNotNull()
    )
    columns_with_defaults = F.lit(list(table.defaults)).cast("array<string>")
    defaulted = F.array_except(
        columns_with_defaults, member_names(F.col("msg_value"), "after")
    )
    rows = inserts.select(
        *POSITION, "event.after.*", defaulted.alias("defaulted")
    ).distinct()

    def apply_default(field: StructField) -> Column:
        default = table.defaults.get(field.name)
        default = F.lit(epoch_millis(now) * 1000 if default is NOW else default)
        filled = F.when(F.array_contains("defaulted", field.name), default).otherwise(
            F.col(field.name)
        )
        return to_source_value(filled, field)

    return rows.select(*POSITION, *map(apply_default, table.columns), "defaulted")


def with_serial_ids(
    new_rows: DataFrame, order_by: Sequence[str], existing_ids: DataFrame
) -> DataFrame:
    """Prepend a sequential ``new_id`` to each distinct row, starting after the maximum of ``existing_ids``.

    Ids have no gaps and follow the integer columns ``order_by``, which must uniquely identify each row.
    Numbering is done in segments, so no single task has to process the full ordering.
    """
    (id_column,) = existing_ids.columns
    max_id = existing_ids.agg(F.zeroifnull(F.max(id_column))).scalar()
    window = SegmentedWindow.fit(new_rows, [], order_by)
    numbered = window.scan(new_rows, number=window.running_count())
    return numbered.select(
        (max_id + F.col("number")).alias("new_id"), *new_rows.columns
    )
