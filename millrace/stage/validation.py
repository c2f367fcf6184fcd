"""Validate events against the source constraints before staging, and quarantine those that fail."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.changes import deduplicate_messages
from millrace.operators.joins import join_lookup
from millrace.plans.schema import SourceTable, decimal_columns
from millrace.plans.spec import TableSpec
from millrace.session import cached
from millrace.sources.lake import Lake
from millrace.sources.tables import Table
from millrace.stage.load import ensure_table
from millrace.stage.transform import filter_by_ops, build_stage_rows, cast_column

ACCEPTED = "accepted"


def validate_events(
    events: DataFrame,
    table: SourceTable,
    spec: TableSpec,
    parent_events: Mapping[str, DataFrame],
) -> DataFrame:
    """Add a ``verdict`` column with the first rule that each event's after image violates, or ``accepted``.

    The rules are, in order: ``null_<column>`` for a null key or required column, ``bad_<column>`` for
    a value outside the allowed list, ``<column>_overflow`` for a decimal that overflows its stage type, and
    ``unknown_<column>`` for a foreign key with no match in ``parent_events``. A column's
    ``_id`` suffix is omitted from the ``null_`` and ``unknown_`` rule names.
    """
    after_image = F.col("after")
    violations: dict[str, Column] = {}
    for name in (table.key, *table.required):
        if name not in table.allowed:
            violations[f"null_{name.removesuffix('_id')}"] = after_image[name].isNull()
    for name, allowed_values in table.allowed.items():
        violations[f"bad_{name}"] = F.coalesce(
            ~after_image[name].isin(*allowed_values), F.lit(name in table.required)
        )
    decimal_paths = {f"after.{name}" for name in decimal_columns(table.columns)}
    for column in spec.columns:
        if column.source in decimal_paths:
            violations[f"{column.name}_overflow"] = (
                F.col(column.source).isNotNull() & cast_column(column).isNull()
            )

    joined_df = events
    for name, parent in table.parents.items():
        join_key = f"_{name}"
        match_flag = f"_{name}_found"
        parent_keys = (
            parent_events[parent].select(F.col("after.id").alias(join_key)).distinct()
        )
        joined_df = join_lookup(
            joined_df.withColumn(join_key, after_image[name]),
            parent_keys.withColumn(match_flag, F.lit(True)),
            join_key,
        )
        violations[f"unknown_{name.removesuffix('_id')}"] = (
            F.col(join_key).isNotNull() & F.col(match_flag).isNull()
        )

    verdict = F.coalesce(
        *(F.when(condition, name) for name, condition in violations.items()),
        F.lit(ACCEPTED),
    )
    return joined_df.select(*events.columns, verdict.alias("verdict"))


def validate_and_load(
    lake: Lake,
    spec: TableSpec,
    table: SourceTable,
    events: DataFrame,
    parent_events: Mapping[str, DataFrame],
) -> tuple[Table, Table]:
    """Deduplicate events, stage the valid ones and quarantine the rest with all their columns and a ``verdict``.

    Returns:
        The stage table and the quarantine table.
    """
    deduplicated_df = deduplicate_messages(filter_by_ops(events, spec.ops))
    with cached(
        validate_events(deduplicated_df, table, spec, parent_events)
    ) as validated_df:
        accepted_df = build_stage_rows(
            validated_df.filter(F.col("verdict") == ACCEPTED), spec
        )
        rejected_df = validated_df.filter(F.col("verdict") != ACCEPTED)
        stage = ensure_table(lake, spec, accepted_df.schema)
        quarantine = lake.table("quarantine", spec.name)
        if not quarantine.exists():
            quarantine.create(rejected_df.schema)
        stage.append(accepted_df)
        quarantine.append(rejected_df.hint("rebalance"))
    return stage, quarantine
