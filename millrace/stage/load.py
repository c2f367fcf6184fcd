"""The stage job: load raw files into stage tables according to a spec."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.plans.documents import SpecError
from millrace.plans.spec import DEFAULT_PROPERTIES, TableSpec
from millrace.session import run_concurrently, in_background
from millrace.sources.files import infer_file_schema, read_files
from millrace.sources.lake import Lake
from millrace.sources.tables import Table
from millrace.stage.transform import build_stage_rows

log = logging.getLogger(__name__)


def read_raw(spark: SparkSession, spec: TableSpec) -> DataFrame | None:
    """Read all of a table's raw files, or return ``None`` if its source path has no data files yet."""
    schema = infer_file_schema(spark, spec.source_path, spec.format, spec.merge_schema)
    return read_files(spark, spec.source_path, spec.format, schema) if schema else None


def require_raw(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Like :func:`read_raw`, but raise if there are no files, for jobs that would otherwise be unsafe or a no-op."""
    events_df = read_raw(spark, spec)
    if events_df is None:
        raise SpecError(
            f"table {spec.name} has no {spec.format} files at {spec.source_path}"
        )
    return events_df


def ensure_table(lake: Lake, spec: TableSpec, schema: StructType) -> Table:
    """Get or create the stage table for ``spec``. Partitioning and properties apply only on creation."""
    table = lake.stage(spec.name)
    if not table.exists():
        table.create(schema, spec.partitions, {**DEFAULT_PROPERTIES, **spec.properties})
        log.info("Created %s", table.name)
    return table


def load_events(
    lake: Lake,
    spec: TableSpec,
    events_df: DataFrame,
    tags: Mapping[str, object] | None = None,
) -> bool:
    """Append the stage rows for ``events_df`` and return whether there were any. If not, no table is created."""
    return _append_rows(lake, spec, _prepare_stage_rows(spec, events_df, tags))


def load_table(lake: Lake, spec: TableSpec) -> bool:
    """Load all of a table's raw files and return whether any rows were appended.

    Not idempotent: a second call appends the same rows again. For scheduled incremental loads, see
    :func:`millrace.streaming.staging.stage_new_files`.
    """
    return _append_rows(
        lake, spec, _prepare_stage_rows(spec, read_raw(lake.spark, spec))
    )


def load_all_tables(
    lake: Lake, specs: Iterable[TableSpec], side_by_side: bool = False
) -> list[TableSpec]:
    """Load every table and return the specs of those that had rows appended.

    Inputs are listed and validated concurrently. By default the tables are then written sequentially, and an error
    aborts the run, leaving the earlier tables written.
    ``side_by_side`` writes concurrently, which is faster but lets the other tables finish before an error is raised.
    """
    specs = list(specs)
    if side_by_side and len({spec.name for spec in specs}) == len(specs):
        loaded = run_concurrently(
            lake.spark, lambda spec: load_table(lake, spec), specs
        )
    else:
        with in_background(
            lake.spark,
            lambda spec: _prepare_stage_rows(spec, read_raw(lake.spark, spec)),
            specs,
        ) as futures:
            loaded = [
                _append_rows(lake, spec, future.result())
                for spec, future in zip(specs, futures)
            ]
    return [spec for spec, has_rows in zip(specs, loaded) if has_rows]


def _prepare_stage_rows(
    spec: TableSpec,
    events_df: DataFrame | None,
    tags: Mapping[str, object] | None = None,
) -> DataFrame | None:
    stage_df = None if events_df is None else build_stage_rows(events_df, spec, tags)
    return None if stage_df is None or stage_df.isEmpty() else stage_df


def _append_rows(lake: Lake, spec: TableSpec, stage_df: DataFrame | None) -> bool:
    if stage_df is None:
        log.info("No rows to stage for %s", spec.name)
        return False
    table = ensure_table(lake, spec, stage_df.schema)
    table.append(stage_df)
    log.info("Appended to %s", table.name)
    return True
