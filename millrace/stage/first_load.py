"""End-to-end initial load from database to raw zone to stage, with row counts reconciled after each step."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.audit.reconcile import VerificationError, count_table_rows
from millrace.capture.snapshot import land_snapshot
from millrace.operators.frames import create_local_df
from millrace.plans.schema import SourceSystem
from millrace.plans.spec import TableSpec
from millrace.raw.zone import RawZone
from millrace.sources.lake import Lake
from millrace.stage.load import load_all_tables


def first_load(
    sources: Mapping[str, DataFrame],
    system: SourceSystem,
    raw_zone: RawZone,
    lake: Lake,
    specs: Sequence[TableSpec],
    snapshot_time: datetime,
    lsn: int = 0,
) -> DataFrame:
    """Snapshot ``sources`` into ``raw_zone``, stage them according to ``specs`` and return row counts per zone.

    Each step skips tables that already have a snapshot or stage rows, so an interrupted load
    is safe to rerun.

    Raises:
        VerificationError: If row counts do not match after a step. The next step does not run.
    """
    source_counts = _count(sources)
    land_snapshot(sources, system, raw_zone, snapshot_time, lsn)
    raw_counts = _count(
        {
            name: raw_zone.read(system.topic(name), system.table(name).image)
            for name in sources
        }
    )
    _verify_counts("raw zone", source_counts, raw_counts)

    already_staged = {
        name: df for name, df in lake.stage_tables(sources).items() if not df.isEmpty()
    }
    load_all_tables(
        lake,
        (spec for spec in specs if spec.name not in already_staged),
        side_by_side=True,
    )
    stage_counts = dict.fromkeys(sources, 0) | _count(lake.stage_tables(sources))
    _verify_counts("stage zone", raw_counts, stage_counts)

    counts_df = create_local_df(
        lake.spark,
        (
            (name, source_counts[name], raw_counts[name], stage_counts[name])
            for name in sources
        ),
        "table_name string, source_count bigint, raw_count bigint, stage_count bigint",
    )
    counts_match = (F.col("source_count") == F.col("raw_count")) & (
        F.col("raw_count") == F.col("stage_count")
    )
    return counts_df.withColumn("verified", counts_match)


def _count(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    return dict(count_table_rows(tables).collect()) if tables else {}


def _verify_counts(
    zone_name: str, expected: Mapping[str, int], actual: Mapping[str, int]
) -> None:
    errors = [
        f"{name} has {actual[name]} of {count} rows"
        for name, count in expected.items()
        if actual[name] != count
    ]
    if errors:
        raise VerificationError(f"in the {zone_name}, {'; '.join(errors)}")
