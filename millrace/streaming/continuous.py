"""The main pipeline: land a snapshot and later changes in one raw zone, then stage, verify and build current state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.audit.reconcile import audit_stage_table, require_passed
from millrace.capture.snapshot import land_snapshot
from millrace.capture.wal import LogCapture
from millrace.functions.envelope import TRUNCATE, event_schema
from millrace.operators.frames import create_local_df, union_tables, build_and_union
from millrace.plans.schema import SourceSystem, SourceTable
from millrace.plans.spec import TableSpec
from millrace.raw.zone import RECORDS_PER_FILE, RawZone
from millrace.session import run_concurrently
from millrace.shape.current import replay
from millrace.sources.lake import Lake
from millrace.streaming.runner import await_queries
from millrace.streaming.staging import stage_new_files

# No broker writes to this zone, so all events can safely use partition 0.
_PARTITION = 0


@dataclass(frozen=True)
class VerifiedTopic:
    """The ``events`` a stage table was reconciled against, excluding later files, and the resulting statistics."""

    events: DataFrame
    has_truncate: bool
    staged_count: int


@dataclass(frozen=True)
class ContinuousLoad:
    """The pipeline steps. Each tracks its progress, so it is safe to rerun after an interruption or on a schedule."""

    system: SourceSystem
    zone: RawZone
    lake: Lake
    specs: Sequence[TableSpec]
    snapshot_lsn: int

    def take_snapshot(
        self, tables: Mapping[str, DataFrame], snapshot_time: datetime
    ) -> list[str]:
        """Snapshot the tables that have no snapshot in the raw zone yet, and return their names."""
        return land_snapshot(
            tables,
            self.system,
            self.zone,
            snapshot_time,
            self.snapshot_lsn,
            _PARTITION,
            RECORDS_PER_FILE,
        )

    def follow_log(
        self, wal_stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start streaming the WAL changes that follow the snapshot into the raw zone."""
        capture = LogCapture(
            self.zone,
            self.system,
            self.snapshot_lsn,
            self.lake.checkpoint("capture"),
            _PARTITION,
        )
        return capture.start(wal_stream, trigger_interval)

    def stage(self) -> None:
        """Incrementally load new raw files into the stage tables."""

        def start_stage_query(spec: TableSpec) -> StreamingQuery:
            return stage_new_files(
                self.lake, spec, event_schema(self.system.table(spec.name).image)
            )

        await_queries(*run_concurrently(self.lake.spark, start_stage_query, self.specs))

    def verify(self) -> dict[str, VerifiedTopic]:
        """Raise ``VerificationError`` unless each stage table matches its topic's row count and its spec's schema.

        Returns the verified topics keyed by table name, so later steps can avoid listing and counting them again.
        """
        spark = self.lake.spark
        table_names = [spec.name for spec in self.specs]
        events = dict(
            zip(
                table_names,
                run_concurrently(
                    spark, self._events, map(self.system.table, table_names)
                ),
            )
        )
        op_counts_df = (
            union_tables(events, lambda df: df.select("op"))
            .groupBy("table_name", "op")
            .count()
        )
        op_counts = op_counts_df.collect()

        def audit_table(spec: TableSpec) -> DataFrame:
            counts = create_local_df(
                spark,
                (row for row in op_counts if row.table_name == spec.name),
                op_counts_df.schema,
            )
            return audit_stage_table(
                spec, counts, self.lake.stage(spec.name).read(), weight=F.col("count")
            )

        report = build_and_union(spark, audit_table, self.specs).collect()
        require_passed(report, ("counts_match", "schema_match"))
        truncated_tables = {row.table_name for row in op_counts if row.op == TRUNCATE}
        staged_counts = {row.table_name: row.stage_parquet_count for row in report}
        return {
            name: VerifiedTopic(
                events[name], name in truncated_tables, staged_counts[name]
            )
            for name in table_names
        }

    def shape(
        self, verified_topics: Mapping[str, VerifiedTopic] | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite each current-state table by replaying its raw events, and return the written rows.

        Pass the result of :meth:`verify` to rebuild the verified tables from exactly the files that were checked.
        """

        def write_current_state(table: SourceTable) -> tuple[str, DataFrame]:
            topic = (verified_topics or {}).get(table.name)
            current_df = (
                replay(topic.events, table, topic.has_truncate)
                if topic
                else replay(self._events(table), table)
            )
            return table.name, self.lake.table("shape", table.name).replace(current_df)

        return dict(
            run_concurrently(self.lake.spark, write_current_state, self.system.tables)
        )

    def _events(self, table: SourceTable) -> DataFrame:
        return self.zone.read(self.system.topic(table.name), table.image)
