"""Stream changes from the database's write-ahead log (WAL) into the raw zone.

Input rows follow ``LOG_SCHEMA``, where ``line`` is a JSON object in wal2json format version 2. A change takes
effect when its transaction commits, so an event's ``source.lsn`` is the commit LSN. This also orders a transaction
that was open during the snapshot after that snapshot. ``transaction.total_order`` holds the LSN of the line itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, LongType, StringType, StructField, TimestampType

from millrace.capture.envelopes import build_envelope, build_source_struct
from millrace.capture.snapshot import DIRECT_PARTITION
from millrace.functions.envelope import CREATE, DELETE, TRUNCATE, UPDATE
from millrace.functions.epoch import floor_div, micros_from_time, time_from_micros
from millrace.functions.json_text import fitted, once, parse_json, parse_object
from millrace.operators.frames import evaluate_once
from millrace.operators.joins import join_lookup
from millrace.operators.latest import first_per_key
from millrace.operators.sequences import SegmentedWindow
from millrace.plans.schema import SourceSystem, SourceTable, is_timestamp
from millrace.raw.zone import FIRST_OFFSET, RECORDS_PER_FILE, RawZone
from millrace.session import cached, run_concurrently
from millrace.sources.filesystem import FileSystem
from millrace.sources.versions import VersionedState
from millrace.streaming.runner import start

_COMMIT = "C"
# Maps wal2json table actions to change event operations.
_OPS = {"I": CREATE, "U": UPDATE, "D": DELETE, "T": TRUNCATE}
_SEEN_SCHEMA = "txid long, lsn long, batch_no long, committed_at timestamp_ntz, action string, table_name string, line string"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


class LogCapture:
    """Lands each change committed after ``snapshot_lsn`` exactly once, continuing the offsets of ``partition``.

    Lines may arrive out of order or duplicated. A change is buffered in state under ``folder`` until its commit
    arrives; after that only its position is retained, for deduplication. A primary key update becomes a delete and
    a create, and a truncate becomes an event without row images. Missing or mistyped values become null.
    """

    def __init__(
        self,
        zone: RawZone,
        system: SourceSystem,
        snapshot_lsn: int,
        folder: str,
        partition: int = DIRECT_PARTITION,
    ) -> None:
        self._zone = zone
        self._system = system
        self._snapshot_lsn = snapshot_lsn
        self._partition = partition
        self._checkpoint = f"{folder}/progress"
        self._name = f"log-{FileSystem(zone.spark).path_id(folder)}"
        self._seen = VersionedState(
            zone.spark,
            f"{folder}/lines",
            _SEEN_SCHEMA,
            "txid",
            _deduplicate_lines,
            _clear_unneeded_payloads,
        )

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start processing a stream of WAL lines, resuming from the checkpoint."""
        return start(
            self._zone.spark,
            lines.writeStream.foreachBatch(self._capture),
            self._checkpoint,
            trigger_interval,
        )

    def held_back(self) -> DataFrame:
        """Return the malformed and uncommitted lines, which produced no event but may represent a change."""
        lines = _join_commits(self._seen.read())
        is_uncommitted = F.col("table_name").isNotNull() & F.col("commit_lsn").isNull()
        reason = F.when(F.col("action").isNull(), "damaged").when(
            is_uncommitted, "uncommitted"
        )
        return lines.select("lsn", "txid", "line", reason.alias("reason")).dropna(
            subset="reason"
        )

    def _capture(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = evaluate_once(
            batch_df,
            head=parse_object(
                F.col("line"), "action string, schema string, table string"
            ),
        )
        table_names = [table.name for table in self._system.tables]
        header = F.col("head")
        is_change = (
            header.action.isin(*_OPS)
            & (header.schema == self._system.schema)
            & header.table.isin(table_names)
        )
        columns = {
            "batch_no": F.lit(batch_id),
            "action": header.action,
            "table_name": F.when(is_change, header.table),
        }
        batch_txids = self._seen.append(parsed_df.withColumns(columns), batch_id)

        # Unlike table_name, a filter on action is pushed below the deduplication, so it skips begin and commit lines.
        lines = _join_commits(self._seen.read(keys=batch_txids)).filter(
            F.col("action").isin(*_OPS)
        )
        should_emit = (F.col("commit_lsn") > self._snapshot_lsn) & (
            F.greatest("batch_no", "commit_batch") == batch_id
        )
        with cached(
            self._changes(lines.filter(F.col("table_name").isNotNull() & should_emit))
        ) as changes_df:
            window = SegmentedWindow.fit(
                changes_df, ["table_name"], ["commit_lsn", "lsn", "step"]
            )
            with cached(
                window.scan(changes_df, number=window.running_count())
            ) as numbered_df:
                changed_tables = [
                    name
                    for (name,) in numbered_df.select("table_name").distinct().collect()
                ]
                run_concurrently(
                    self._zone.spark,
                    lambda name: self._land(numbered_df, name, batch_id),
                    changed_tables,
                )

    def _changes(self, lines: DataFrame) -> DataFrame:
        """Add ``step`` and ``op`` to each line, expanding a primary key update into a delete and a create."""
        key = _map_column_values(
            {table.name: table.key for table in self._system.tables}, "table_name"
        )
        old_key, new_key = (
            _value(F.col("lists")[field], key, LongType())
            for field in ("identity", "columns")
        )
        op = _map_column_values(_OPS, "action")
        ops = F.when(
            old_key.isNotNull() & ~old_key.eqNullSafe(new_key), F.lit([DELETE, CREATE])
        ).otherwise(F.array(op))
        parsed_df = evaluate_once(
            lines, lists=F.when(op == UPDATE, _parse_column_lists())
        )
        return parsed_df.select(*lines.columns, F.posexplode(ops).alias("step", "op"))

    def _land(self, numbered_df: DataFrame, table_name: str, batch_id: int) -> None:
        table = self._system.table(table_name)
        topic = self._system.topic(table_name)
        tag = f"{self._name}-{batch_id}"
        if self._zone.published(topic, tag):
            return
        row_index, op = F.col("number") - 1, F.col("op")
        offset = row_index + self._zone.next_offset(topic, self._partition)
        first_offset = offset - row_index % RECORDS_PER_FILE
        changes_df = numbered_df.filter(F.col("table_name") == table_name).withColumn(
            FIRST_OFFSET, first_offset
        )
        source = build_source_struct(
            self._system,
            table=table_name,
            ts_ms=floor_div(
                micros_from_time(F.coalesce("committed_at", "commit_time")), 1000
            ),
            txid=F.col("txid"),
            lsn=F.col("commit_lsn"),
            sequence=F.format_string('[null,"%d"]', "lsn"),
        )
        before = F.when(
            op.isin(UPDATE, DELETE),
            _entries_to_row_image(F.col("lists.identity"), table),
        )
        after = F.when(
            op.isin(CREATE, UPDATE),
            _entries_to_row_image(F.col("lists.columns"), table),
        )
        transaction = F.struct(F.col("txid").cast("string"), "lsn")
        events_df = evaluate_once(
            changes_df.repartition(FIRST_OFFSET), lists=_parse_column_lists()
        ).select(
            FIRST_OFFSET,
            F.lit(self._partition).alias("log_partition"),
            offset.alias("log_offset"),
            *build_envelope(
                before,
                after,
                source,
                op,
                F.unix_millis(F.current_timestamp()),
                transaction,
            ),
        )
        self._zone.publish(topic, events_df, tag)


def parse_wal_lines(text_df: DataFrame) -> DataFrame:
    """Parse ``pg_recvlogical`` lines in ``value``, with transaction IDs, timestamps and LSNs, into ``LOG_SCHEMA`` rows.

    A malformed line fails the job, because it cannot be quarantined without an LSN.
    """
    parse_error = F.raise_error(
        F.lit("the database log has a line that is no JSON object")
    )
    header = F.coalesce(
        parse_object(F.col("value"), "xid bigint, timestamp string, lsn string"),
        parse_error,
    )
    # An LSN such as 16/B374D848 encodes the high and low 32 bits in hexadecimal.
    high, low = (
        F.conv(F.substring_index("head.lsn", "/", index), 16, 10).cast("bigint")
        for index in (1, -1)
    )
    return evaluate_once(text_df.filter(F.trim("value") != ""), head=header).select(
        (F.shiftleft(high, 32) + low).alias("lsn"),
        F.col("head.xid").alias("txid"),
        time_from_micros(
            F.unix_micros(F.col("head.timestamp").try_cast("timestamp"))
        ).alias("committed_at"),
        F.col("value").alias("line"),
    )


def _join_commits(lines: DataFrame) -> DataFrame:
    commits = lines.filter(F.col("action") == _COMMIT).groupBy("txid")
    commits = commits.agg(
        F.max("lsn").alias("commit_lsn"),
        F.min("batch_no").alias("commit_batch"),
        F.max("committed_at").alias("commit_time"),
    )
    return join_lookup(lines, commits, "txid")


def _clear_unneeded_payloads(lines: DataFrame) -> DataFrame:
    needs_payload = F.col("commit_lsn").isNull() | F.col("action").isNull()
    return _join_commits(lines).withColumn("line", F.when(needs_payload, F.col("line")))


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep each line's earliest copy. The key includes ``action``: a begin line can share the first change's LSN."""
    value_cols = ["batch_no", "committed_at", "table_name", "line"]
    return first_per_key(lines, ["txid", "lsn", "action"], ["batch_no"], value_cols)


def _parse_column_lists() -> Column:
    return parse_json(F.col("line"), "columns array<variant>, identity array<variant>")


def _map_column_values(mapping: Mapping[str, str], column: str) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col(column)
    ]


def _value(entries: Column, column_name: Column | str, data_type: DataType) -> Column:
    matches = F.filter(
        entries,
        lambda entry: F.try_variant_get(entry, "$.name", "string") == column_name,
    )
    raw_value = F.try_variant_get(
        F.try_element_at(matches, F.lit(-1)), "$.value", "variant"
    )
    return once(raw_value, lambda value: fitted(value, data_type))


def _entries_to_row_image(entries: Column, table: SourceTable) -> Column:
    """Convert an array of wal2json column entries to a row image, with timestamps as epoch microseconds."""

    def extract_value(field: StructField) -> Column:
        if not is_timestamp(field):
            return _value(entries, field.name, field.dataType)
        text = _value(entries, field.name, StringType())
        if isinstance(field.dataType, TimestampType):
            return F.unix_micros(text.try_cast("timestamp"))
        return micros_from_time(
            F.regexp_extract(text, _TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")
        )

    return F.when(
        entries.isNotNull(),
        F.struct(*(extract_value(field).alias(field.name) for field in table.columns)),
    )
