"""Load stage tables from streams with exactly-once semantics.

Spark retries a micro-batch if the query stopped before committing it. Every row therefore carries its batch's
``load_id``, and a retry appends only the rows still missing from the table. This also recovers from
partial writes. See :func:`millrace.streaming.runner.start` for ``every``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.capture.decode import drop_tombstones
from millrace.functions.envelope import envelope_schema
from millrace.functions.json_text import is_json_object, parse_json
from millrace.operators.frames import evaluate_once
from millrace.plans.spec import TableSpec
from millrace.session import cached, run_concurrently
from millrace.sources.files import stream_files
from millrace.sources.filesystem import FileSystem
from millrace.sources.lake import Lake
from millrace.sources.tables import Table, quoted
from millrace.stage.load import ensure_table, require_raw
from millrace.stage.transform import build_stage_rows
from millrace.streaming.runner import start

LOAD_ID = "load_id"


@dataclass(frozen=True)
class MicroBatchLoad:
    """Identifies a stream's micro-batch and records whether an earlier attempt may have partially written it."""

    id: str
    is_retry: bool

    @classmethod
    def begin(cls, fs: FileSystem, checkpoint: str, batch_id: int) -> MicroBatchLoad:
        """Create an attempt marker for the batch, so that only retries need to check the tables for existing rows."""
        is_first_attempt = fs.create_marker(f"{checkpoint}/attempts/{batch_id}")
        return cls(f"{fs.path_id(checkpoint)}-{batch_id}", not is_first_attempt)

    def append(
        self, table: Table, df: DataFrame, tags: Mapping[str, object] | None = None
    ) -> None:
        """Idempotently append ``df`` to ``table`` under this load ID. New rows get ``tags`` as constant columns."""
        if self.is_retry:
            table.find_new_files()
            existing_df = table.read().filter(F.col(LOAD_ID) == self.id)
            df = df.exceptAll(existing_df.select(*map(quoted, df.columns)))
        constants = {**(tags or {}), LOAD_ID: self.id}
        table.append(
            df.withColumns({name: F.lit(value) for name, value in constants.items()})
        )


def stage_stream(
    lake: Lake,
    spec: TableSpec,
    events: DataFrame,
    tags: Mapping[str, object] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stage the ``events`` stream according to ``spec``, adding ``tags`` as constant columns to this run's rows."""
    table = _ensure_target_table(
        lake, spec, build_stage_rows(events, spec, tags).schema
    )
    # Several sources may write to the same table, so each needs its own checkpoint.
    checkpoint = lake.checkpoint(
        f"stage-{spec.name}-{FileSystem(lake.spark).path_id(spec.source_path)}"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        MicroBatchLoad.begin(FileSystem(lake.spark), checkpoint, batch_id).append(
            table, batch_df, tags
        )

    return start(
        lake.spark,
        build_stage_rows(events, spec).writeStream.foreachBatch(append_batch),
        checkpoint,
        every,
    )


def stage_new_files(
    lake: Lake,
    spec: TableSpec,
    schema: StructType | None = None,
    tags: Mapping[str, object] | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally stage the new raw files of ``spec``. If ``schema`` is omitted, it is inferred from the files."""
    schema = schema or require_raw(lake.spark, spec).schema
    events = stream_files(
        lake.spark, spec.source_path, spec.format, schema, files_per_batch
    )
    return stage_stream(lake, spec, events, tags, every)


def fan_out(
    lake: Lake,
    messages: DataFrame,
    specs: Mapping[str, TableSpec],
    image_schemas: Mapping[str, StructType],
    every: str | None = None,
) -> StreamingQuery:
    """Route a multi-topic stream of JSON messages to the stage table of each topic in ``specs``.

    Messages whose value is not a well-formed JSON object go to the ``messages`` quarantine table.
    """
    checkpoint = lake.checkpoint("fan-out")
    quarantine = lake.table("quarantine", "messages")
    flagged_df = drop_tombstones(messages).withColumn(
        "well_formed", is_json_object(F.col("msg_value"))
    )

    def build_topic_rows(df: DataFrame, topic: str) -> DataFrame:
        topic_df = df.filter(F.col("well_formed") & (F.col("topic") == topic))
        parsed_df = evaluate_once(
            topic_df,
            event=parse_json(F.col("msg_value"), envelope_schema(image_schemas[topic])),
        )
        return build_stage_rows(
            parsed_df.select(*messages.columns, "event.*"), specs[topic]
        )

    def ensure_topic_table(topic: str) -> Table:
        return _ensure_target_table(
            lake, specs[topic], build_topic_rows(flagged_df, topic).schema
        )

    tables = dict(zip(specs, run_concurrently(lake.spark, ensure_topic_table, specs)))
    if not quarantine.exists():
        quarantine.create(_with_load_id(messages.schema))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = MicroBatchLoad.begin(FileSystem(lake.spark), checkpoint, batch_id)
        with cached(batch_df):
            # This pass materializes the cache once and avoids empty writes for topics with no messages.
            active_topics, all_well_formed = batch_df.agg(
                F.collect_set(F.when(F.col("topic").isin(*specs), F.col("topic"))),
                F.bool_and("well_formed"),
            ).first()
            run_concurrently(
                lake.spark,
                lambda topic: load.append(
                    tables[topic], build_topic_rows(batch_df, topic)
                ),
                active_topics,
            )
            if all_well_formed is False:
                load.append(
                    quarantine,
                    batch_df.filter(~F.col("well_formed")).drop("well_formed"),
                )

    return start(
        lake.spark, flagged_df.writeStream.foreachBatch(append_batch), checkpoint, every
    )


def _with_load_id(schema: StructType) -> StructType:
    return StructType(list(schema)).add(LOAD_ID, "string")


def _ensure_target_table(lake: Lake, spec: TableSpec, schema: StructType) -> Table:
    """Get or create the stage table, adding the ``load_id`` column if the batch job created the table without it."""
    schema = _with_load_id(schema)
    table = ensure_table(lake, spec, schema)
    if LOAD_ID not in table.schema.names:
        table.add_columns([schema[LOAD_ID]])
    return table
