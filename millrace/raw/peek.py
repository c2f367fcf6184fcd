"""Preview the first records of each topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.envelope import POSITION, row_id
from millrace.operators.frames import union_tables
from millrace.operators.latest import take_first_distinct
from millrace.session import run_concurrently


def get_first_events(
    topics: Mapping[str, DataFrame], limit: int
) -> dict[str, DataFrame]:
    """Return the first ``limit`` distinct events of each topic, ordered by partition and then offset."""
    spark = next(iter(topics.values())).sparkSession
    first_events = run_concurrently(
        spark,
        lambda events: take_first_distinct(events, POSITION, limit),
        topics.values(),
    )
    return dict(zip(topics, first_events))


def preview_topics(topics: Mapping[str, DataFrame], limit: int = 5) -> DataFrame:
    """Return a numbered summary row for each of the first ``limit`` events per topic."""
    previews = union_tables(
        get_first_events(topics, limit),
        lambda events: events.select(
            *POSITION,
            "op",
            row_id().alias("row_id"),
            F.col("source.snapshot").alias("snapshot_phase"),
            "source.lsn",
            "ts_ms",
        ),
    )
    sample_no = F.row_number().over(Window.partitionBy("table_name").orderBy(*POSITION))
    return previews.select(
        "table_name", sample_no.alias("sample_no"), *previews.columns[1:]
    )
