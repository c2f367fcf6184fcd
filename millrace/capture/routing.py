"""Route change events to topics based on their source metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.envelope import MESSAGE_SCHEMA
from millrace.sources.files import append_files, read_files

# Topic names always contain dots, so this partition value cannot collide with one.
UNROUTED = "unrouted"


def topic_name(prefix: Column | str) -> Column:
    """Return an event's topic as ``<prefix>.<schema>.<table>``, or null if any part is null."""
    return F.concat(
        F.lit(prefix), F.lit("."), "source.schema", F.lit("."), "source.table"
    )


def route_events(
    event_dfs: Sequence[DataFrame],
    prefix: str,
    folder: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Add a ``topic`` column to each of ``event_dfs`` and append the events to ``folder/route=<topic>/``.

    Each input is written with its own schema, and events without a topic go to ``route=unrouted``. There is no
    shuffle: each task partitions its own rows. Returns the topic, partition and offset of all events in the folder.
    """
    for events_df in event_dfs:
        with_topic_df = events_df.withColumn("topic", topic_name(prefix))
        routed_df = with_topic_df.withColumn(
            "route", F.coalesce(F.url_encode("topic"), F.lit(UNROUTED))
        )
        append_files(routed_df, folder, file_format, partition_by="route")
    return read_files(
        event_dfs[0].sparkSession, folder, file_format, MESSAGE_SCHEMA[:3]
    ).drop("route")
