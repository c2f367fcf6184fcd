"""Compact the small files that appends leave in a partitioned plain Parquet table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from millrace.operators.frames import create_local_df
from millrace.session import run_concurrently
from millrace.sources.filesystem import FileSystem
from millrace.sources.tables import (
    CODEC_PROPERTY,
    PartitionValue,
    Table,
    in_partitions,
    to_partition_value,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024
_COMPACTION_MARKER = ".compacting"


def get_partition_stats(df: DataFrame, partition_column: str) -> DataFrame:
    """Return the ``file_count``, ``size_bytes`` and ``folder`` of each partition in a file scan."""
    files_df = df.select(
        partition_column, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(partition_column).agg(
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("size_bytes"),
        F.regexp_replace(F.min("file_path"), "/[^/]*$", "").alias("folder"),
    )


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[PartitionValue]:
    """Compact partitions whose average file size is under half of ``target_bytes``, and return their values.

    Plain files cannot be swapped atomically, but a partition's catalog location can. Each partition is
    therefore pointed at a compacted copy, its original directory is rewritten from that copy, and its
    location is then restored. An interruption never loses or duplicates rows, and the next run finishes
    the work. After that, the interrupted run's ``.compacting`` directory next to the table can be deleted.
    Pause loads into the table while this runs.
    """
    if not table.is_plain_files:
        raise ValueError(
            f"{table.name} is a {table.table_format} table; use that format's own compaction"
        )
    column = table.partition_column()
    table_root = table.layout().location
    stats = _collect_partition_stats(table.read(), column)
    to_compact = [
        part
        for part in stats
        if _needs_compaction(part, target_bytes)
        or f"{_COMPACTION_MARKER}-" in part.folder
    ]
    if not to_compact:
        return []

    def set_partition_locations(root: str) -> None:
        def set_location(part: Row) -> None:
            table.point_partition(
                column,
                part[column],
                f"{root}/{unquote(part.folder.rpartition('/')[2])}",
            )

        run_concurrently(table.spark, set_location, to_compact)

    values = [part[column] for part in to_compact]
    with FileSystem(table.spark).working_folder(
        table_root + _COMPACTION_MARKER
    ) as temp_root:
        _write_compacted_partitions(
            table,
            table.read().filter(in_partitions(column, values)),
            to_compact,
            temp_root,
            target_bytes,
        )
        set_partition_locations(temp_root)
        copy_df = table.spark.read.load(temp_root, table.table_format, table.schema)
        # Compacted data compresses better, so recompute the file counts from the copy's size.
        _write_compacted_partitions(
            table,
            copy_df,
            _collect_partition_stats(copy_df, column),
            table_root,
            target_bytes,
        )
        set_partition_locations(table_root)
    return values


def _collect_partition_stats(df: DataFrame, column: str) -> list[Row]:
    return (
        get_partition_stats(df, column)
        .withColumn(column, to_partition_value(column))
        .collect()
    )


def _needs_compaction(part: Row, target_bytes: int) -> bool:
    return part.file_count > 1 and part.size_bytes / part.file_count < target_bytes / 2


def _write_compacted_partitions(
    table: Table, df: DataFrame, stats: Sequence[Row], root: str, target_bytes: int
) -> None:
    """Write the partitions in ``stats`` under ``root``, using one task per file of about ``target_bytes``."""
    layout = table.layout()
    (partition_column,) = layout.partitions
    file_counts = [max(1, round(part.size_bytes / target_bytes)) for part in stats]
    task_offsets = [0, *accumulate(file_counts)]
    task_ranges = zip(
        (part[partition_column] for part in stats), task_offsets, file_counts
    )
    task_ranges_df = create_local_df(
        table.spark, task_ranges, "_value string, _first int, _files int"
    )
    # Salt by file name and row index, which distributes duplicate rows too and is deterministic across task retries.
    salted_df = df.withColumn(
        "_spread", F.hash("_metadata.file_name", "_metadata.row_index")
    )
    joined_df = salted_df.join(
        task_ranges_df, to_partition_value(partition_column).eqNullSafe(F.col("_value"))
    )
    task_id = F.col("_first") + F.pmod("_spread", "_files")
    joined_df.repartitionById(task_offsets[-1], task_id).drop(
        "_spread", *task_ranges_df.columns
    ).write.save(
        root,
        table.table_format,
        mode="overwrite",
        partitionBy=partition_column,
        partitionOverwriteMode="dynamic",
        compression=layout.properties.get(CODEC_PROPERTY, "snappy"),
    )
