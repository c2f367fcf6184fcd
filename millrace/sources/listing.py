"""Distributed recursive file listing, run on the executors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.epoch import time_from_micros
from millrace.sources.filesystem import FileSystem

LISTING_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp_ntz"

_ENTRY_SCHEMA = (
    "object_key string, is_folder boolean, size_bytes bigint, modified_us bigint"
)
Batches = Iterable[pa.RecordBatch]


def list_folder(spark: SparkSession, folder: str, fan_out_depth: int = 3) -> DataFrame:
    """List the relative key, size and UTC modification time of every file under ``folder``.

    Spark's file sources skip empty and hidden files and collect their listing on the driver. This function
    distributes the directories in the first ``fan_out_depth`` levels across tasks, which list them with Arrow
    filesystems without opening any files. Object store credentials come from the executors' environment.
    """
    fs = FileSystem(spark)
    if not fs.exists(folder):
        raise FileNotFoundError(folder)
    root_uri = quote(re.sub(r"^s3[an]:", "s3:", fs.qualified(folder)), safe=":/@")
    entries_df = spark.sql(
        "SELECT '' AS object_key, true AS is_folder, 0L AS size_bytes, 0L AS modified_us"
    )
    for _ in range(fan_out_depth):
        entries_df = entries_df.mapInArrow(
            _make_folder_expander(root_uri, recursive=False), _ENTRY_SCHEMA
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
    entries_df = entries_df.mapInArrow(
        _make_folder_expander(root_uri, recursive=True), _ENTRY_SCHEMA
    )
    return entries_df.filter(~F.col("is_folder")).select(
        "object_key",
        "size_bytes",
        time_from_micros(F.col("modified_us")).alias("modified_at"),
    )


def _make_folder_expander(
    root_uri: str, recursive: bool
) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that passes files through and replaces each directory with its contents."""

    def expand_folders(batches: Batches) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        prefix = root.rstrip("/") + "/"
        for batch in batches:
            is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_folder)
            for key in batch["object_key"].filter(is_folder).to_pylist():
                entries = [
                    {
                        "object_key": entry.path.removeprefix(prefix),
                        "is_folder": not entry.is_file,
                        "size_bytes": entry.size or 0,
                        "modified_us": (entry.mtime_ns or 0) // 1000,
                    }
                    for entry in fs.get_file_info(
                        pyarrow.fs.FileSelector(prefix + key, True, recursive)
                    )
                ]
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

    return expand_folders
