"""Validate and run file moves on the executors using Arrow filesystems."""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from millrace.sources.byte_ranges import resolve_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MoveOperation = Callable[[FileSystem, str, str], bool]


def try_moves_on_executors(
    operation: MoveOperation, moves_df: DataFrame, root_uri: str
) -> dict[str, str]:
    """Apply ``operation`` to each ``old``/``new`` path pair under ``root_uri`` and return the moves still pending.

    The caller should retry those through Hadoop, which reports real errors and supports filesystems Arrow does not.
    """

    def try_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_pending = [True] * len(batch)
            with suppress(OSError, pa.ArrowException):
                store, root = resolve_path(root_uri)
                for index, row in enumerate(batch.to_pylist()):
                    is_pending[index] = not operation(
                        store, f"{root}/{row['old']}", f"{root}/{row['new']}"
                    )
            yield batch.filter(pa.array(is_pending, pa.bool_()))

    paths_df = moves_df.select("old", "new").repartition(
        moves_df.sparkSession.sparkContext.defaultParallelism, "new"
    )
    return dict(paths_df.mapInArrow(try_moves, paths_df.schema).collect())


def can_move(store: FileSystem, old: str, new: str) -> bool:
    """Return whether the source exists and the destination does not."""
    return _exists(store, old) and not _exists(store, new)


def move(store: FileSystem, old: str, new: str) -> bool:
    """Idempotently move a file and its Hadoop checksum file, and return whether the destination exists."""
    if not can_move(store, old, new):
        return _exists(store, new)
    store.create_dir(posixpath.dirname(new))
    store.move(old, new)
    if _exists(store, _checksum_path(old)):
        store.move(_checksum_path(old), _checksum_path(new))
    return True


def _exists(store: FileSystem, path: str) -> bool:
    return store.get_file_info(path).type != FileType.NotFound


def _checksum_path(path: str) -> str:
    folder, name = posixpath.split(path)
    return f"{folder}/.{name}.crc"
