"""Atomically commit a batch of named files to a directory, so readers see all of them or none.

A writer logs the destinations of its staged files, moves them, and then marks the commit record as done. Readers skip
files from batches that were incomplete when the read began. If a writer is interrupted, the next one finishes its moves.
Small batches store their moves inline. Larger ones reference a Parquet manifest and are checked and moved on executors.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.filesystem import FileSystem
from millrace.sources.moves import MoveOperation, can_move, move, try_moves_on_executors

# Batches up to this size, including most micro-batches, do not justify a manifest and its extra Spark jobs.
MAX_INLINE_MOVES = 32


class BatchLog:
    """Sequential commit log for the batches in ``folder``. If two writers commit concurrently, one fails."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._files = FileSystem(spark)
        self._records = f"{folder}/_batches"
        self._spark = spark

    def done(self) -> int:
        """Return the number of completed batches."""

        def is_incomplete(batch_id: int) -> bool:
            return not self._files.exists(f"{self._records}/{batch_id}.done")

        upper_bound = 0
        while not is_incomplete(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_incomplete)

    def without_batches_from(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Filter a scan of the directory to exclude files from ``batch_id`` and later batches, complete or not."""
        while record := self._record(batch_id):
            file_name = rows.metadataColumn("_metadata")["file_name"]
            if "manifest" in record:
                excluded_files = self._manifest(record).select(
                    F.substring_index("new", "/", -1).alias("name")
                )
                # A broadcast join preserves the row order within each file.
                rows = rows.join(
                    F.broadcast(excluded_files),
                    file_name == excluded_files["name"],
                    "anti",
                )
            else:
                rows = rows.filter(
                    ~file_name.isin(
                        list(map(posixpath.basename, record["moves"].values()))
                    )
                )
            batch_id += 1
        return rows

    def last_path(self, prefix: str) -> str | None:
        """Return the greatest relative path starting with ``prefix`` in the latest completed batch that has one."""
        for record in map(self._record, reversed(range(self.done()))):
            if "manifest" in record:
                max_path = (
                    self._manifest(record)
                    .filter(F.col("new").startswith(prefix))
                    .agg(F.max("new"))
                    .first()[0]
                )
            else:
                max_path = max(
                    (dst for dst in record["moves"].values() if dst.startswith(prefix)),
                    default=None,
                )
            if max_path:
                return max_path
        return None

    def tags(self, pattern: str) -> list[str]:
        """Return the tags of completed batches, filtered by the glob ``pattern``. Call :meth:`recover` first."""
        return self._files.glob(f"{self._records}/tags", pattern)

    def recover(self) -> int:
        """Complete any interrupted commit and return the next batch id."""
        batch_id = self.done()
        if not (record := self._record(batch_id)):
            return batch_id
        self._finish(batch_id, record)
        return batch_id + 1

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a hidden directory, relative to ``folder``, for staging a batch before :meth:`commit`."""
        with self._files.working_folder(f"{self.folder}/_staging") as path:
            yield posixpath.basename(path)

    def commit(
        self, staging_dir: str, moves: DataFrame, tags: Sequence[str] = ()
    ) -> None:
        """Move staged files from ``old`` to ``new``, both relative to ``folder``, and record the batch's ``tags``."""
        batch_id = self.recover()
        temp_path = f"{self.folder}/{staging_dir}/record"
        record = {"tags": list(tags)}
        if (
            len(
                first_moves := moves.select("old", "new")
                .coalesce(1)
                .take(MAX_INLINE_MOVES + 1)
            )
            <= MAX_INLINE_MOVES
        ):
            record["moves"] = dict(sorted(first_moves))
        else:
            record["manifest"] = f"manifests/{staging_dir.lstrip('_')}"
            moves.write.parquet(f"{self._records}/{record['manifest']}")
        for dst in self._left_by_tasks(can_move, record).values():
            if self._files.exists(f"{self.folder}/{dst}"):
                raise FileExistsError(f"{self.folder}/{dst} exists already")
        self._files.write_text(temp_path, json.dumps(record))
        self._files.make_folder(self._records)
        self._files.rename(temp_path, f"{self._records}/{batch_id}")
        self._finish(batch_id, record)

    def _finish(self, batch_id: int, record: dict) -> None:
        remaining_moves = self._left_by_tasks(move, record)
        for parent in set(map(posixpath.dirname, remaining_moves.values())):
            self._files.make_folder(f"{self.folder}/{parent}")
        for src, dst in remaining_moves.items():
            if not self._files.exists(f"{self.folder}/{dst}"):
                self._files.rename(f"{self.folder}/{src}", f"{self.folder}/{dst}")
        for marker in (*(f"tags/{tag}" for tag in record["tags"]), f"{batch_id}.done"):
            self._files.create_marker(f"{self._records}/{marker}")

    def _left_by_tasks(self, operation: MoveOperation, record: dict) -> dict[str, str]:
        if "manifest" not in record:
            return record["moves"]
        return try_moves_on_executors(
            operation, self._manifest(record), self._files.qualified(self.folder)
        )

    def _manifest(self, record: dict) -> DataFrame:
        return self._spark.read.schema("old string, new string").parquet(
            f"{self._records}/{record['manifest']}"
        )

    def _record(self, batch_id: int) -> dict | None:
        path = f"{self._records}/{batch_id}"
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )
