"""Keyed merge-on-read state, stored as one small delta directory per batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators.joins import filter_by_batch_keys
from millrace.sources.filesystem import FileSystem

FOLDERS_PER_MERGE = 8
_COMPLETE = "_COMPLETE"


class _VersionRange(NamedTuple):
    """A segment: one directory holding versions ``first`` through ``last`` at compaction level ``level``."""

    last: int
    level: int
    first: int
    name: str


class VersionedState:
    """Parquet-backed state with ``schema`` under ``folder``, where each numbered version appends only its own rows.

    ``reduce_fn`` reduces any range of versions to the rows that must be retained, such as the latest row per key. A
    version is committed once its marker file exists. Failed writes are therefore never visible, and a job that
    computes version n from earlier versions is safe to retry.

    Once ``folders_per_merge`` segments accumulate at one level, they are compacted into one segment at the next
    level, from which ``trim_fn`` may drop data that only recent versions need. Write amplification and the number
    of segments to read thus grow logarithmically with the number of versions.

    Only a single writer is supported. It deletes its own segments one compaction after they are superseded;
    segments written by earlier job runs are left for the owner to clean up.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: str,
        reduce_fn: Callable[[DataFrame], DataFrame],
        trim_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.key = key
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = FileSystem(spark)
        self._fold = reduce_fn
        self._trim = trim_fn
        self._folders_per_merge = max(folders_per_merge, 2)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max((segment.last for segment in self._complete_runs()), default=-1) + 1

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to version ``before``, optionally filtered to ``keys``."""
        df = self._scan(self._live_runs(before))
        return self._fold(
            df if keys is None else filter_by_batch_keys(df, keys, [self.key])
        )

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Reduce ``df`` and commit it as ``version``, unless already committed, and return the stored rows."""
        segments = self._live_runs()
        if segments and version < segments[0].last:
            raise ValueError(
                f"{self.folder} is past version {version}; it belongs to another checkpoint"
            )
        if segments and version == segments[0].last:
            return self._scan(segments[:1])
        new_segment = self._write(self._fold(df), version, 0, version)
        self._merge(segments)
        return self._scan([new_segment])

    def superseded_folders(self) -> list[str]:
        """Return the paths of segments that have been compacted into another segment."""
        return [
            f"{self.folder}/{seg.name}"
            for seg in sorted(set(self._complete_runs()) - set(self._live_runs()))
        ]

    def _merge(self, segments: Sequence[_VersionRange]) -> None:
        threshold = self._folders_per_merge
        expired_paths = None
        while (
            len(segments) >= threshold
            and segments[threshold - 1].level <= segments[0].level
        ):
            expired_paths = (
                self.superseded_folders() if expired_paths is None else expired_paths
            )
            tier = [
                segment for segment in segments if segment.level <= segments[0].level
            ]
            df = self._trim(self._fold(self._scan(tier)))
            segments = [
                self._write(
                    df, segments[0].last, segments[0].level + 1, tier[-1].first
                ),
                *segments[len(tier) :],
            ]
        for path in filter(self._files.is_own, expired_paths or ()):
            self._files.discard(path)

    def _write(
        self, df: DataFrame, last_version: int, level: int, first_version: int
    ) -> _VersionRange:
        segment_path = self._files.new_folder(
            f"{self.folder}/{last_version:010d}-{level}-{first_version}"
        )
        df.to(self._schema).sortWithinPartitions(self.key).write.parquet(
            segment_path, "append"
        )
        self._files.create_marker(f"{segment_path}/{_COMPLETE}")
        return _VersionRange(
            last_version, level, first_version, segment_path.rpartition("/")[2]
        )

    def _scan(self, segments: Sequence[_VersionRange]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            *(f"{self.folder}/{segment.name}" for segment in segments)
        )

    def _complete_runs(self) -> list[_VersionRange]:
        markers = self._files.glob(self.folder, f"*/{_COMPLETE}*")
        if any(not marker.endswith(_COMPLETE) for marker in markers):
            raise ValueError(
                f"{self.folder} holds bucketed state; rebuild it in a new folder"
            )
        names = (marker.partition("/")[0] for marker in markers)
        return [_VersionRange(*map(int, name.split("-")[:3]), name) for name in names]

    def _live_runs(self, before: int | None = None) -> list[_VersionRange]:
        """Return segments that cover each version once, newest first. Retries of a segment are interchangeable."""
        live_segments = []
        for segment in sorted(self._complete_runs(), reverse=True):
            if before is None or segment.last < before:
                live_segments.append(segment)
                before = segment.first
        return live_segments
