"""Raw zone layout: ``kafka/<topic>/partition=<p>/<topic>+<p>+<first offset>``, plus a quarantine directory.

Snapshot, archive and streaming writers use the same commit protocol, so they can share a topic directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.envelope import POSITION, POSITION_SCHEMA, event_schema
from millrace.functions.epoch import floor_div
from millrace.operators.frames import create_empty_df
from millrace.session import materialize
from millrace.sources.batch_log import BatchLog
from millrace.sources.files import read_files, spark_format
from millrace.sources.filesystem import FileSystem

TOPICS_FOLDER = "kafka"
PARTITION_FOLDER = "partition"
FIRST_OFFSET = "first_offset"
RECORDS_PER_FILE = 1000
MAX_PRUNING_BLOCKS = 10_000

# Sink connectors pad offsets to fewer digits. This identifies their files, which have no position columns.
_OFFSET_DIGITS = 18
_CONNECTOR_FILES = f"{PARTITION_FOLDER}=*/*+{{{','.join('[0-9]' * n for n in range(1, _OFFSET_DIGITS))}}}.*"
# Spark part file names contain the task number and the file's index within that task.
_PART_FILE = r"\Apart-(\d+)-.*-c(\d+)\."


@dataclass(frozen=True)
class RawZone:
    """Immutable change event files stored under ``root``."""

    spark: SparkSession
    root: str
    file_format: str = "avro"

    @property
    def quarantine_path(self) -> str:
        """The directory for messages that could not be decoded."""
        return f"{self.root}/quarantine"

    def topic_path(self, topic: str) -> str:
        """Return the directory of a topic."""
        return f"{self.root}/{TOPICS_FOLDER}/{topic}"

    def partition_path(self, topic: str, partition: int) -> str:
        """Return the directory of a topic partition."""
        return f"{self.topic_path(topic)}/{PARTITION_FOLDER}={partition}"

    def topics(self) -> list[str]:
        """List the topics that have a directory."""
        return FileSystem(self.spark).glob(f"{self.root}/{TOPICS_FOLDER}", "[^_.]*")

    def has_files(self, topic: str) -> bool:
        """Return whether any data has landed for ``topic``."""
        return FileSystem(self.spark).has_match(self.topic_path(topic), "[^_.]*")

    def read(self, topic: str, image_schema: StructType) -> DataFrame:
        """Read the events for this exact topic name, or return an empty DataFrame if none have landed.

        Fields are matched to ``image_schema`` by name. Fields missing from a file are null.
        """
        if not self.has_files(topic):
            return create_empty_df(self.spark, event_schema(image_schema))
        return read_events(
            self.spark,
            self.topic_path(topic),
            self.file_format,
            event_schema(image_schema),
        )

    def publish(self, topic: str, events: DataFrame, tag: str) -> None:
        """Commit ``events`` as one batch, with one file per partition and ``first_offset``.

        The extra ``first_offset`` column must hold each file's minimum offset, and all rows of a file must be
        in the same Spark partition.
        """
        events_with_partition = events.withColumn(
            PARTITION_FOLDER, F.col("log_partition")
        )
        sorted_events = events_with_partition.sortWithinPartitions(
            PARTITION_FOLDER, FIRST_OFFSET, "log_offset"
        )
        log = self._writable_log(topic)
        with log.staging() as staging_dir:
            writer = sorted_events.write.partitionBy(
                PARTITION_FOLDER, FIRST_OFFSET
            ).option("maxRecordsPerFile", 0)
            staged_path = f"{log.folder}/{staging_dir}/files"
            writer.save(staged_path, spark_format(self.file_format), "append")
            files = self.spark.read.load(
                staged_path, "binaryFile", recursiveFileLookup=True
            )
            old_path = F.substring_index("path", "/", -5)
            partition, offset = (
                F.substring_index(F.split(old_path, "/")[i], "=", -1).cast("long")
                for i in (2, 3)
            )
            log.commit(
                staging_dir,
                files.select(
                    old_path.alias("old"), self._new_path(topic, partition, offset)
                ),
                [tag],
            )

    def publish_in_order(
        self, topic: str, events: DataFrame, tag: str, records_per_file: int
    ) -> None:
        """Commit the ``events`` of one topic partition as one batch. Each task must already hold consecutive offsets.

        No sort is needed, so task memory does not grow with the row count.
        """
        log = self._writable_log(topic)
        with log.staging() as staging_dir:
            staged_path = f"{log.folder}/{staging_dir}/files"
            events.write.save(
                staged_path,
                spark_format(self.file_format),
                "append",
                maxRecordsPerFile=records_per_file,
            )
            old_path = F.concat(F.lit(f"{staging_dir}/files/"), "file_name").alias(
                "old"
            )
            new_path = self._new_path(
                topic, F.col("log_partition"), F.col("log_offset")
            )
            renames = self._first_positions(staged_path, records_per_file).select(
                old_path, new_path
            )
            log.commit(
                staging_dir,
                materialize(renames, f"{log.folder}/{staging_dir}/moves"),
                [tag],
            )

    def published(self, topic: str, pattern: str) -> list[str]:
        """Recover any interrupted commit, then return the tags matching the glob ``pattern``. Intended for writers."""
        log = self._log(topic)
        return log.tags(pattern) if log.recover() else []

    def next_offset(self, topic: str, partition: int) -> int:
        """Return the offset after a partition's latest batch, for writers that assign their own offsets."""
        if last_path := self._log(topic).last_path(f"{PARTITION_FOLDER}={partition}/"):
            positions = read_files(
                self.spark,
                f"{self.topic_path(topic)}/{last_path}",
                self.file_format,
                POSITION_SCHEMA,
            )
            return positions.orderBy(F.desc("log_offset")).first().log_offset + 1
        return 0

    def positions(self, topic: str, blocks: DataFrame, block_size: int) -> DataFrame:
        """Return a superset of the landed positions whose partition and ``offset // block_size`` are in ``blocks``.

        File pruning applies only if all of the topic's files are aligned to ``block_size`` and at most
        ``MAX_PRUNING_BLOCKS`` blocks are requested.
        """
        path = self.topic_path(topic)
        block_tags = self.published(topic, format_block_tag("*"))
        is_aligned = block_tags == [format_block_tag(block_size)] and not FileSystem(
            self.spark
        ).has_match(path, _CONNECTOR_FILES)
        if (
            not is_aligned
            or len(block_rows := blocks.take(MAX_PRUNING_BLOCKS + 1))
            > MAX_PRUNING_BLOCKS
        ):
            return read_events(self.spark, path, self.file_format, POSITION_SCHEMA)
        partition, first_offset = _parse_position_from_filename("_metadata.file_name")
        block_key = F.concat(
            partition.cast("string"),
            F.lit("+"),
            floor_div(first_offset, block_size).cast("string"),
        )
        file_filter = F.coalesce(
            block_key.isin([f"{partition}+{block}" for partition, block in block_rows]),
            F.lit(True),
        )
        return (
            read_files(self.spark, path, self.file_format, POSITION_SCHEMA)
            .filter(file_filter)
            .select(*POSITION)
        )

    def _log(self, topic: str) -> BatchLog:
        return BatchLog(self.spark, self.topic_path(topic))

    def _writable_log(self, topic: str) -> BatchLog:
        log = self._log(topic)
        if FileSystem(self.spark).exists(f"{log.folder}/_spark_metadata"):
            raise ValueError(
                f"{log.folder} belongs to a Spark file sink, whose readers would not see other files"
            )
        return log

    def _first_positions(self, staged_path: str, records_per_file: int) -> DataFrame:
        """Return the ``file_name`` and first position of each staged file, assuming consecutive offsets per task.

        Only each task's first file is read. A task fills a file before rolling over to the next, so the other
        start offsets can be computed from the file index.
        """
        task_id, file_index = (
            F.regexp_extract("file_name", _PART_FILE, group).try_cast("bigint")
            for group in (1, 2)
        )
        file_listing = (
            self.spark.read.load(staged_path, "binaryFile")
            .select("_metadata.file_name")
            .withColumn("task", task_id)
        )
        records = read_files(
            self.spark, staged_path, self.file_format, POSITION_SCHEMA
        ).select("*", "_metadata.file_name")
        first_file_rows = records.filter(file_index == 0).select(
            task_id.alias("task"), *POSITION, F.lit(True).alias("is_record")
        )
        tasks = file_listing.unionByName(
            first_file_rows, allowMissingColumns=True
        ).groupBy("task")
        tasks = tasks.agg(
            F.collect_list("file_name").alias("names"),
            *(F.min(name).alias(name) for name in POSITION),
            (F.count("is_record") == 0).alias("is_empty"),
        )
        files = tasks.select(
            F.explode("names").alias("file_name"), *POSITION, "is_empty"
        )
        # Skip files from empty tasks. Keep files with unexpected names so that they fail the batch.
        files = files.filter(~F.col("is_empty") | file_index.isNull())
        first_offset = F.col("log_offset") + file_index * records_per_file
        return files.select(
            "file_name", "log_partition", first_offset.alias("log_offset")
        )

    def _new_path(self, topic: str, partition: Column, first_offset: Column) -> Column:
        template = f"{PARTITION_FOLDER}=%d/%s+%d+%0{_OFFSET_DIGITS}d.%s"
        path = F.format_string(
            template,
            partition,
            F.lit(topic),
            partition,
            first_offset,
            F.lit(self.file_format),
        )
        is_missing_position = partition.isNull() | first_offset.isNull()
        return (
            F.when(is_missing_position, F.raise_error("an event has no position"))
            .otherwise(path)
            .alias("new")
        )


def format_block_tag(block_size: int | str) -> str:
    """Return the tag for a batch of broker messages whose files never cross a ``block_size`` offset boundary."""
    return f"blocks-{block_size}"


def read_events(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the events in a topic directory, with their positions and the columns of ``schema``.

    Sink connector records have no position columns, so their positions are derived from the file names.
    """
    schema = StructType(
        [*POSITION_SCHEMA, *(field for field in schema if field.name not in POSITION)]
    )
    events = read_files(spark, path, file_format, schema)
    if FileSystem(spark).has_match(path, _CONNECTOR_FILES):
        events = _with_positions_from_filenames(events)
    return events.select(*schema.names)


def _parse_position_from_filename(file_name_col: str) -> tuple[Column, Column]:
    partition, first_offset = (
        F.regexp_extract(file_name_col, r"\+(\d+)\+(\d+)\.\w+$", group)
        for group in (1, 2)
    )
    return partition.try_cast("int"), first_offset.try_cast("bigint")


def _with_positions_from_filenames(events: DataFrame) -> DataFrame:
    """Fill null positions from the ``<topic>+<partition>+<first offset>`` file name and the row index in the file."""
    records = events.select(
        "*", "_metadata.file_name", F.monotonically_increasing_id().alias("read_order")
    )
    partition, first_offset = _parse_position_from_filename("file_name")
    row_index = (
        F.row_number().over(Window.partitionBy("file_name").orderBy("read_order")) - 1
    )
    return records.withColumns(
        {
            "log_partition": F.coalesce("log_partition", partition),
            "log_offset": F.coalesce("log_offset", first_offset + row_index),
        }
    )
