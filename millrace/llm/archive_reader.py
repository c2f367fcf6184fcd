"""Read ZIP-packaged web archives (WACZ) without extracting them.

The ZIP central directory locates the WARC members and their CDXJ indexes. The indexes are loaded into a DataFrame
of byte ranges, which can be filtered so that only the selected ranges are read.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import warc_records, zip_directory
from millrace.llm.batches import arrow_type_of, temp_column_name
from millrace.operators.joins import join_lookup
from millrace.sources.byte_ranges import resolve_path

MANIFEST = "manifest"
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
TASK_BYTES = 1 << 23
READ_BYTES = 1 << 20
INDEX_BATCH_SIZE = 10_000

_INDEX_SCHEMA = "archive string, url string, timestamp string, mime string, offset long, length long"
_RECORD_SCHEMA = (
    "record_type string, record_id string, refers_to_record string, page_id long, url string, date string, "
    "payload binary, payload_bytes long, payload_digest string, intact boolean"
)


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the URI of each ``archive`` committed by :func:`~millrace.llm.archive_writer.write_archives`."""
    return spark.read.parquet(f"{archive_dir}/{MANIFEST}").withColumn(
        "archive", F.concat(F.lit(f"{archive_dir}/"), "name")
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read the URL, timestamp, MIME type and byte range of records indexed in each distinct, non-null ``archive``."""
    row_type = arrow_type_of(_INDEX_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["archive"].to_pylist()):
            for rows in batched(_read_index_rows(uri), INDEX_BATCH_SIZE):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    archive_uris = (
        archives.select("archive")
        .dropna()
        .repartition(_num_partitions(archives), "archive")
        .distinct()
    )
    return archive_uris.mapInArrow(read_partition, _INDEX_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Read the :class:`~millrace.llm.warc_records.Record` for each row returned by :func:`read_index`.

    Each archive is split across tasks by offset, and contiguous records are fetched in one read. Rows with a null
    archive, offset or length are skipped, and duplicate rows yield duplicate records. A corrupt archive fails the job.
    """
    row_type = arrow_type_of(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for uri, archive_rows in groupby(rows, lambda row: row[0]):
            fs, path = resolve_path(uri)
            with fs.open_input_file(path) as file:
                for records in read_byte_ranges(
                    file, (row[1:] for row in archive_rows)
                ):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(map(warc_records.parse, records), row_type)
                    )

    ranges = index.select("archive", "offset", "length").dropna()
    partitioned_ranges = ranges.repartition(
        _num_partitions(index), "archive", F.floor(F.col("offset") / TASK_BYTES)
    )
    return partitioned_ranges.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the response it references, and add that page's ID as ``refers_to``.

    These columns are null if the response is not in ``records``. The input is scanned twice, so materialize it first
    and drop ``payload`` if it is not needed. Other columns pass through unchanged.
    """
    join_key = temp_column_name()
    original_col = temp_column_name()
    payload_cols = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in records.columns
    ]
    responses = records.filter(F.col("record_type") == warc_records.RESPONSE)
    original = F.max(F.struct("page_id", *payload_cols)).alias(original_col)
    originals = responses.groupBy(F.col("record_id").alias(join_key)).agg(original)
    is_revisit = F.col("record_type") == warc_records.REVISIT
    keyed_records = records.withColumn(
        join_key,
        F.when(is_revisit, F.col("refers_to_record")).otherwise(F.col("record_id")),
    )
    resolved_cols = {
        name: F.when(is_revisit, F.col(original_col)[name]).otherwise(F.col(name))
        for name in payload_cols
    }
    resolved_cols["refers_to"] = F.when(is_revisit, F.col(original_col)["page_id"])
    return (
        join_lookup(keyed_records, originals, join_key)
        .withColumns(resolved_cols)
        .drop(join_key, original_col)
    )


def read_byte_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[list[bytes]]:
    """Yield the bytes of each ``(offset, length)`` range, as one list per read.

    Contiguous ranges are coalesced into reads of up to roughly ``READ_BYTES``.
    """

    def read_contiguous(range_group: list[tuple[int, int]]) -> list[bytes]:
        start = range_group[0][0]
        data = file.read_at(sum(range_group[-1]) - start, start)
        return [
            data[offset - start : offset - start + length]
            for offset, length in range_group
        ]

    range_group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if range_group and (
            offset != sum(range_group[-1]) or offset - range_group[0][0] > READ_BYTES
        ):
            yield read_contiguous(range_group)
            range_group = []
        range_group.append((offset, length))
    if range_group:
        yield read_contiguous(range_group)


def _num_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    An explicit count stops AQE from coalescing partitions whose rows are small but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _read_index_rows(uri: str) -> Iterator[tuple]:
    fs, path = resolve_path(uri)
    with fs.open_input_file(path) as file:
        members = zip_directory.list_members(file)
        warcs = {
            posixpath.basename(member.name): member
            for member in members
            if member.name.startswith("archive/")
        }
        indexes = [
            member
            for member in members
            if member.name.startswith("indexes/")
            and member.name.endswith(INDEX_SUFFIXES)
        ]
        if not indexes:
            raise ValueError(f"{uri} has no index")
        for line in (
            line
            for index in indexes
            for line in _lines(file, index)
            if line.strip() and line[:1] != b"!"
        ):
            _, timestamp, entry_json = line.decode().split(" ", 2)
            entry = json.loads(entry_json)
            warc, offset, length = (
                warcs.get(entry["filename"]),
                int(entry["offset"]),
                int(entry["length"]),
            )
            if (
                not warc
                or warc.method != zip_directory.STORED
                or offset + length > warc.length
            ):
                raise ValueError(
                    f"{uri} does not hold {entry['filename']} whole and without ZIP compression"
                )
            yield uri, entry.get("url"), timestamp, entry.get(
                "mime"
            ), warc.offset + offset, length


def _lines(file: pa.NativeFile, member: zip_directory.Member) -> Iterator[bytes]:
    chunks = zip_directory.content(file, member)
    remainder = b""
    for chunk in (
        zip_directory.decompress_chunks(chunks, zip_directory.GZIP_FRAMING)
        if member.name.endswith(".gz")
        else chunks
    ):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder
