"""Write pages to ZIP-packaged web archives (WACZ), deduplicating identical payloads."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.archive_reader import MANIFEST, list_archives
from millrace.llm.batches import SLICE_BYTES, flatten_bytes, slices, stored, encode_utf8
from millrace.llm.warc_records import Capture, build_page_record, payload_digest
from millrace.operators.joins import join_lookup
from millrace.sources.byte_ranges import resolve_path
from millrace.sources.filesystem import FileSystem

MAX_ARCHIVE_BYTES = 1 << 30
# Capped because each archive's index is sorted in memory.
MAX_ARCHIVE_RECORDS = 100_000
WARC_NAME = "data.warc.gz"

_URL_PARTS = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?(?P<host>[^/?#]*)/?(?P<rest>[^#]*)"
)

PageRow = tuple[Capture, bytes, Capture | None]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``output_dir``, which must not exist.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ID is written as a
    response and the rest as revisits. Null IDs sort lowest, and rows tied for the largest ID are all responses. Null
    HTML becomes an empty payload, a null URL becomes ``about:blank``, other columns are ignored, and empty input
    produces no archives.

    Each task attempt writes uniquely named files, and only those listed in the manifest that Spark commits are part of
    the output. A lost executor can therefore leave an orphaned file, but cannot cause missing or duplicate records.

    Returns:
        The manifest, listing each ``archive`` with its ``n_records``.
    """
    spark = pages.sparkSession
    fs = FileSystem(pages.sparkSession)
    output_dir, warc_date = (
        fs.qualified(output_dir),
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    if fs.exists(output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    fs.make_folder(output_dir)

    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
    )
    hashed_pages = pages.select(
        page.alias("page"), encode_utf8("html").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    duplicates = hashed_pages.filter(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    duplicates = duplicates.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    hashed_pages = join_lookup(
        hashed_pages, stored(duplicates.drop("copies"), "shared-payloads"), "digest"
    )
    original = F.when(
        ~F.col("original.page_id").eqNullSafe(F.col("page.page_id")), F.col("original")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_rows = _iter_page_rows(batches)
        for first_row in page_rows:
            name = f"{uuid.uuid4().hex}.wacz"
            n_records = _write_archive(
                f"{output_dir}/{name}",
                chain([first_row], page_rows),
                warc_date,
                max_archive_bytes,
            )
            yield pa.record_batch({"name": [name], "n_records": [n_records]})

    records = hashed_pages.select("page", "payload", original.alias("original"))
    manifest = records.mapInArrow(write_partition, "name string, n_records long")
    manifest.write.parquet(f"{output_dir}/{MANIFEST}")
    return list_archives(spark, output_dir)


def _iter_page_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[PageRow]:
    for batch in batches:
        for row_slice in slices(flatten_bytes(batch["payload"])[1], SLICE_BYTES):
            for page, payload, original in zip(*batch[row_slice].to_pydict().values()):
                yield Capture(**page), payload, original and Capture(**original)


def _write_archive(
    uri: str, rows: Iterator[PageRow], warc_date: str, max_bytes: int
) -> int:
    """Write rows until the archive reaches its size or record limit, and return the number written.

    The WARC is stored without ZIP compression so that the indexed byte ranges stay valid.
    """
    fs, path = resolve_path(uri)
    timestamp = re.sub(r"\D", "", warc_date)
    checksum = hashlib.sha256()
    size = 0
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]
    with fs.open_output_stream(path) as file, zipfile.ZipFile(file, "w") as zip_file:
        with zip_file.open(f"archive/{WARC_NAME}", "w", force_zip64=True) as warc:
            for page, payload, original in rows:
                url, digest = page.target, payload_digest(payload)
                record = build_page_record(page, payload, digest, warc_date, original)
                entry = {
                    "url": url,
                    "mime": "warc/revisit" if original else "text/html",
                    "status": 200,
                }
                entry |= {
                    "digest": f"sha1:{digest}",
                    "filename": WARC_NAME,
                    "offset": size,
                    "length": len(record),
                }
                index_lines.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}")
                page_lines.append(json.dumps({"url": url, "ts": warc_date}))
                checksum.update(record)
                size += warc.write(record)
                if size >= max_bytes or len(index_lines) >= MAX_ARCHIVE_RECORDS:
                    break
        resources = [
            _resource_descriptor(f"archive/{WARC_NAME}", checksum.hexdigest(), size)
        ]
        for name, lines in (
            ("indexes/index.cdxj", sorted(index_lines)),
            ("pages/pages.jsonl", page_lines),
        ):
            zip_file.writestr(
                name,
                content := "\n".join([*lines, ""]).encode(),
                zipfile.ZIP_DEFLATED,
                compresslevel=1,
            )
            resources.append(
                _resource_descriptor(
                    name, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        package_descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": warc_date,
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(package_descriptor))
    return len(index_lines)


def _resource_descriptor(path: str, sha256: str, size: int) -> dict[str, object]:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _surt_key(url: str) -> str:
    """Return the SURT sort key used by archive indexes: the URL with its host reversed, e.g. ``org,example)/path``."""
    parts = _URL_PARTS.match(url.lower())
    return f"{','.join(reversed(parts['host'].split('.')))})/{parts['rest']}".lstrip(
        "!"
    )
