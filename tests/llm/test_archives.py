"""Test lossless web archive round trips, and the ZIP reader against files written by ``zipfile``."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import random
import shutil
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import archive_reader, queries, warc_records, zip_directory
from millrace.llm.archive_reader import (
    list_archives,
    read_index,
    read_records,
    resolve_revisits,
)
from millrace.llm.archive_writer import write_archives
from millrace.operators.frames import create_local_df
from tests.llm.support import generate_prose
from tests.support import values


def make_pages_df(spark, rows):
    return create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)


def make_zip(members: dict[str, tuple[bytes, int]], comment: bytes = b"") -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as zip_file:
        zip_file.comment = comment
        for name, (content, method) in members.items():
            zip_file.writestr(name, content, method)
    return buffer.getvalue()


def test_round_trip_job_reads_back_all_sample_pages(spark, corpus):
    pages_df = queries.read_corpus_table(spark, corpus, "pages")
    pages = [
        (page_id, html.encode())
        for page_id, html in values(pages_df, "page_id", "html")
    ]
    max_id_by_payload = {payload: page_id for page_id, payload in pages}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None, True)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload], True)
        )
        for page_id, payload in pages
    ]
    result = queries.archive_round_trip(spark, corpus)
    assert values(result, *result.columns) == expected


def test_round_trip_handles_edge_case_pages(spark, tmp_path):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\r\n"
    long_page = generate_prose(random.Random(0), 500_000)
    rows = [
        (None, "u", "same"),
        (1, "u", "same"),
        (2, None, None),
        (3, "", ""),
        (4, "a b\r\nX: y", warc_like_text),
    ]
    rows += [(5, "ü", long_page), (9, "v", "same"), (9, "v", "same")]
    pages = make_pages_df(spark, rows).withColumns(
        {name: F.lit(7) for name in ("digest", "payload", "original")}
    )
    archives = write_archives(
        pages, str(tmp_path / "with space"), max_archive_bytes=600
    )
    records = resolve_revisits(read_records(read_index(archives))).withColumn(
        "html", F.col("payload").cast("string")
    )
    assert values(records, "page_id", "url", "html", "record_type", "refers_to") == [
        (None, "u", "same", "revisit", 9),
        (1, "u", "same", "revisit", 9),
        (2, "about:blank", "", "revisit", 3),
        (3, "about:blank", "", "response", None),
        (4, "a%20b%0D%0AX:%20y", warc_like_text, "response", None),
        (5, "ü", long_page, "response", None),
        *[(9, "v", "same", "response", None)] * 2,
    ]
    assert archives.count() > 2


def test_writes_valid_wacz_and_ignores_orphan_files_from_failed_tasks(spark, tmp_path):
    output_dir = tmp_path / "archives"
    write_archives(
        make_pages_df(spark, [(i, f"http://a.example/{i}", "hi") for i in range(9)]),
        str(output_dir),
        None,
        3,
    )
    for path in list(output_dir.glob("*.wacz")):
        with zipfile.ZipFile(path) as zip_file:
            for resource in json.loads(zip_file.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(zip_file.read(resource['path'])).hexdigest()}"
                )
            assert gzip.decompress(zip_file.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            assert zip_file.read("indexes/index.cdxj").startswith(b"example,a)/")
        shutil.copy(path, output_dir / f"stray-{path.name}")
    index = read_index(list_archives(spark, str(output_dir)))
    assert values(read_records(index), "page_id", "record_type") == [
        (i, "response") for i in range(9)
    ]
    assert values(
        read_records(index.filter(F.col("url").endswith("/4"))), "page_id"
    ) == [4]
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), str(output_dir))


def test_handles_null_and_duplicate_index_rows_and_extra_record_columns(
    spark, tmp_path
):
    index = read_index(
        write_archives(
            make_pages_df(spark, [(1, "u", "same"), (2, "v", "same")]),
            str(tmp_path / "odd"),
        )
    )
    index = index.union(index.filter("url = 'u'")).union(
        index.withColumn("offset", F.lit(None))
    )
    records = resolve_revisits(
        read_records(index).withColumns({name: F.lit(7) for name in ("named", "of")})
    )
    assert values(records, "page_id", "refers_to", "named", "of") == [
        (1, 2, 7, 7),
        (1, 2, 7, 7),
        (2, None, 7, 7),
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = write_archives(make_pages_df(spark, []), str(tmp_path / "none"))
    assert (
        archives.count()
        == resolve_revisits(read_records(read_index(archives))).count()
        == 0
    )


@pytest.mark.parametrize("zip64_from", [2**31, 50])
def test_reads_members_of_zip_and_zip64_files(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "a": (b"x" * 99, 0),
        "dir/é": (b"PK\5\6" * 900_000, 8),
        "empty": (b"", 0),
        "late": (b"abc", 0),
    }
    data = make_zip(
        contents, comment=b"PK\5\6 is the signature of the record that ends a ZIP file"
    )
    assert (b"PK\6\6" in data) == (zip64_from == 50)
    file = pa.BufferReader(data)
    actual = {
        member.name: (b"".join(zip_directory.content(file, member)), member.method)
        for member in zip_directory.list_members(file)
    }
    assert actual == contents


def test_reads_third_party_archive_with_compressed_index(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 3\r\n\r\n"
    records = [header + payload + b"\r\n\r\n" for payload in (b"one", b"two")]
    entries = [
        {"filename": f"{n}.warc", "offset": "2", "length": str(len(records[n]))}
        for n in range(2)
    ]
    index = b"".join(
        gzip.compress(f"key 2020 {json.dumps(entry)}\n".encode()) for entry in entries
    )
    members = {f"archive/{n}.warc": (b"\r\n" + records[n], 0) for n in range(2)} | {
        "indexes/index.cdx.gz": (index, 0)
    }
    (path := tmp_path / "other.wacz").write_bytes(make_zip(members))
    result = read_records(
        read_index(
            create_local_df(
                spark, [(str(path),), (str(path),), (None,)], "archive string"
            )
        )
    )
    assert values(result, "record_type", "payload") == [
        ("resource", b"one"),
        ("resource", b"two"),
    ]


def test_coalesces_adjacent_byte_ranges_into_one_read():
    groups = archive_reader.read_byte_ranges(
        pa.BufferReader(b"0123456789"), [(0, 2), (2, 1), (7, 2)]
    )
    assert list(groups) == [[b"01", b"2"], [b"78"]]


def test_detects_corrupt_records_and_zip_files():
    # The data is deliberately corrupted for this test.
    digest = warc_records.payload_digest(b"text")
    record = warc_records.build_page_record(
        warc_records.Capture(1, "u"), b"text", digest, "", None
    )
    assert not warc_records.parse(
        gzip.decompress(record).replace(b"\r\ntext\r\n", b"\r\nnext\r\n")
    ).intact
    for corrupted in (record[:-9], gzip.decompress(record)[:-9], b""):
        with pytest.raises(ValueError, match="damaged"):
            warc_records.parse(corrupted)
    data = make_zip({"a": (b"x", 0)})
    for corrupted in (b"", data[:-1], data.replace(b"PK\1\2", b"????")):
        with pytest.raises(ValueError, match="ZIP directory"):
            zip_directory.list_members(pa.BufferReader(corrupted))
    assert zip_directory.list_members(pa.BufferReader(make_zip({}))) == []
