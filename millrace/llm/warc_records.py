"""Build and parse WARC 1.1 records (ISO 28500). Each is compressed separately so it can be read by byte range."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

from millrace.llm.zip_directory import GZIP_FRAMING

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 3

_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    """The id and URL that identify a page in a WARC record."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL with spaces and control characters percent-encoded, or ``about:blank`` if it is missing."""
        return _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )

    def record_id(self, digest: str, date: str) -> str:
        """Return a deterministic record id, so that a revisit can reference a response written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.target} {digest} {date}').urn}>"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload, and its ``payload_digest`` is taken from the header."""

    record_type: str | None
    record_id: str | None
    refers_to_record: str | None
    page_id: int | None
    url: str | None
    date: str | None
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None
    intact: bool
    """False if the record declares a base32 SHA-1 digest that does not match its payload."""


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page: Capture, payload: bytes, digest: str, date: str, original: Capture | None
) -> bytes:
    """Build a response record with ``payload``, or a revisit record without it that refers to ``original`` if given."""
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _compress_record(headers, http + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest, date),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _compress_record(headers | revisit_headers, http)


def parse(data: bytes) -> Record:
    """Parse one record, optionally gzipped. Raise ``ValueError`` if it is truncated or is not a WARC record."""
    if data.startswith(b"\x1f\x8b"):
        try:
            data = zlib.decompress(data, GZIP_FRAMING)
        except zlib.error as error:
            raise ValueError(f"the WARC record is damaged: {error}") from error
    raw_headers, _, body = data.partition(b"\r\n\r\n")
    version, *lines = re.split(r"\r\n(?![ \t])", raw_headers.decode(errors="replace"))
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("the WARC record is damaged")

    record_type = headers.get("warc-type")
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    algorithm, _, header_digest = headers.get("warc-payload-digest", "").partition(":")
    header_digest = (
        header_digest.upper()
        if algorithm == "sha1" and len(header_digest) == 32
        else None
    )
    fields = (
        (None, None, header_digest)
        if record_type == REVISIT
        else (payload, len(payload), payload_digest(payload))
    )
    page_id = headers.get("warc-page-id", "")
    return Record(
        record_type,
        headers.get("warc-record-id"),
        headers.get("warc-refers-to"),
        int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None,
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        *fields,
        intact=header_digest in (None, fields[-1]),
    )


def _compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return zlib.compress(record, COMPRESSION_LEVEL, GZIP_FRAMING)
