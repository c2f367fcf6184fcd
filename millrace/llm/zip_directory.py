"""Locate the members of a ZIP or ZIP64 archive by reading only its central directory and local headers."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
GZIP_FRAMING, NO_FRAMING = 31, -15
READ_BYTES = 1 << 20

# Signatures and struct formats of the ZIP records; "x" skips unused fields.
_END = b"PK\5\6", "<8xIIH"
_ZIP64_LOCATOR = b"PK\6\7", "<4xQ4x"
_ZIP64_END = b"PK\6\6", "<36xQQ"
_CENTRAL_HEADER = b"PK\1\2", "<4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\3\4", "<22xHH"
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF

Layout = tuple[bytes, str]


class Member(NamedTuple):
    """An archive member whose data, compressed with ``method``, spans ``length`` bytes from ``offset``."""

    name: str
    method: int
    offset: int
    length: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """List the members in central directory order. Raise ``ValueError`` if the archive is corrupt or encrypted."""
    directory = file.read_at(*_locate_central_directory(file))
    position = 0
    members = []
    while position < len(directory):
        flags, method, length, size, *field_lengths, offset = _unpack(
            _CENTRAL_HEADER, directory, position
        )
        name_start = position + _size(_CENTRAL_HEADER)
        extra_start = name_start + field_lengths[0]
        position = name_start + sum(field_lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the ZIP member {name} is encrypted")
        zip64 = _zip64_values(directory[extra_start : extra_start + field_lengths[1]])
        _, length, offset = (
            next(zip64, value) if value == _SEE_ZIP64 else value
            for value in (size, length, offset)
        )
        # The local header has its own extra field, whose length may differ from the one in the central directory.
        local_lengths = _unpack(
            _LOCAL_HEADER, file.read_at(_size(_LOCAL_HEADER), offset)
        )
        members.append(
            Member(
                name, method, offset + _size(_LOCAL_HEADER) + sum(local_lengths), length
            )
        )
    return members


def content(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's uncompressed content in chunks of bounded size."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the ZIP member {member.name} has the unknown compression method {member.method}"
        )
    end = member.offset + member.length
    chunks = (
        file.read_at(min(READ_BYTES, end - start), start)
        for start in range(member.offset, end, READ_BYTES)
    )
    return chunks if member.method == STORED else decompress_chunks(chunks, NO_FRAMING)


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress a single stream or several concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
    yield decompressor.flush()


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the length and offset of the central directory."""
    tail_length = min(
        file.size(), _size(_ZIP64_LOCATOR) + _size(_END) + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_length, file.size() - tail_length)
    # The archive comment can also contain the signature; the real end record is the one whose comment ends at EOF.
    end = len(tail) - struct.calcsize(_END[1])
    while end > 0 and (end := tail.rfind(_END[0], 0, end)) >= 0:
        length, offset, comment_length = _unpack(_END, tail, end)
        if end + _size(_END) + comment_length == len(tail):
            locator = end - _size(_ZIP64_LOCATOR)
            if locator < 0 or not tail.startswith(_ZIP64_LOCATOR[0], locator):
                return length, offset
            return _unpack(
                _ZIP64_END,
                file.read_at(
                    _size(_ZIP64_END), *_unpack(_ZIP64_LOCATOR, tail, locator)
                ),
            )
    raise ValueError("the file does not end with a ZIP directory")


def _zip64_values(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]


def _size(layout: Layout) -> int:
    return len(layout[0]) + struct.calcsize(layout[1])


def _unpack(layout: Layout, data: bytes, position: int = 0) -> tuple[int, ...]:
    signature, fmt = layout
    if not data.startswith(signature, position) or len(data) < position + _size(layout):
        raise ValueError("the ZIP directory is damaged")
    return struct.unpack_from(fmt, data, position + len(signature))
