"""Read byte ranges on executors, for cases where Spark's readers would load entire files."""

from __future__ import annotations

import hashlib
import sys

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AVRO_SYNC_BYTES = 16
_FIRST_READ_BYTES = 1 << 14


def resolve_path(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for an absolute path or a URI such as ``hdfs://`` or ``s3a://``."""
    if address.startswith(("/", "file:")):
        return pyarrow.fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


def avro_header_digests(addresses: pa.Array) -> pa.Array:
    """Hash each Avro file's header. Files with the same schema and codec have the same digest."""
    digests = []
    for fs, path in map(resolve_path, addresses.to_pylist()):
        with fs.open_input_file(path) as file:
            digests.append(hashlib.sha256(read_avro_header(file)).hexdigest())
    return pa.array(digests, pa.string())


def read_avro_header(file: pa.NativeFile) -> bytes:
    """Return the bytes before the first sync marker. The marker is read from the end of the file, where it repeats."""
    marker = file.read_at(_AVRO_SYNC_BYTES, max(file.size() - _AVRO_SYNC_BYTES, 0))
    read_size = _FIRST_READ_BYTES
    while marker not in (head := file.read_at(read_size, 0)):
        read_size *= 4
    return head.partition(marker)[0]
