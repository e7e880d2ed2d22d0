"""Direct file I/O from tasks, on a file system shared by all executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import StorageDirectory

MANIFEST_DIR = "listing"

_BUFFER_BYTES = 1 << 20

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an output directory, raising if it is not empty."""
    directory = StorageDirectory(spark, path)
    if directory.exists() and directory.names():
        raise FileExistsError(f"{path} is not empty")
    return directory.uri


def write_manifest(files: DataFrame, output_dir: str) -> DataFrame:
    """Write a manifest alongside the output files. It lists only files from successful tasks."""
    files.write.parquet(f"{output_dir}/{MANIFEST_DIR}")
    return files.sparkSession.read.schema(files.schema).parquet(
        f"{output_dir}/{MANIFEST_DIR}"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A failed task leaves only a hidden temporary file."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


class ReadAheadBuffer:
    """Buffers reads so that small, nearby byte ranges do not each need a storage request."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._start, self._held = 0, b""

    def read_at(self, offset: int, length: int) -> bytes:
        """Return ``length`` bytes starting at ``offset``."""
        if not self._start <= offset <= self._start + len(self._held) - length:
            self._start, self._held = offset, self._file.read_at(
                max(length, _BUFFER_BYTES), offset
            )
        return self._held[offset - self._start : offset - self._start + length]
