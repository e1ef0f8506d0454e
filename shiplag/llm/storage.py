"""Direct file I/O from Spark tasks, on any shared file system that Arrow supports (file, HDFS, S3, GCS)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shiplag.sources import files

_BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, output_dir: str) -> None:
    """Raise FileExistsError if the directory is not empty, to avoid mixing new output with existing files."""
    if files.exists(spark, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} is not empty.")


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reading, without decompression."""
    file_system, resolved_path = _resolve_path(path)
    return file_system.open_input_stream(
        resolved_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_seekable(path: str) -> pa.NativeFile:
    file_system, resolved_path = _resolve_path(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def create_atomically(output_dir: str, file_name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `file_name` on success.

    A failed task leaves no partial output visible to readers, and a retried task overwrites the
    file from its previous attempt.
    """
    file_system, resolved_dir = _resolve_path(output_dir)
    file_system.create_dir(resolved_dir)
    temp_path = f"{resolved_dir}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{resolved_dir}/{file_name}")


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
