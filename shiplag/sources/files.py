"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shiplag.runtime import new_scratch_dir

# Order records consist largely of identifiers, which Spark's default codec compresses poorly.
PARQUET_CODEC = "zstd"

_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a path or glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def contains_only_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether the path is absent or a directory containing only Spark part files and markers."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return all(
        entry.getPath().getName().lstrip(".").startswith(_SPARK_OUTPUT_PREFIXES)
        for entry in entries
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small payload to a single file, overwriting any existing one."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def remove_owned_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller created in this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    file_system.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory in the shared scratch space and delete it on exit."""
    temp_dir = new_scratch_dir(spark, purpose)
    file_system, hadoop_path = _get_fs_and_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        remove_owned_dir(spark, temp_dir)
