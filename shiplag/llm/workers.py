"""Helpers for running Python on executors over Arrow batches limited by text size in bytes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shiplag.functions.columns import named
from shiplag.runtime import new_scratch_dir
from shiplag.sources import files

SLICE_BYTES = 2 << 20

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-code.zip"

# Equal-length columns in schema order. Each is a list, a NumPy array or an Arrow array.
Columns = Sequence[Sequence]


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors. Only needed once per application."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or _ARCHIVE in map(files.base_name, sc.listFiles):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_dir(spark, 'code')}/{_ARCHIVE}"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)


def text_bytes(column_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(named(column_name), F.lit("")).cast("binary")


def valid_text(column_name: str) -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD, treating null as an empty string."""
    return F.make_valid_utf8(F.coalesce(named(column_name), F.lit("")))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices with at most `max_bytes` of text. An oversized text stays intact in its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the byte size of their `text` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def ensure_deterministic_order(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Make row order deterministic within each partition so task retries produce the same batches.

    Rows with equal `sort_keys` must be identical. File scans already have a stable order and need no
    extra work. Shuffled rows arrive in arbitrary order, so they are sorted within each partition.
    """
    is_shuffled = "Exchange" in df._jdf.queryExecution().executedPlan().treeString()
    return df.sortWithinPartitions(*sort_keys) if is_shuffled else df


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    inputs: Sequence[Column],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `func` receives one Arrow array per input. The first input must be non-null text and is passed in
    slices of about `max_bytes`. Only the input columns leave the JVM.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_slices(*columns: pa.Array) -> pa.Array:
        outputs = (
            func(*(column[row_slice] for column in columns))
            for row_slice in slice_by_bytes(columns[0], max_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(output, arrow_schema).to_struct_array()
                for output in outputs
            ]
        )

    result = F.arrow_udf(compute_slices, spark_schema)(*inputs)
    return df.withColumns({name: result[name] for name in spark_schema.names})


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func`, which must yield columns in `schema` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(batches)
            if len(columns[0])
        )

    return df.mapInArrow(compute_batches, spark_schema)


def rows_to_column_batches(
    rows: Iterable[tuple], get_row_size: Callable[[tuple], int]
) -> Iterator[Columns]:
    """Buffer rows into columnar batches of about `SLICE_BYTES`. `get_row_size` returns a row's size in bytes."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += get_row_size(row)
        if buffered_bytes >= SLICE_BYTES:
            yield list(zip(*buffered_rows))
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield list(zip(*buffered_rows))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
