"""Store token sequences as length-delimited binary records, with an offset index for shuffled reads.

A dataset directory contains `part-NNNNNNN.records` shards and a Parquet table named `index`. Each
shard is a sequence of records with the following little-endian layout:

    uint64  payload length
    uint32  masked CRC-32 of the length field
    payload int64 document ID, uint8 1 if the ID is non-null, uint8 bytes per token ID (2 or 4), token IDs
    uint32  masked CRC-32 of the payload

Spark commits the index only after all shards are written, so its presence marks a complete dataset.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiplag.functions.columns import named
from shiplag.llm import storage
from shiplag.llm.pretokens import TOKEN_ID, CachedTokenizer
from shiplag.llm.workers import (
    Columns,
    rows_to_column_batches,
    map_partitions,
    slice_batches,
    valid_text,
)
from shiplag.operators.lookup import create_local_table

INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, length bigint, n_tokens bigint"

_SHARD_TASK_SCHEMA = "task int, shard int, records bigint, start bigint"
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_SEQUENCE_HEADER = struct.Struct("<q?B")
# Standard CRC masking constant. Masking keeps checksums reliable for data with embedded checksums.
_MASK_OFFSET = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, fails checksum validation or does not match the index."""


class TokenSequence(NamedTuple):
    doc_id: int | None
    token_ids: np.ndarray


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def encode_record(sequence: TokenSequence) -> bytes:
    """Serialise a token sequence as one record, using 16-bit token IDs if they all fit."""
    bytes_per_token = 2 if sequence.token_ids.max(initial=0) < 1 << 16 else 4
    header = _SEQUENCE_HEADER.pack(
        sequence.doc_id or 0, sequence.doc_id is not None, bytes_per_token
    )
    payload = header + sequence.token_ids.astype(f"<u{bytes_per_token}").tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(stream: pa.NativeFile) -> TokenSequence:
    """Read the record at the current stream position and verify both checksums."""
    (length,) = _LENGTH.unpack(_read_with_checksum(stream, _LENGTH.size))
    payload = _read_with_checksum(stream, length)
    doc_id, has_id, width = _SEQUENCE_HEADER.unpack_from(payload)
    return TokenSequence(
        doc_id if has_id else None,
        np.frombuffer(payload, f"<u{width}", offset=_SEQUENCE_HEADER.size),
    )


def _read_with_checksum(stream: pa.NativeFile, size: int) -> bytes:
    data = stream.read(size)
    if stream.read(_CHECKSUM.size) != masked_checksum(data):
        raise CorruptRecordError("A token record is cut short or fails its checksum.")
    return data


def write_token_records(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each row's full text and write it as one record, terminated by `end_id`.

    `output_dir` must be an unused directory on shared storage. One shard is written per shuffle
    partition, and records are globally sorted by ascending integer ID, nulls last. Rows with duplicate
    IDs are all written, ordered by text hash. Null or empty text produces only `end_id`, and empty
    input produces an empty index. Other columns are ignored.
    """
    storage.require_empty_folder(docs_df.sparkSession, output_dir)
    tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        CachedTokenizer.load(tokenizer_path)
    )
    end_token = np.array([end_id], TOKEN_ID)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard, offset = TaskContext.get().partitionId(), 0
        with storage.create_atomically(output_dir, _shard_name(shard)) as stream:
            for batch in slice_batches(chain([first_batch], batches)):
                index_entries = []
                for doc_id, token_ids in zip(
                    batch["doc_id"].to_pylist(), tokenizer.value.encode(batch["text"])
                ):
                    length = stream.write(
                        encode_record(
                            TokenSequence(
                                doc_id, np.concatenate([token_ids, end_token])
                            )
                        )
                    )
                    index_entries.append(
                        (doc_id, shard, offset, length, len(token_ids) + 1)
                    )
                    offset += length
                yield list(zip(*index_entries))

    text_df = docs_df.select(
        named(id_column).cast("bigint").alias("doc_id"),
        valid_text(text_column).alias("text"),
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    # Duplicate rows produce identical records, so skewed keys can safely be split across shards by source partition.
    partitioned_df = text_df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*sort_keys, "origin")
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(*sort_keys)
    map_partitions(sorted_df, write_shard, INDEX_SCHEMA).write.parquet(
        f"{output_dir}/index"
    )


def read_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the index, which lists each record's document ID, shard, byte offset, byte length and token count."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{input_dir}/index")


def read_token_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and verify all records by shard, returning `doc_id`, `start`, `n_tokens`, `token_ids` and `path`.

    `start` is the total token count of all preceding records. `token_ids` contains little-endian
    unsigned 32-bit integers. Only per-shard record and token counts are collected to the driver.
    """
    shard_totals = (
        read_index(spark, input_dir)
        .groupBy("shard")
        .agg(F.count("*"), F.sum("n_tokens"))
        .collect()
    )
    shard_tasks, token_offset = [], 0
    for task_id, (shard, record_count, token_count) in enumerate(sorted(shard_totals)):
        shard_tasks.append(
            {
                "task": task_id,
                "shard": shard,
                "records": record_count,
                "start": token_offset,
            }
        )
        token_offset += token_count
    # Pass the totals as rows so each task receives only its own. A closure would send all of them to every task.
    tasks_df = create_local_table(
        spark, shard_tasks, StructType.fromDDL(_SHARD_TASK_SCHEMA)
    ).repartitionById(max(1, len(shard_tasks)), "task")

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for task in chain.from_iterable(batch.to_pylist() for batch in batches):
            rows = _read_shard_rows(
                f"{input_dir}/{_shard_name(task['shard'])}",
                task["records"],
                task["start"],
            )
            yield from rows_to_column_batches(
                rows, lambda row: len(row[3]) + len(row[4])
            )

    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary, path string"
    )
    return map_partitions(tasks_df, read_shards, schema)


def _read_shard_rows(
    path: str, record_count: int, token_offset: int
) -> Iterator[tuple]:
    with storage.open_stream(path) as stream:
        for _ in range(record_count):
            doc_id, token_ids = read_record(stream)
            yield doc_id, token_offset, len(token_ids), token_ids.astype(
                TOKEN_ID
            ).tobytes(), path
            token_offset += len(token_ids)
        if stream.read(1):
            raise CorruptRecordError(
                f"{path} goes on after the {record_count} records that the index lists."
            )


def read_shuffled(spark: SparkSession, input_dir: str, seed: int) -> DataFrame:
    """Read each record's `doc_id` and `token_ids` in a pseudorandom order determined by `seed`.

    Only the index is shuffled. Tasks then fetch their records by offset, one batch at a time.
    """

    def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        index_entries = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for shards, offsets, _ in rows_to_column_batches(index_entries, itemgetter(2)):
            records_by_location = {}
            for shard, locations in groupby(
                sorted(zip(shards, offsets)), itemgetter(0)
            ):
                with storage.open_seekable(f"{input_dir}/{_shard_name(shard)}") as file:
                    for _, offset in locations:
                        file.seek(offset)
                        records_by_location[shard, offset] = read_record(file)
            doc_ids, sequences = zip(
                *(records_by_location[location] for location in zip(shards, offsets))
            )
            yield doc_ids, [
                token_ids.astype(TOKEN_ID).tobytes() for token_ids in sequences
            ]

    index_df = read_index(spark, input_dir).select("shard", "offset", "length")
    shuffled_df = index_df.orderBy(
        F.xxhash64(F.lit(seed), "shard", "offset"), "shard", "offset"
    )
    return map_partitions(shuffled_df, fetch_records, "doc_id bigint, token_ids binary")


def _shard_name(shard: int) -> str:
    return f"part-{shard:07d}.records"
