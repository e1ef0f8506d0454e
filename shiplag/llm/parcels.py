"""Shuffle many small values by packing them into a few binary payloads (parcels).

Each shuffled row adds about 30 bytes of overhead. Jobs that shuffle one hash per word or document
therefore emit one row per destination bucket, containing all of a batch's values for that bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shiplag.llm.workers import Columns, map_partitions

PARCELS = "bucket int, kind int, content binary"
# Above this many buckets, payloads get so small that their per-row overhead costs more than a second shuffle.
MAX_DIRECT_BUCKETS = 8192

_RELAYED_BYTES = 32 << 20


def choose_bucket_count(spark: SparkSession, num_values: int, bucket_size: int) -> int:
    """Return a bucket count targeting `bucket_size` values each, and at least `spark.sql.shuffle.partitions`."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_values / bucket_size),
    )


def group_by_bucket(
    values: np.ndarray, bucket_ids: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the non-empty bucket ids and each bucket's values, preserving input order within a bucket."""
    sizes = np.bincount(bucket_ids.astype(np.int64))
    nonempty_buckets = np.flatnonzero(sizes)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    return (
        nonempty_buckets,
        np.split(values.take(order), np.cumsum(sizes[nonempty_buckets]))[:-1],
    )


def pack(
    values: np.ndarray,
    bucket_ids: np.ndarray,
    kind: int,
    encode: Callable[[np.ndarray], bytes] = np.ndarray.tobytes,
) -> Columns:
    """Serialise `values` into one payload per non-empty bucket."""
    nonempty_buckets, groups = group_by_bucket(values, bucket_ids)
    return nonempty_buckets, [kind] * len(nonempty_buckets), list(map(encode, groups))


def deliver(payloads_df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition payloads into one partition per bucket, each sorted by ascending `kind`."""
    return payloads_df.repartitionById(num_buckets, "bucket").sortWithinPartitions(
        "kind"
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Yield the kind and payload of each shuffled row."""
    for batch in batches:
        for kind, payload in zip(batch["kind"].to_pylist(), batch["content"]):
            yield kind, payload.as_py()


def compress(values: np.ndarray) -> bytes:
    """Compress values with zstd, which handles fields repeated in adjacent records far better than the shuffle codec."""
    return zstandard.compress(values.tobytes(), level=1)


class PayloadType(NamedTuple):
    """The dtype of a payload's values and the encoding expected by the destination bucket."""

    dtype: np.dtype
    encode: Callable[[np.ndarray], bytes] = compress


@dataclass(frozen=True)
class DirectShuffle:
    """Routes values of several `kinds` to `buckets` partitions in a single shuffle."""

    buckets: int
    kinds: Mapping[int, PayloadType]

    def send(self, values: np.ndarray, bucket_ids: np.ndarray, kind: int) -> Columns:
        return pack(values, bucket_ids, kind, self.kinds[kind].encode)

    def deliver(self, payloads_df: DataFrame) -> DataFrame:
        return deliver(payloads_df, self.buckets)


class TwoStageShuffle(DirectShuffle):
    """Routes values in two shuffles, keeping payloads large regardless of the bucket count.

    Buckets form a square grid. Each task sends a value to the relay partition in the destination's row and
    the task's own column, and the relay forwards it within that row. This limits each task's fan-out to
    the square root of the bucket count, with as many relays as buckets to share the load.
    """

    @property
    def _side(self) -> int:
        return math.isqrt(self.buckets - 1) + 1

    def _addressed(self, kind: int) -> np.dtype:
        return np.dtype(
            [
                ("value", self.kinds[kind].dtype),
                ("column", np.min_scalar_type(self._side)),
            ]
        )

    def send(self, values: np.ndarray, bucket_ids: np.ndarray, kind: int) -> Columns:
        grid_rows, grid_columns = np.divmod(bucket_ids, self._side)
        records = np.empty(len(values), self._addressed(kind))
        records["value"], records["column"] = values, grid_columns
        nonempty_rows, *packed = pack(records, grid_rows, kind, compress)
        return (
            nonempty_rows * self._side + TaskContext.get().partitionId() % self._side,
            *packed,
        )

    def deliver(self, payloads_df: DataFrame) -> DataFrame:
        return super().deliver(
            map_partitions(deliver(payloads_df, self._side**2), self._relay, PARCELS)
        )

    def _relay(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        row_start = TaskContext.get().partitionId() // self._side * self._side
        for kind, group in groupby(unpack(batches), itemgetter(0)):
            for buffer in _buffer_payloads(
                zstandard.decompress(payload) for _, payload in group
            ):
                records = np.frombuffer(buffer, self._addressed(kind))
                yield super().send(
                    records["value"],
                    row_start + records["column"].astype(np.int64),
                    kind,
                )


def choose_shuffle(
    num_buckets: int, payload_types: Mapping[int, PayloadType]
) -> DirectShuffle:
    """Choose the cheaper shuffle strategy for `num_buckets`. Both route each value to the same bucket."""
    return (DirectShuffle if num_buckets <= MAX_DIRECT_BUCKETS else TwoStageShuffle)(
        num_buckets, payload_types
    )


def _buffer_payloads(payloads: Iterable[bytes]) -> Iterator[bytearray]:
    buffer = bytearray()
    for payload in payloads:
        buffer += payload
        if len(buffer) >= _RELAYED_BYTES:
            yield buffer
            buffer = bytearray()
    yield buffer
