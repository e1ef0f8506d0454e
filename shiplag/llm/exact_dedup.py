"""Exact deduplication using counting quotient filters and byte-for-byte comparison.

Each partition counts its fingerprints in one filter per shard, and the filters are then merged by shard.
A text whose fingerprint occurs once must be unique, so only the remaining texts are grouped by content.
Both steps pre-aggregate on the map side, so even a very large duplicate group is one entry per task.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.columns import named
from shiplag.llm import parcels
from shiplag.llm.joins import join_skew_aware
from shiplag.llm.quotient_filter import CountingQuotientFilter
from shiplag.llm.workers import (
    Columns,
    map_partitions,
    text_bytes,
    with_computed_columns,
)
from shiplag.runtime import checkpoint

FINGERPRINTS_PER_SHARD = 1_000_000


def find_exact_duplicates(
    docs: DataFrame,
    fingerprint_bits: int = 56,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group texts that are identical after lowercasing A-Z, and mark the largest id in each group as kept.

    Returns one row per input row, with the id, `keep_id`, `group_size`, `kept` and `text_sha256` (of
    the lowercased text). Other columns are ignored. Lowering `fingerprint_bits` shrinks the filters and
    sends more false positives to the byte comparison, but never changes the result.

    Null text is treated as an empty string. A null id ranks below any other id. `kept` is true where
    the id equals `keep_id`, so all rows sharing both the text and the retained id are marked as kept.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError(f"Fingerprints have 1 to 60 bits, not {fingerprint_bits}.")
    source_df = docs.select(
        named(id_column).alias("id"), text_bytes(text_column).alias("text")
    )
    digests_df = checkpoint(
        with_computed_columns(
            source_df, _compute_digests, [F.col("text")], "digest binary"
        ).drop("text")
    )
    fingerprint = _leading_bits(F.col("digest"), fingerprint_bits).alias("fingerprint")
    duplicate_counts_df = find_duplicate_fingerprints(
        digests_df.select(fingerprint), fingerprint_bits
    )

    lowercased_df = with_computed_columns(
        source_df, _lowercase_and_hash, [F.col("text")], "text binary, digest binary"
    )
    joined_df = join_skew_aware(
        lowercased_df.select("*", fingerprint),
        duplicate_counts_df,
        "fingerprint",
        "count",
        F.col("id"),
    )
    groups_df = (
        joined_df.filter(F.coalesce("count", F.lit(1)) > 1)
        .groupBy("digest", "text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
        .drop("text")
    )

    keep_id = F.coalesce("keep_id", "id")
    return join_skew_aware(
        digests_df, groups_df, "digest", "group_size", F.col("id")
    ).select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def find_duplicate_fingerprints(df: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return each `fingerprint` that occurs more than once, with its exact `count`."""
    num_shards = parcels.choose_bucket_count(
        df.sparkSession, df.count(), FINGERPRINTS_PER_SHARD
    )

    def build_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for fingerprints in _buffer_fingerprints(batches):
            shard_ids, groups = parcels.group_by_bucket(
                fingerprints, fingerprints % num_shards
            )
            filters = [
                CountingQuotientFilter.of(group, fingerprint_bits).to_bytes()
                for group in groups
            ]
            yield shard_ids, np.zeros_like(shard_ids), filters

    # Coalesce first: partitions sized for text hold few fingerprints, only one or two per filter with many shards.
    filters_df = parcels.deliver(
        map_partitions(df.coalesce(num_shards), build_filters, parcels.PARCELS),
        num_shards,
    )
    return map_partitions(filters_df, _merge_shard, "fingerprint bigint, count bigint")


def _buffer_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints, flushing early only when the buffer reaches `FINGERPRINTS_PER_SHARD`."""
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= FINGERPRINTS_PER_SHARD:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _merge_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    merged = []
    for batch in batches:
        batch_filters = map(
            CountingQuotientFilter.from_bytes, batch["content"].to_pylist()
        )
        merged = [CountingQuotientFilter.merge([*merged, *batch_filters])]
    for fingerprints, counts in map(CountingQuotientFilter.items, merged):
        yield fingerprints[counts > 1], counts[counts > 1]


def _compute_digests(texts: pa.Array) -> Columns:
    return _lowercase_and_hash(texts)[1:]


def _lowercase_and_hash(texts: pa.Array) -> Columns:
    lowercased = [text.lower() for text in texts.to_pylist()]
    return lowercased, [sha256(text).digest() for text in lowercased]


def _leading_bits(digest: Column, num_bits: int) -> Column:
    return F.shiftright(
        F.conv(F.substring(F.hex(digest), 1, 15), 16, 10).cast("bigint"), 60 - num_bits
    )
