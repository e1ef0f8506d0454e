"""Exact token counts by a two-tier lookup inside the scan.

The first tier is a compact, broadcast hash table with the token counts of the corpus's most frequent
pre-tokens. What it misses goes to the worker's own cache, and only then to the tokenizer. Texts are
never exploded into pre-tokens for a join, and the table affects speed alone.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shiplag.llm.pretokens import CachedTokenizer
from shiplag.llm.words import FIRST_BASE, SECOND_BASE
from shiplag.llm.workers import (
    Columns,
    get_bytes_and_offsets,
    map_partitions,
    lengths_to_offsets,
    slice_batches,
    valid_text,
    with_computed_columns,
)

# A key is two 64-bit words: a pre-token of up to 15 bytes, and its length in the last byte.
_KEY_BYTES = 16
_SUMMARY_SCHEMA = "pretokens array<binary>, counts array<bigint>"
_SUMMARIES_PER_MERGE = 32


class TokenCountTable:
    """An open-addressing table from short pre-tokens to their token counts, at 17 bytes a slot.

    Keys are stored whole, so a lookup can miss but never err.
    """

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray):
        self._slot_bits = max(1, 2 * len(pretokens) - 1).bit_length()
        self._keys = np.zeros((1 << self._slot_bits, 2), np.uint64)
        self._lengths = np.full(1 << self._slot_bits, -1, np.int8)
        keys = _encode_keys(pretokens)
        for key, slot, length in zip(
            keys, self._home_slots(keys).tolist(), lengths.tolist()
        ):
            while self._lengths[slot] >= 0:
                slot = (slot + 1) % len(self._lengths)
            self._keys[slot], self._lengths[slot] = key, length

    def lookup(self, pretokens: pa.Array) -> np.ndarray:
        """The token count of each pre-token, or -1 where the table lacks it."""
        keys = _encode_keys(pretokens)
        lengths = np.full(len(keys), -1, np.int64)
        searching = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(searching):
            found = (self._keys[slots] == keys[searching]).all(axis=1)
            lengths[searching[found]] = self._lengths[slots[found]]
            goes_on = ~found & (self._lengths[slots] >= 0)
            searching = searching[goes_on]
            slots = (slots[goes_on] + 1) % len(self._lengths)
        return lengths

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys[:, 0] * np.uint64(FIRST_BASE) + keys[:, 1] * np.uint64(SECOND_BASE)
        return (mixed >> np.uint64(64 - self._slot_bits)).astype(np.int64)


def _encode_keys(pretokens: pa.Array) -> np.ndarray:
    """A pre-token too long for a key gets a length that no stored key has."""
    data, offsets = get_bytes_and_offsets(pretokens)
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES) < sizes[:, None]
    keys[:, -1] = sizes
    return keys.view(np.uint64)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 1 << 15,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_tokens`: the length of the whole text under a `tokenizers` JSON file, without added special tokens.

    The broadcast table holds at most `table_size` pre-tokens. Null and empty texts count 0. Every row
    is kept, repeats included, and an existing `n_tokens` is replaced.
    """
    context = docs.sparkSession.sparkContext
    local_tokenizer = CachedTokenizer.load(tokenizer_path)
    tokenizer = context.broadcast(local_tokenizer)
    frequent = find_frequent_pretokens(
        docs.select(valid_text(text_column).alias("text")), tokenizer, table_size
    )
    table = context.broadcast(
        TokenCountTable(frequent, local_tokenizer.lengths(frequent))
    )

    def count(texts: pa.Array) -> Columns:
        pretokens = tokenizer.value.split(texts)
        lengths = table.value.lookup(pretokens.distinct)
        missed = np.flatnonzero(lengths < 0)
        lengths[missed] = tokenizer.value.lengths(pretokens.distinct.take(missed))
        return [
            np.diff(lengths_to_offsets(lengths[pretokens.sequence])[pretokens.offsets])
        ]

    return with_computed_columns(
        docs, count, [valid_text(text_column)], "n_tokens bigint"
    )


def find_frequent_pretokens(
    texts: DataFrame, tokenizer: Broadcast, limit: int
) -> pa.Array:
    """At most `limit` short pre-tokens of all `text`, among them any with over 1 / `limit` of the occurrences.

    Each task boils its texts down to one bounded summary, and the summaries are merged in a tree.
    """

    def counts_in_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches):
            pretokens = tokenizer.value.split(batch["text"])
            counts = pa.table(
                {
                    "pretoken": pretokens.distinct,
                    "count": np.bincount(pretokens.sequence),
                }
            )
            yield counts.filter(
                pc.less(pc.binary_length(pretokens.distinct), _KEY_BYTES)
            )

    def counts_in_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            yield pa.table(
                {
                    "pretoken": batch["pretokens"].flatten(),
                    "count": batch["counts"].flatten(),
                }
            )

    summaries = map_partitions(
        texts,
        lambda batches: _summarise_heavy_hitters(counts_in_texts(batches), limit),
        _SUMMARY_SCHEMA,
    )
    tasks = texts.rdd.getNumPartitions()
    while tasks > 1:
        tasks = math.ceil(tasks / _SUMMARIES_PER_MERGE)
        gathered = summaries.repartition(tasks)
        summaries = map_partitions(
            gathered,
            lambda batches: _summarise_heavy_hitters(
                counts_in_summaries(batches), limit
            ),
            _SUMMARY_SCHEMA,
        )
    return summaries.toArrow()["pretokens"].combine_chunks().flatten()


def _summarise_heavy_hitters(
    tables: Iterable[pa.Table], limit: int
) -> Iterator[Columns]:
    """One Misra-Gries summary: whenever it overflows, all counts drop by the first count that does not fit."""
    summary = None
    for table in tables:
        both = table if summary is None else pa.concat_tables([summary, table])
        totals = both.group_by("pretoken", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = totals["count_sum"].to_numpy()
        if len(counts) > limit:
            counts = counts - np.partition(counts, -limit - 1)[-limit - 1]
        summary = pa.table({"pretoken": totals["pretoken"], "count": counts}).filter(
            counts > 0
        )
    if summary is not None:
        yield [summary["pretoken"].to_pylist()], [summary["count"].to_numpy()]
