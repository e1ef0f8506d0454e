"""Substring deduplication: remove every long passage that occurs more than once, using fixed-block anchors.

1. Split each text into non-overlapping blocks of half a window, so every window contains a full block.
   Only these blocks are indexed. All other n-grams of the same length probe the index by hash alone.
2. Extend each matched block in both directions, comparing every window anchored in it with the
   windows around all other matches. Occurrences are grouped rather than compared pairwise, so the
   cost is linear in the number of documents that share a passage.
3. Merge duplicate windows into maximal spans and remove them from the text.

A hash collision in step 1 only adds work. Step 2 compares 96 bits of hash within a bucket of about a
million windows, so even a corpus of 10^13 windows has less than a 10^-9 chance of any false positive.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.functions.columns import named
from shiplag.llm.joins import ROW_KEY, row_key
from shiplag.llm.parcels import PARCELS, choose_bucket_count
from shiplag.llm.recurrence import LOCATION_DTYPE, DuplicateHashSearch
from shiplag.llm.words import (
    FIRST_BASE,
    SECOND_BASE,
    HashedWords,
    merge_spans,
    split_words,
)
from shiplag.llm.workers import (
    Columns,
    ensure_deterministic_order,
    map_partitions,
    slice_batches,
    text_bytes,
    with_computed_columns,
)
from shiplag.runtime import checkpoint

LOCATIONS_PER_BUCKET = 1_000_000

_SLICE_BYTES = 4 << 20
_WORDS_PER_JOIN = 100_000
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, repeats array<struct<start: int, end: int>>, kept_text binary"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Duplicates are detected on the original input, and all occurrences are removed. Returns one row per
    input row, with the id, `n_words`, `n_removed`, `repeats` (the removed spans as word positions, end
    exclusive) and `kept_text` (the remaining words, joined by single spaces). Other columns are ignored.

    A null text has no words, and nothing is removed from a text shorter than a window. Ids may be null
    or duplicated; a duplicate row counts as a second occurrence of its text.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}.")
    spark = docs.sparkSession
    block_size = (window + 1) // 2
    text = text_bytes(text_column)
    keyed_docs = docs.select(
        *row_key(named(id_column), text),
        named(id_column).alias("id"),
        text.alias("text"),
    )

    # Upper bound: a word and its separator take at least two bytes.
    max_blocks = (
        keyed_docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ) // (2 * block_size)
    block_search = DuplicateHashSearch(
        choose_bucket_count(spark, max_blocks, LOCATIONS_PER_BUCKET), np.dtype("<u4")
    )
    ordered_docs = ensure_deterministic_order(keyed_docs, ROW_KEY)
    block_messages = map_partitions(
        ordered_docs,
        partial(_index_and_probe, block_search, window, block_size),
        PARCELS,
    )
    block_hits = checkpoint(block_search.recurring_positions(block_messages))

    max_windows = (
        block_hits.agg(F.sum(F.size("positions"))).first()[0] or 0
    ) * block_size
    window_search = DuplicateHashSearch(
        choose_bucket_count(spark, max_windows, LOCATIONS_PER_BUCKET), np.dtype("S12")
    )
    # Both joins use the same columns of `keyed_docs`, so Spark shuffles the texts once and reuses the exchange.
    # A sort-merge join also produces rows in a deterministic order.
    candidate_docs = keyed_docs.join(block_hits.hint("merge"), ROW_KEY)
    duplicate_windows = window_search.recurring_positions(
        map_partitions(
            candidate_docs,
            partial(_expand_hits_to_windows, window_search, window, block_size),
            PARCELS,
        )
    )
    docs_with_positions = keyed_docs.join(
        duplicate_windows.hint("merge"), ROW_KEY, "left"
    )

    deduplicated = with_computed_columns(
        docs_with_positions,
        partial(_remove_repeated_spans, window),
        [F.col("text"), F.col("positions")],
        _RESULT_SCHEMA,
    )
    kept_text = F.col("kept_text").cast("string")
    return deduplicated.select(
        F.col("id").alias(id_column), "n_words", "n_removed", "repeats", kept_text
    )


def _index_and_probe(
    search: DuplicateHashSearch,
    window: int,
    block_size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = HashedWords(batch["text"].to_pylist())
        hashes = words.rolling(block_size)
        is_in_window = words.fits(block_size) & (words.counts >= window)[words.owner]
        is_aligned = words.position % block_size == 0
        anchors = np.flatnonzero(is_in_window & is_aligned)
        yield from search.ask(hashes[anchors], _build_locations(batch, words, anchors))
        yield search.probe(hashes[is_in_window & ~is_aligned])


def _expand_hits_to_windows(
    search: DuplicateHashSearch,
    window: int,
    block_size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    """Query each window whose first full block matched.

    No duplicates are missed, because every occurrence of a repeated window matches the other occurrences' blocks.
    """
    for batch in slice_batches(batches):
        words = HashedWords(batch["text"].to_pylist())
        hit_counts = pc.list_value_length(batch["positions"]).to_numpy()
        is_hit = np.zeros(len(words.hashes), bool)
        is_hit[
            np.repeat(words.offsets[:-1], hit_counts)
            + batch["positions"].flatten().to_numpy()
        ] = True

        starts = np.flatnonzero(words.fits(window))
        starts = starts[is_hit[starts + -words.position[starts] % block_size]]
        hash_pairs = np.column_stack(
            [words.rolling(window, base)[starts] for base in (FIRST_BASE, SECOND_BASE)]
        )
        yield from search.ask(
            hash_pairs.view("S16").ravel(), _build_locations(batch, words, starts)
        )


def _build_locations(
    batch: pa.RecordBatch, words: HashedWords, word_indices: np.ndarray
) -> np.ndarray:
    keys = [batch[name].to_numpy()[words.owner[word_indices]] for name in ROW_KEY]
    return np.rec.fromarrays([*keys, words.position[word_indices]], LOCATION_DTYPE)


def _remove_repeated_spans(
    window: int, texts: pa.Array, window_starts: pa.Array
) -> Columns:
    results = []
    for text, starts in zip(
        texts.to_pylist(), window_starts.to_numpy(zero_copy_only=False)
    ):
        spans = [] if starts is None else merge_spans(starts, starts + window)
        keep_mask = bytearray(b"\1") * (len(text) // 2 + 1)
        for start, end in spans:
            keep_mask[start:end] = bytes(end - start)
        kept_text = b" ".join(
            map(
                b" ".join,
                batched(compress(split_words(text), keep_mask), _WORDS_PER_JOIN),
            )
        )
        num_removed = keep_mask.count(0)
        results.append(
            (
                num_removed + kept_text.count(b" ") + bool(kept_text),
                num_removed,
                spans,
                kept_text,
            )
        )
    return list(zip(*results))
