"""Benchmark contamination detection for training documents.

Documents and benchmark items are fingerprinted by winnowing and joined on fingerprint. Each candidate
match is then verified and extended word by word. Winnowing guarantees that every shared window is
found, and verification removes false positives caused by hash collisions.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.columns import named
from shiplag.llm.joins import ROW_KEY, join_salted, row_key
from shiplag.llm.winnowing import Anchor, find_matching_spans, winnow
from shiplag.llm.words import HashedWords
from shiplag.llm.workers import (
    Columns,
    map_partitions,
    slice_batches,
    text_bytes,
    with_computed_columns,
)
from shiplag.runtime import checkpoint

MAX_BROADCAST_BYTES = 64 << 20

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)
_ANCHOR_SCHEMA = (
    "fingerprint bigint, window int, lead int, passage binary, item_id string"
)
_OVERLAP_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "hit_spans": "array<struct<start: int, end: int>>",
    "item_ids": "array<string>",
}
_OVERLAP_SCHEMA = ", ".join(map(" ".join, _OVERLAP_FIELDS.items()))


class BenchmarkIndex:
    """Index of winnowed benchmark fingerprints for detecting overlap with documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
    sequence of `window` consecutive words in an item is searched for, and shorter items must match in
    full. Items with null text or no words never match. Items with a null id count towards the overlap
    but are omitted from `item_ids`. `gram_size`, the number of words per fingerprint, trades off
    fingerprint count against false-positive candidates and never affects the results.

    Anchors totalling at most `MAX_BROADCAST_BYTES` are broadcast, which avoids shuffling the
    documents. Larger benchmarks fall back to a salted shuffle join with identical results.
    """

    def __init__(
        self,
        items_df: DataFrame,
        window: int = 13,
        gram_size: int = 8,
        id_column: str = "item_id",
        text_column: str = "text",
    ):
        if min(window, gram_size) < 1:
            raise ValueError("Windows and k-grams need at least one word.")
        df = items_df.select(
            named(id_column).cast("string").alias("item_id"),
            text_bytes(text_column).alias("text"),
        )
        anchors_df = map_partitions(
            df, partial(_extract_item_anchors, window, gram_size), _ANCHOR_SCHEMA
        )
        # Group by passage so that text shared between items, such as a common instruction, is compared only once.
        by_passage = anchors_df.groupBy("fingerprint", "window", "lead", "passage")
        self._anchors = checkpoint(
            by_passage.agg(F.collect_set("item_id").alias("item_ids"))
        )

        size_bytes = F.expr(
            "sum(24 + octet_length(passage) + 4 * size(item_ids) + octet_length(array_join(item_ids, '')))"
        )
        self._bytes, windows = self._anchors.agg(
            F.coalesce(size_bytes, F.lit(0)), F.collect_set("window")
        ).first()
        self._winnow = partial(_winnow_all_windows, sorted(windows), gram_size)

    def overlap(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add `n_words`, `n_hit` (number of words in any matching window), `hit_spans` and sorted `item_ids`.

        Spans are half-open ranges of word positions. Null text has zero words. All rows are preserved,
        including duplicates, and existing columns with these names are overwritten.
        """
        passthrough_cols = [
            F.col("doc")[name].alias(name)
            for name in docs.columns
            if name.lower() not in _OVERLAP_FIELDS
        ]
        return self._measured(docs, id_column, text_column).select(
            *passthrough_cols, *_OVERLAP_FIELDS
        )

    def clean_documents(
        self,
        docs: DataFrame,
        percent: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Filter out contaminated documents, leaving the remaining rows and their columns unchanged."""
        return (
            self._measured(docs, id_column, text_column)
            .filter(~is_contaminated(percent))
            .select("doc.*")
        )

    def _measured(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        text = text_bytes(text_column)
        doc_struct = F.struct(*map(named, docs.columns)).alias("doc")
        df = docs.select(
            doc_struct, *row_key(named(id_column), text), text.alias("text")
        )
        return (
            self._by_broadcast(df)
            if self._bytes <= MAX_BROADCAST_BYTES
            else self._by_shuffle(df)
        )

    def _by_broadcast(self, df: DataFrame) -> DataFrame:
        anchor_table = self._anchors.toArrow().sort_by("fingerprint").combine_chunks()
        broadcast_anchors = df.sparkSession.sparkContext.broadcast(anchor_table)
        winnow_all = self._winnow

        def compute_batch_overlap(texts: pa.Array) -> Columns:
            normalised_texts = _normalise_texts(texts)
            words = HashedWords(normalised_texts)
            hits = _probe_anchors(broadcast_anchors.value, words, *winnow_all(words))
            results = [
                (
                    _compute_overlap(text, hits[doc_idx])
                    if doc_idx in hits
                    else (word_count, 0, [], [])
                )
                for doc_idx, (text, word_count) in enumerate(
                    zip(normalised_texts, words.counts.tolist())
                )
            ]
            return list(zip(*results))

        return with_computed_columns(
            df, compute_batch_overlap, [F.col("text")], _OVERLAP_SCHEMA
        )

    def _by_shuffle(self, df: DataFrame) -> DataFrame:
        winnow_all = self._winnow

        def extract_fingerprints(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in slice_batches(batches):
                words = HashedWords(_normalise_texts(batch["text"]))
                indices, fingerprints = winnow_all(words)
                yield *(
                    batch[name].take(words.owner[indices]) for name in ROW_KEY
                ), words.position[indices], fingerprints

        def compute_batch_overlap(texts: pa.Array, hit_lists: pa.Array) -> Columns:
            hits = (
                [
                    (hit["position"], Anchor(**hit["anchor"]))
                    for hit in row.as_py() or []
                ]
                for row in hit_lists
            )
            return list(zip(*map(_compute_overlap, _normalise_texts(texts), hits)))

        schema = "id_hash bigint, text_hash bigint, position int, fingerprint bigint"
        probes_df = map_partitions(df.drop("doc"), extract_fingerprints, schema)
        candidates_df = checkpoint(
            probes_df.groupBy("fingerprint")
            .count()
            .join(self._anchors.hint("merge"), "fingerprint")
        )
        hit_struct = F.struct("position", F.struct(*Anchor._fields).alias("anchor"))
        matched_df = join_salted(
            probes_df,
            candidates_df,
            "fingerprint",
            "count",
            F.struct(*ROW_KEY),
            "inner",
        )
        doc_hits_df = matched_df.groupBy(*ROW_KEY).agg(
            F.collect_set(hit_struct).alias("hits")
        )
        joined_df = df.join(doc_hits_df.hint("merge"), ROW_KEY, "left")
        return with_computed_columns(
            joined_df,
            compute_batch_overlap,
            [F.col("text"), F.col("hits")],
            _OVERLAP_SCHEMA,
        )


def is_contaminated(percent: int = 5) -> Column:
    """Return whether a document's benchmark overlap is non-zero and at least `percent` percent of its words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    return [text.translate(_NORMALISATION_TABLE) for text in texts.to_pylist()]


def _extract_item_anchors(
    window: int, gram_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        normalised_texts, item_ids = (
            _normalise_texts(batch["text"]),
            batch["item_id"].to_pylist(),
        )
        words = HashedWords(normalised_texts)
        item_tokens = [text.split() for text in normalised_texts]
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            indices, fingerprints = winnow(words, length, gram_size)
            length_mask = lengths[words.owner[indices]] == length
            indices, anchors = indices[length_mask], []
            for fingerprint, item_idx, position in zip(
                fingerprints[length_mask], words.owner[indices], words.position[indices]
            ):
                prefix_length = min(position, max(0, length - gram_size))
                passage = b" ".join(
                    item_tokens[item_idx][position - prefix_length : position + length]
                )
                anchors.append(
                    (fingerprint, length, prefix_length, passage, item_ids[item_idx])
                )
            yield list(zip(*anchors))


def _winnow_all_windows(
    windows: Sequence[int], gram_size: int, words: HashedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Winnow the documents once for each distinct window length in the benchmark."""
    empty_result = np.empty(0, np.int64), np.empty(0, np.int64)
    indices, fingerprints = zip(
        empty_result, *(winnow(words, window, gram_size) for window in windows)
    )
    return np.concatenate(indices), np.concatenate(fingerprints)


def _probe_anchors(
    anchors: pa.Table, words: HashedWords, indices: np.ndarray, fingerprints: np.ndarray
) -> dict[int, list[tuple[int, Anchor]]]:
    """Binary-search the sorted anchors for each fingerprint. Return hits by text index, omitting texts with none."""
    sorted_keys = anchors["fingerprint"].to_numpy()
    starts = np.searchsorted(sorted_keys, fingerprints, "left")
    ends = np.searchsorted(sorted_keys, fingerprints, "right")
    matched = starts < ends
    hits, anchor_cache = defaultdict(list), {}
    for word_idx, start, end in zip(
        indices[matched].tolist(), starts[matched].tolist(), ends[matched].tolist()
    ):
        if start not in anchor_cache:
            anchor_cache[start] = [
                Anchor(**fields)
                for fields in anchors[start:end].select(Anchor._fields).to_pylist()
            ]
        hits[int(words.owner[word_idx])] += [
            (int(words.position[word_idx]), anchor) for anchor in anchor_cache[start]
        ]
    return hits


def _compute_overlap(
    normalised_text: bytes, hits: Iterable[tuple[int, Anchor]]
) -> tuple:
    words = normalised_text.split()
    spans, item_ids = find_matching_spans(words, hits)
    return len(words), sum(end - start for start, end in spans), spans, sorted(item_ids)
