"""Winnowing fingerprints and match extension for word sequences (Schleimer et al., 2003).

Winnowing selects the k-gram with the minimum hash in each window of words. The selection depends
only on the words in the window, so two texts that share a window select the same k-gram from it.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from shiplag.llm.words import HashedWords, merge_spans


class Anchor(NamedTuple):
    """A k-gram selected from one or more benchmark items.

    `passage` is the text covered by the surrounding windows, and `lead` is the k-gram's word offset in it.
    """

    window: int
    lead: int
    passage: bytes
    item_ids: Sequence[str]


def winnow(
    words: HashedWords, window_size: int, kgram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offsets and signed fingerprints of the selected k-grams, choosing the rightmost on ties."""
    kgram_size = min(kgram_size, window_size)
    hashes = words.rolling(kgram_size)
    window_count = max(0, len(hashes) - window_size + 1)
    min_hashes = hashes[:window_count].copy()
    min_offsets = np.zeros(window_count, np.int32)
    for offset in range(1, window_size - kgram_size + 1):
        candidates = hashes[offset : offset + window_count]
        min_offsets = np.where(candidates <= min_hashes, np.int32(offset), min_offsets)
        np.minimum(min_hashes, candidates, out=min_hashes)

    window_starts = np.flatnonzero(words.fits(window_size))
    is_selected = np.zeros(len(hashes), bool)
    is_selected[window_starts + min_offsets[window_starts]] = True
    # Add the window size so the same k-gram gets a distinct fingerprint for each window size.
    return np.flatnonzero(is_selected), (
        hashes[is_selected] + np.uint64(window_size)
    ).view(np.int64)


def find_matching_spans(
    words: Sequence[bytes], hits: Iterable[tuple[int, Anchor]]
) -> tuple[list[tuple[int, int]], set[str]]:
    """Extend each fingerprint hit word by word in both directions.

    Return the merged spans of matches at least one window long, along with their benchmark item IDs.
    """
    spans, item_ids = [], set()
    for position, anchor in hits:
        passage = anchor.passage.split()
        passage_start = position - anchor.lead
        min_start = max(passage_start, 0)
        max_end = min(passage_start + len(passage), len(words))
        start = end = position
        while end < max_end and words[end] == passage[end - passage_start]:
            end += 1
        while (
            start > min_start and words[start - 1] == passage[start - 1 - passage_start]
        ):
            start -= 1
        if end - start >= anchor.window:
            spans.append((start, end))
            item_ids.update(anchor.item_ids)
    return merge_spans(*np.array(spans, np.int64).reshape(-1, 2).T), item_ids
