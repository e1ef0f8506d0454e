"""Word splitting and n-gram hashing. A word is a sequence of bytes delimited by ASCII whitespace."""

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

from shiplag.llm.workers import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers with well-mixed bits, for two independent polynomial hashes.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

_WHITE_SPACE = re.compile(rb"\s")
_SPLIT_BYTES = 1 << 20


def split_words(text: bytes) -> Iterator[bytes]:
    """Iterate over the words in `text`, splitting long texts in chunks to limit memory use."""
    return chain.from_iterable(chunk.split() for chunk in _iter_text_chunks(text))


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while delimiter := _WHITE_SPACE.search(text, start + _SPLIT_BYTES):
        yield text[start : delimiter.start()]
        start = delimiter.start()
    yield text[start:]


class HashedWords:
    """Concatenated word hashes for a batch of texts.

    For each word, `owner` is the index of its source text and `position` is its index within that text.
    """

    def __init__(self, texts: Iterable[bytes]):
        hashes_per_text = [
            np.fromiter(map(xxh3_64_intdigest, split_words(text)), np.uint64)
            for text in texts
        ]
        self.counts = np.array([len(hashes) for hashes in hashes_per_text], np.int32)
        self.offsets = lengths_to_offsets(self.counts)
        self.hashes = np.concatenate(hashes_per_text)
        self.owner = np.repeat(
            np.arange(len(hashes_per_text), dtype=np.int32), self.counts
        )
        self.position = (np.arange(len(self.hashes)) - self.offsets[self.owner]).astype(
            np.int32
        )

    def fits(self, ngram_size: int) -> np.ndarray:
        """Return a mask indicating whether the n-gram starting at each word lies within a single text."""
        return self.position + ngram_size <= self.counts[self.owner]

    def rolling(self, ngram_size: int, base: int = FIRST_BASE) -> np.ndarray:
        """Return the polynomial rolling hash of the n-gram starting at each word. Valid only where `fits` is true."""
        word_count = len(self.hashes)
        prefix_sums = np.zeros(word_count + ngram_size, np.uint64)
        np.cumsum(
            self.hashes * _powers(base, word_count), out=prefix_sums[1 : word_count + 1]
        )
        hashes = (prefix_sums[ngram_size:] - prefix_sums[:word_count]) * _powers(
            pow(base, -1, 1 << 64), word_count
        )
        return hashes ^ (hashes >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            max_ends[np.append(has_gap, True)].tolist(),
        )
    )
