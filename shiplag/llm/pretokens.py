"""Tokenise texts by encoding each distinct pre-token once.

A byte-level BPE tokenizer first splits a text into pre-tokens (a word with its leading space, a
number, a run of punctuation) and never merges across them. Most pre-tokens recur, so encoding each
one once produces the same ids as encoding whole texts, many times faster.
"""

import json
import re
from array import array
from functools import cached_property
from itertools import count, pairwise
from typing import NamedTuple
from unicodedata import ucd_3_2_0

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import Model

from shiplag.llm import storage
from shiplag.llm.workers import get_bytes_and_offsets

TOKEN_ID = np.dtype("<u4")

# A worker's cache holds two generations of at most this many pre-tokens.
CACHE_ENTRIES = 150_000
_MAX_CACHED_BYTES = 64

# One- and two-byte characters (Latin, Greek, Cyrillic, Hebrew, Arabic) that are letters in all Unicode versions.
_IS_LETTER = np.array(
    [
        chr(code).isalpha() and ucd_3_2_0.category(chr(code))[0] == "L"
        for code in range(0x800)
    ]
)
_PLAIN_WORD = re.compile(
    f" ?[{''.join(map(chr, np.flatnonzero(_IS_LETTER)))}]+| ?[0-9]+"
)

_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _NON_ASCII, _SPACE, _OTHER_WHITE, _UNSURE = range(
    8
)


def _build_byte_classes() -> bytes:
    classes = np.full(256, _UNSURE, np.uint8)
    # Characters with lead byte C2 or E1 to E3 may be whitespace, so those bytes stay unclassified.
    patterns = {
        _SIGN: rb"[!-~]",
        _LETTER: rb"[A-Za-z]",
        _DIGIT: rb"[0-9]",
        _APOSTROPHE: rb"'",
        _NON_ASCII: rb"[\xC3-\xE0\xE4-\xF4]",
        _SPACE: rb" ",
        _OTHER_WHITE: rb"[\t-\r]",
    }
    for byte_class, pattern in patterns.items():
        classes[
            [match.start() for match in re.finditer(pattern, bytes(range(256)))]
        ] = byte_class
    return classes.tobytes()


def _build_boundary_table() -> bytes:
    """Build a lookup table of byte class pairs that guarantee a pre-token boundary.

    An apostrophe followed by a letter is excluded, because it may start a suffix like 's.
    """
    is_boundary = np.zeros((16, 16), bool)
    is_boundary[_LETTER, [_DIGIT, _SIGN, _APOSTROPHE, _SPACE, _OTHER_WHITE]] = True
    is_boundary[_DIGIT, [_LETTER, _SIGN, _APOSTROPHE, _SPACE, _OTHER_WHITE]] = True
    is_boundary[_SIGN, [_LETTER, _DIGIT, _SPACE, _OTHER_WHITE]] = True
    is_boundary[_APOSTROPHE, [_DIGIT, _SPACE, _OTHER_WHITE]] = True
    is_boundary[_OTHER_WHITE, [_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _NON_ASCII]] = True
    return is_boundary.tobytes()


def _build_byte_symbols() -> str:
    """Build the byte-to-Unicode mapping: visible bytes map to themselves, others to the next unused code point."""
    unused_codes = count(256)
    return "".join(
        chr(
            byte if chr(byte).isprintable() and byte != ord(" ") else next(unused_codes)
        )
        for byte in range(256)
    )


_BYTE_CLASSES = _build_byte_classes()
_BOUNDARY_BETWEEN = _build_boundary_table()
_BYTE_SYMBOLS = _build_byte_symbols()


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens. Text i is `distinct[j]` for each j in `sequence[offsets[i]:offsets[i + 1]]`."""

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


class CachedTokenizer:
    """Caching tokenizer built from a `tokenizers` JSON definition, without special tokens, padding or truncation.

    Broadcast the instance so that each worker reuses its cache across tasks. Texts are split only at
    guaranteed boundaries, and the library handles any further splitting. With other pre-tokenisation
    rules, texts are left unsplit, which is still exact but no faster than the library.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        settings = json.loads(tokenizer_json)
        self._splittable = _splits_at_byte_level(settings)
        self._added_tokens = {
            token["content"].encode() for token in settings["added_tokens"]
        }
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(self._added_tokens, key=len, reverse=True)))
        )

    @classmethod
    def load(cls, path: str) -> "CachedTokenizer":
        with storage.open_seekable(path) as file:
            return cls(file.read().decode())

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self._library.model

    def split(self, texts: pa.Array) -> Pretokens:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = (
            self._boundaries(data, offsets)
            if self._splittable
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        encoded = pretokens.dictionary_encode()
        return Pretokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text."""
        pretokens = self.split(texts)
        distinct_ids = pa.array(self._packed_ids(pretokens.distinct), pa.large_binary())
        data, offsets = get_bytes_and_offsets(distinct_ids.take(pretokens.sequence))
        return [
            data[start:end].view(TOKEN_ID)
            for start, end in pairwise(offsets[pretokens.offsets].tolist())
        ]

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count for each of the given distinct pre-tokens."""
        return (
            np.fromiter(map(len, self._packed_ids(pretokens)), np.int64)
            // TOKEN_ID.itemsize
        )

    def _boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        classes = _classify_bytes(data)
        added_spans = self._added_token_spans(data, offsets)
        # Split off the last whitespace before a visible character, unless that character starts a text or added token.
        is_visible = np.append(classes <= _NON_ASCII, False)
        is_visible[[*offsets, *(start for start, _ in added_spans)]] = False
        is_boundary = np.append(
            ((classes == _SPACE) | (classes == _OTHER_WHITE)) & is_visible[1:], False
        )
        class_pairs = classes[:-1] * 16 + classes[1:]
        is_boundary[1:-1] |= np.frombuffer(
            class_pairs.tobytes().translate(_BOUNDARY_BETWEEN), bool
        )
        for start, end in added_spans:
            is_boundary[start:end] = False
            is_boundary[[start, end]] = True
        return is_boundary

    def _added_token_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._added_tokens or not self._added.search(data):
            return []
        return [
            match.span()
            for bounds in pairwise(offsets.tolist())
            for match in self._added.finditer(data, *bounds)
        ]

    def _packed_ids(self, pretokens: pa.Array) -> list[bytes]:
        keys = pretokens.to_numpy(zero_copy_only=False).tolist()
        return [self._recent.get(key) or self._fetch(key) for key in keys]

    def _fetch(self, pretoken: bytes) -> bytes:
        ids = (
            self._older.get(pretoken)
            or array("I", self._ask_library(pretoken)).tobytes()
        )
        if len(self._recent) >= CACHE_ENTRIES:
            self._older, self._recent = self._recent, {}
        if len(pretoken) <= _MAX_CACHED_BYTES:
            self._recent[pretoken] = ids
        return ids

    def _ask_library(self, pretoken: bytes) -> list[int]:
        """Encode a pre-token. Plain words need no splitting and go directly to the model, at a third of the cost."""
        text = pretoken.decode()
        if (
            self._splittable
            and _PLAIN_WORD.fullmatch(text)
            and pretoken not in self._added_tokens
        ):
            return [
                token.id
                for token in self._model.tokenize(
                    pretoken.decode("latin-1").translate(_BYTE_SYMBOLS)
                )
            ]
        return self._library.encode(text, add_special_tokens=False).ids


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each byte of valid UTF-8. Both bytes of a known two-byte letter count as letters."""
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    lead_idx = np.flatnonzero(data >> 5 == 0b110)
    letter_idx = lead_idx[
        _IS_LETTER[
            (data[lead_idx] & 0x1F).astype(np.int32) << 6 | data[lead_idx + 1] & 0x3F
        ]
    ]
    classes[letter_idx] = classes[letter_idx + 1] = _LETTER
    return classes


def _splits_at_byte_level(settings: dict) -> bool:
    """Check whether the tokenizer applies standard byte-level pre-tokenisation to the unmodified text."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in settings["added_tokens"]
        )
    )
