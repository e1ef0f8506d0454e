"""A counting quotient filter in the rank-and-select layout (Pandey et al., 2017)."""

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

# Fingerprint bits, quotient bits, bytes per counter and number of slots.
_HEADER = struct.Struct("<BBBQ")


@dataclass(frozen=True)
class CountingQuotientFilter:
    """An exact multiset of fingerprints, each `fingerprint_bits` bits wide.

    A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
    Remainders with the same quotient form a sorted run that starts at that slot or the next free one.
    `occupied` marks the quotients that have a run, and `run_ends` marks the last slot of each run.
    """

    fingerprint_bits: int
    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, fingerprint_bits: int) -> Self:
        distinct, counts = np.unique(fingerprints.astype(np.uint64), return_counts=True)
        return cls._from_sorted(distinct, counts, fingerprint_bits)

    @classmethod
    def merge(cls, filters: Sequence[Self]) -> Self:
        """Merge filters of any size. This is lossless, as resizing only moves bits from remainder to quotient."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        distinct, group_starts = np.unique(fingerprints[order], return_index=True)
        return cls._from_sorted(
            distinct,
            np.add.reduceat(counts[order], group_starts),
            filters[0].fingerprint_bits,
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> Self:
        quotient_bits = min(
            fingerprint_bits, max(1, (len(fingerprints) * 21 // 20).bit_length())
        )
        quotients, remainders = np.divmod(
            fingerprints, np.uint64(1 << fingerprint_bits - quotient_bits)
        )
        home_slots = quotients.astype(np.int64)
        ranks = np.arange(len(fingerprints))
        slots = np.maximum.accumulate(home_slots - ranks) + ranks

        num_slots = max(1 << quotient_bits, int(slots.max(initial=0)) + 1)
        dtypes = bool, bool, np.uint64, np.min_scalar_type(counts.max(initial=0))
        cqf = cls(
            fingerprint_bits,
            quotient_bits,
            *(np.zeros(num_slots, dtype) for dtype in dtypes),
        )
        cqf.occupied[home_slots] = True
        cqf.run_ends[slots[np.diff(home_slots, append=-1) != 0]] = True
        cqf.remainders[slots] = remainders
        cqf.counts[slots] = counts
        return cqf

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, with their counts.

        The n-th run belongs to the n-th occupied quotient.
        """
        slots = np.flatnonzero(self.counts)
        run_indices = (np.cumsum(self.run_ends) - self.run_ends)[slots]
        quotients = np.flatnonzero(self.occupied)[run_indices].astype(np.uint64)
        fingerprints = (
            quotients << np.uint64(self.fingerprint_bits - self.quotient_bits)
            | self.remainders[slots]
        )
        return fingerprints, self.counts[slots].astype(np.int64)

    def to_bytes(self) -> bytes:
        remainder_bytes = _remainder_bytes(self.fingerprint_bits, self.quotient_bits)
        header = _HEADER.pack(
            self.fingerprint_bits,
            self.quotient_bits,
            self.counts.itemsize,
            len(self.counts),
        )
        remainders = (
            self.remainders.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :remainder_bytes]
        )
        flags = np.packbits([self.occupied, self.run_ends])
        return b"".join(
            [header, remainders.tobytes(), self.counts.tobytes(), flags.tobytes()]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        fingerprint_bits, quotient_bits, count_bytes, num_slots = _HEADER.unpack_from(
            data
        )
        remainder_bytes = _remainder_bytes(fingerprint_bits, quotient_bits)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        packed, counts, flags = np.split(
            body,
            [num_slots * remainder_bytes, num_slots * (remainder_bytes + count_bytes)],
        )
        remainders = np.zeros((num_slots, 8), np.uint8)
        remainders[:, :remainder_bytes] = packed.reshape(num_slots, remainder_bytes)
        occupied, run_ends = (
            np.unpackbits(flags, count=2 * num_slots).view(bool).reshape(2, num_slots)
        )
        slot_arrays = remainders.view("<u8").ravel(), counts.view(f"u{count_bytes}")
        return cls(fingerprint_bits, quotient_bits, occupied, run_ends, *slot_arrays)


def _remainder_bytes(fingerprint_bits: int, quotient_bits: int) -> int:
    return (fingerprint_bits - quotient_bits + 7) // 8
