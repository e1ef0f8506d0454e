"""Hierarchical index for Hamming distance search over 64-bit values in Gray code order (after Tang et al., 2015).

Adjacent values in Gray code order share most of their leading bits, even across a carry. Each node
stores the bits common to its whole subtree, excluding those already stored by its ancestors. A search
accumulates the Hamming distance as it descends and prunes a subtree once the limit is exceeded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL_BITS = np.uint64(2**64 - 1)

_FANOUT = 4
_MAX_FRONTIER = 1 << 15


def with_gray_rank(df: DataFrame, input_column: str, output_column: str) -> DataFrame:
    """Add a 64-bit value's rank in the cyclic Gray code sequence by XORing each bit with all higher bits."""
    df = df.withColumn(output_column, F.col(input_column))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            output_column,
            F.col(output_column).bitwiseXOR(F.shiftrightunsigned(output_column, shift)),
        )
    return df


def compute_common_bits(
    patterns: np.ndarray, masks: np.ndarray, group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern and mask of the bits that are fixed and equal within each group of consecutive entries."""
    starts = np.arange(0, len(patterns), group_size)
    common_ones = np.bitwise_and.reduceat(patterns & masks, starts)
    return common_ones, common_ones | np.bitwise_and.reduceat(~patterns & masks, starts)


class _Level(NamedTuple):
    """One tree level. Row i holds the children of parent node i. Cells after the first `size` are padding."""

    patterns: np.ndarray
    masks: np.ndarray
    size: int


class GrayIndex:
    """Index over one or more entries in Gray code order. Each entry is a full value or a masked bit pattern."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = np.full(len(patterns), ALL_BITS) if masks is None else masks
        self._levels: list[_Level] = []
        while len(patterns) > 1:
            parent_patterns, parent_masks = compute_common_bits(
                patterns, masks, _FANOUT
            )
            shape = len(parent_patterns), _FANOUT
            residual_masks = np.resize(masks, shape) & ~parent_masks[:, None]
            self._levels.insert(
                0, _Level(np.resize(patterns, shape), residual_masks, len(patterns))
            )
            patterns, masks = parent_patterns, parent_masks
        self._levels.insert(0, _Level(patterns[None], masks[None], 1))

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query value, entry index) pairs within Hamming distance `max_distance`, in bounded batches."""
        stack = [
            (
                0,
                queries,
                np.zeros(len(queries), np.int64),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            depth, values, nodes, distances = stack.pop()
            if len(values) > _MAX_FRONTIER:
                halves = zip(
                    *(
                        np.array_split(column, 2)
                        for column in (values, nodes, distances)
                    )
                )
                stack += [(depth, *half) for half in halves]
            elif depth == len(self._levels):
                yield values, nodes
            elif len(values):
                level = self._levels[depth]
                diff_bits = (
                    values[:, None] ^ level.patterns.take(nodes, axis=0)
                ) & level.masks.take(nodes, axis=0)
                child_distances = (
                    distances[:, None] + np.bitwise_count(diff_bits)
                ).ravel()
                candidates = np.flatnonzero(child_distances <= max_distance)
                rows, branches = np.divmod(candidates, level.patterns.shape[1])
                children = nodes[rows] * _FANOUT + branches
                is_valid = children < level.size
                stack.append(
                    (
                        depth + 1,
                        values[rows[is_valid]],
                        children[is_valid],
                        child_distances[candidates[is_valid]],
                    )
                )
