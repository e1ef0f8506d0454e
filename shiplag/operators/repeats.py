"""Detect duplicate keys so that rows with unique keys can skip a shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.runtime import get_broadcast_threshold, checkpoint

# Maximum number of 8-byte key hashes to broadcast.
MAX_REPEATED_KEYS = 1_000_000

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Repeats:
    """Hashes of a table's duplicate keys and their `count`. If `digests` is None, any key may be duplicated.

    Hash collisions cause distinct keys to be treated as duplicates, which affects performance but not results.
    """

    keys: Sequence[str] = ()
    digests: DataFrame | None = None
    count: int = 0

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "Repeats":
        """Find duplicate keys, shuffling only their hashes. Null keys are treated as equal."""
        if (
            not set(keys) <= set(rows.columns)
            or get_broadcast_threshold(rows.sparkSession) < 0
        ):
            return cls()
        digest_counts = rows.groupBy(F.xxhash64(*keys).alias("_digest")).count()
        digests = checkpoint(digest_counts.filter(F.col("count") > 1).select("_digest"))
        count = digests.count()
        return cls(keys, digests, count) if count <= MAX_REPEATED_KEYS else cls()

    def treat(
        self,
        rows: DataFrame,
        transform_duplicates: Step,
        single: Step = lambda rows: rows,
    ) -> DataFrame:
        """Apply `transform_duplicates`, using `single` as a fast path for unique keys. Both must agree on such rows."""
        if self.digests is None:
            return transform_duplicates(rows)
        if self.count == 0:
            return single(rows)
        digests = F.broadcast(self.digests)
        is_duplicate = F.xxhash64(*self.keys) == F.col("_digest")
        unique_rows, duplicate_rows = (
            rows.join(digests, is_duplicate, how) for how in ("left_anti", "left_semi")
        )
        return single(unique_rows).unionByName(transform_duplicates(duplicate_rows))
