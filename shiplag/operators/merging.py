"""Union by column name, deduplication by key and upserts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.functions.columns import named
from shiplag.operators.lookup import join_null_safe
from shiplag.operators.repeats import Repeats
from shiplag.runtime import get_broadcast_threshold, estimate_size_bytes
from shiplag.schemas import ARRIVAL_ORDER, ORDER_ID


def append_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_latest(
    rows: DataFrame,
    keys: Sequence[str] = (ORDER_ID,),
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest row in `arrival` order. Null keys are treated as equal.

    Map-side aggregation limits the shuffle to one row per task, even for a hot key.
    If any key column is missing, the input is returned unchanged.
    """
    if not set(keys) <= set(rows.columns):
        return rows
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*map(named, value_columns)), F.struct(*arrival)).alias(
        "_latest"
    )
    return (
        rows.groupBy(*keys)
        .agg(latest)
        .select(*keys, "_latest.*")
        .select(*map(named, rows.columns))
    )


def upsert(
    existing: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] = (ORDER_ID,),
    arrival: Sequence[str] = ARRIVAL_ORDER,
    rescan: bool = False,
) -> DataFrame:
    """Upsert `changes` into `existing`, keeping the latest row per key. `existing` must have unique keys.

    If the changed keys fit within Spark's broadcast threshold, unchanged rows are never shuffled.
    Otherwise, `existing` is scanned once and shuffled once. Set `rescan` for inputs that are cheap to
    read again: duplicate keys are then detected first, so only rows with those keys are shuffled.
    """
    if not set(keys) <= set(changes.columns):
        return append_by_name(existing, changes)
    if not set(keys) <= set(existing.columns):
        return append_by_name(existing, keep_latest(changes, keys, arrival))
    if estimate_size_bytes(changes.select(*keys)) > get_broadcast_threshold(
        changes.sparkSession
    ):
        rows = append_by_name(existing, changes)
        duplicate_keys = Repeats.find(rows, keys) if rescan else Repeats()
        return duplicate_keys.treat(rows, lambda df: keep_latest(df, keys, arrival))
    changed_keys = F.broadcast(changes.select(*keys).distinct())
    unchanged_rows = join_null_safe(existing, changed_keys, keys, "left_anti")
    matched_rows = join_null_safe(existing, changed_keys, keys, "left_semi")
    return append_by_name(
        unchanged_rows,
        keep_latest(append_by_name(matched_rows, changes), keys, arrival),
    )
