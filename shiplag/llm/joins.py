"""Join results back to documents, handling duplicate ids and skew of up to a third of all rows on one key."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.runtime import checkpoint

MAX_BROADCAST_ROWS = 100_000
ROWS_PER_SALT = 20_000

ROW_KEY = ["id_hash", "text_hash"]


def row_key(row_id: Column, text: Column) -> list[Column]:
    """Build the non-null `ROW_KEY` hash columns, which distinguish rows even with null or duplicate ids."""
    return [
        F.xxhash64(column).alias(name) for column, name in zip((row_id, text), ROW_KEY)
    ]


def join_skew_aware(
    rows: DataFrame, lookup_df: DataFrame, key: str, count: str, salt_by: Column
) -> DataFrame:
    """Left-join a narrow `lookup_df` with one row per key, whose `count` column is the key's frequency in `rows`.

    The lookup is checkpointed and counted. It is broadcast if it has at most `MAX_BROADCAST_ROWS` rows;
    otherwise the join is salted.
    """
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, "left")
    return join_salted(rows, lookup_df, key, count, salt_by, "left")


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count: str,
    salt_by: Column,
    how: str,
) -> DataFrame:
    """Run a shuffle join that salts hot keys by the hash of `salt_by`, scaling the number of salts with `count`.

    A key is hot only above 1 / `MAX_BROADCAST_ROWS` of all rows, which bounds the broadcast list of
    hot keys. `lookup_df` is read several times and should be checkpointed.
    """
    total_rows = lookup_df.agg(F.sum(count)).first()[0] or 0
    rows_per_salt = max(ROWS_PER_SALT, math.ceil(total_rows / MAX_BROADCAST_ROWS))
    hot_keys_df = lookup_df.filter(F.col(count) > rows_per_salt).select(
        key, F.ceil(F.col(count) / rows_per_salt).alias("_salts")
    )

    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_salts", F.lit(1)))
    salted_df = rows.join(F.broadcast(hot_keys_df), key, "left").withColumn(
        "_salt", salt
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / rows_per_salt) - 1)),
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt", "_salts"
    )
