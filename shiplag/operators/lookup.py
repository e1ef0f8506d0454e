"""Utilities for joining per-group aggregates back to their source rows."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shiplag.runtime import checkpoint, estimate_input_bytes

MAX_BROADCAST_ROWS = 100_000
MAX_REREAD_BYTES = 1 << 30


def create_local_table(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small local DataFrame of known size. Using Arrow avoids a Spark job or Python worker on read."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly evaluate a narrow DataFrame so it can be reused without recomputation.

    Results of up to `MAX_BROADCAST_ROWS` rows become a local DataFrame that is safe to broadcast. Larger
    results are checkpointed and stay distributed. If the input exceeds `MAX_REREAD_BYTES`, the result is
    checkpointed before the row count check, so a large input is scanned only once.
    """
    if df.isLocal():
        return df
    if is_large_input := estimate_input_bytes(df) > MAX_REREAD_BYTES:
        df = checkpoint(df)
    head = df.take(MAX_BROADCAST_ROWS + 1)
    if len(head) > MAX_BROADCAST_ROWS:
        return df if is_large_input else checkpoint(df)
    return create_local_table(
        df.sparkSession, [row.asDict(recursive=True) for row in head], df.schema
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, so null join keys match each other."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group values to `rows`, broadcasting `lookup` if its measured size allows.

    By default, Spark would estimate an aggregate's size from its input and shuffle `rows` on a
    low-cardinality key. A lookup too large to broadcast has many distinct keys and uses a regular join.
    If `on` is empty, the lookup is expected to have at most one row, whose values are added as literals.
    """
    if not on:
        values = lookup.first() or [None] * len(lookup.columns)
        return rows.withColumns(
            {
                field.name: F.lit(value).cast(field.dataType)
                for field, value in zip(lookup.schema, values)
            }
        )
    lookup = materialise(lookup)
    return join_null_safe(
        rows, F.broadcast(lookup) if lookup.isLocal() else lookup, on, how
    )
