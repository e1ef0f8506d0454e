"""Per-group mode computation that scales to high-cardinality columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def most_frequent(value: Column, frequency: Column) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by the smallest value."""
    return F.min(F.when(value.isNotNull(), F.struct(-frequency, value.alias("value"))))[
        "value"
    ]


def group_mode(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's mode of `column`, its frequency (`mode_rows`) and the group size (`group_rows`).

    Counting by group and value first distributes a skewed group across the cluster. The
    built-in `mode` would hold all of the group's distinct values in one task.
    """
    value = F.col(column)
    frequency = F.col("_frequency")
    return (
        rows.groupBy(*by, column)
        .agg(F.count("*").alias("_frequency"))
        .groupBy(*by)
        .agg(
            most_frequent(value, frequency).alias(column),
            F.max(F.when(value.isNotNull(), frequency).otherwise(0)).alias("mode_rows"),
            F.sum(frequency).alias("group_rows"),
        )
    )
