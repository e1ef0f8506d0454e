"""Exact quantiles for groups of any size.

Spark's `percentile` keeps every distinct value of a group in one task's memory. This module instead builds
a coarse histogram and refines only the few buckets that contain the target ranks. Input rows are
scanned twice, or more if a bucket is oversized, but are never shuffled.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplag.functions.columns import (
    DUPLICATE_COUNT,
    stack_columns,
    with_duplicate_count,
)
from shiplag.operators.lookup import join_lookup, materialise

# A bucket with at most this many rows is resolved by sorting its distinct values.
MAX_SORTED_ROWS = 1_000_000
# Larger buckets are first split into this many equal-width sub-buckets.
PARTS_PER_CELL = 4096
# First-pass buckets have a relative width under 1%, and fewer than 400,000 of them cover all doubles.
CELLS_PER_LOG_UNIT = 128
_LOG_OF_SMALLEST_DOUBLE = -746

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return linearly interpolated quantiles as `by`, `column_name`, `value_count` and one column per probability.

    Null and NaN are ignored. A column with no values in a group produces no row for that group.
    Deduplicated rows are weighted by their duplicate count.
    """
    keys = [*by, "column_name"]

    def join_bucket_values(
        buckets: DataFrame, column_names: Sequence[str]
    ) -> DataFrame:
        return join_lookup(
            _bucket_values(rows, column_names, by), buckets, [*keys, "_magnitude"]
        )

    return _resolve_quantiles(
        _aggregate_buckets(_bucket_values(rows, columns, by), [*keys, "_magnitude"]),
        keys,
        probabilities,
        join_bucket_values,
    )


def nested_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    first_set_column: str,
    set_count: int,
) -> DataFrame:
    """Compute `exact_quantiles` for cumulative sets, each holding the rows with `first_set_column` <= `set_no`.

    Each row is counted once; only the bucket counts are replicated to later sets.
    """
    keys = ["set_no", "column_name"]
    bucket_keys = ["column_name", "_magnitude"]
    histogram = (
        _aggregate_buckets(
            _bucket_values(rows, columns, [first_set_column]),
            [first_set_column, *bucket_keys],
        )
        .withColumn(
            "set_no", F.explode(F.sequence(first_set_column, F.lit(set_count - 1)))
        )
        .repartition(*keys)
        .groupBy("set_no", *bucket_keys)
        .agg(
            F.sum("_rows").alias("_rows"),
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
        )
    )

    def join_bucket_values(
        buckets: DataFrame, column_names: Sequence[str]
    ) -> DataFrame:
        return join_lookup(
            _bucket_values(rows, column_names, [first_set_column]), buckets, bucket_keys
        ).filter(F.col(first_set_column) <= F.col("set_no"))

    return _resolve_quantiles(histogram, keys, probabilities, join_bucket_values)


def _resolve_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    join_bucket_values: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Refine the histogram into quantiles. `join_bucket_values` joins buckets to values on group and magnitude."""
    target_probabilities = probabilities.values()
    rank_columns = {
        "value_count": F.sum("_rows").over(Window.partitionBy(*keys)),
        "_before": F.lit(0),
    }
    buckets = _filter_target_buckets(
        histogram.withColumns(rank_columns), keys, target_probabilities
    )

    needs_refinement = True
    while needs_refinement:
        buckets = materialise(buckets)
        # Low-cardinality columns are usually resolved by the first pass and are not scanned again.
        max_bucket_sizes = _max_unresolved_bucket_sizes(buckets)
        if max_bucket_sizes:
            is_unresolved = F.col("_low") < F.col("_high")
            sub_buckets = _refine_buckets(
                join_bucket_values(
                    buckets.filter(is_unresolved), list(max_bucket_sizes)
                ),
                keys,
                target_probabilities,
            )
            buckets = sub_buckets.unionByName(buckets.filter(~is_unresolved))
        needs_refinement = any(
            size > MAX_SORTED_ROWS for size in max_bucket_sizes.values()
        )
    quantiles = [
        _interpolate(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return buckets.groupBy(*keys, "value_count").agg(*quantiles)


def exact_quantile(rows: DataFrame, column: str, probability: float) -> float | None:
    """Return an exact quantile of `column`, or None if it has no values."""
    quantile_row = exact_quantiles(rows, [column], {"quantile": probability}).first()
    return quantile_row["quantile"] if quantile_row else None


def approx_quantile(
    rows: DataFrame, column: str, probability: float, accuracy: int = 10_000
) -> float | None:
    """Approximate a quantile in a single scan, with a relative rank error of at most `1 / accuracy`."""
    values = stack_columns(rows, [column], "double")
    return values.agg(F.percentile_approx("value", probability, accuracy)).first()[0]


def _bucket_values(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Unpivot the non-null values and add `_magnitude`, an order-preserving first-pass bucket ID."""
    value = F.col("value")
    magnitude = F.signum(value) * F.rint(
        (F.log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE) * CELLS_PER_LOG_UNIT
    )
    non_null_values = stack_columns(
        with_duplicate_count(rows), columns, "double", [*by, DUPLICATE_COUNT]
    ).filter(value.isNotNull())
    return non_null_values.withColumn("_magnitude", F.coalesce(magnitude, F.lit(0.0)))


def _max_unresolved_bucket_sizes(buckets: DataFrame) -> dict[str, int]:
    """Return each column's maximum row count among buckets with multiple distinct values, if it has any."""
    unresolved_buckets = buckets.filter(F.col("_low") < F.col("_high")).select(
        "column_name", "_rows"
    )
    sizes = (
        unresolved_buckets
        if buckets.isLocal()
        else unresolved_buckets.groupBy("column_name").max("_rows")
    )
    return dict(sorted(sizes.collect()))


def _aggregate_buckets(
    values: DataFrame, bucket_keys: Sequence[str | Column]
) -> DataFrame:
    return values.groupBy(*bucket_keys).agg(
        F.sum(DUPLICATE_COUNT).alias("_rows"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )


def _quantile_position(probability: float) -> Column:
    return (F.col("value_count") - 1) * float(probability)


def _contains_rank(rank: Column) -> Column:
    return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_rows"))


def _filter_target_buckets(
    buckets: DataFrame, parent_keys: Sequence[str], probabilities: Collection[float]
) -> DataFrame:
    """Add preceding buckets' row counts to the rank offset `_before` and keep buckets containing a target rank."""
    cumulative_window = (
        Window.partitionBy(*parent_keys)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = buckets.withColumn(
        "_before",
        F.col("_before") + F.sum("_rows").over(cumulative_window) - F.col("_rows"),
    )
    target_ranks = [
        round_fn(_quantile_position(probability))
        for probability in probabilities
        for round_fn in (F.floor, F.ceil)
    ]
    return ranked.filter(reduce(or_, map(_contains_rank, target_ranks)))


def _refine_buckets(
    values: DataFrame, keys: Sequence[str], probabilities: Collection[float]
) -> DataFrame:
    """Split the buckets joined to `values` and keep the sub-buckets that contain a target rank."""
    value = F.col("value")
    low = F.col("_low")
    high = F.col("_high")
    sub_bucket_id = F.when(F.col("_rows") <= MAX_SORTED_ROWS, value).otherwise(
        F.rint((value - low) / (high - low) * PARTS_PER_CELL)
    )
    values_in_range = values.filter(value.between(low, high))
    sub_buckets = _aggregate_buckets(
        values_in_range,
        [*keys, "_magnitude", "value_count", "_before", sub_bucket_id.alias("_part")],
    )
    return _filter_target_buckets(
        sub_buckets.drop("_part"), [*keys, "_before"], probabilities
    )


def _interpolate(probability: float) -> Column:
    position = _quantile_position(probability)
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_low")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_low")))
    fraction = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
