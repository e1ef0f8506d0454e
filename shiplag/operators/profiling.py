"""Data profiling statistics for a whole table or for each batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions import moments
from shiplag.functions.columns import (
    DUPLICATE_COUNT,
    constant_array,
    named,
    nan_to_null,
    numeric_columns,
    quoted,
    record_columns,
    safe_divide,
    stack_columns,
    text_columns,
)
from shiplag.functions.temporal import as_timestamp
from shiplag.operators.lookup import join_null_safe, join_lookup, materialise
from shiplag.operators.ordering import RunningAggregate, with_preceding_aggregate
from shiplag.operators.quantiles import QUARTILES, exact_quantiles
from shiplag.schemas import LABEL, PURCHASE_TIME, ROW_ID

_SUMMARY_COLUMNS = [
    "column_name",
    "value_count",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
]


def distinct_records(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate records within each group, keeping their occurrence count and lowest `row_id`.

    NaN is treated as null, and nulls compare equal. Profiling, quality checks and cleaning all build on
    this result and accept it in place of raw rows, so a job that runs all three shuffles only once.
    """
    if DUPLICATE_COUNT in rows.columns:
        return rows
    keys = [*by, *record_columns(rows, by)]
    row_id_aggs = [F.min(ROW_ID).alias(ROW_ID)] if ROW_ID in rows.columns else []
    records = (
        nan_to_null(rows)
        .groupBy(*map(named, keys))
        .agg(F.count("*").alias(DUPLICATE_COUNT), *row_id_aggs)
    )
    return records.select(
        *[named(name) for name in rows.columns if name in records.columns],
        DUPLICATE_COUNT,
    )


def already_distinct(rows: DataFrame) -> DataFrame:
    """Convert to the `distinct_records` format without a shuffle. Use if rows are unique or duplicates don't matter."""
    return (
        rows
        if DUPLICATE_COUNT in rows.columns
        else nan_to_null(rows).withColumn(DUPLICATE_COUNT, F.lit(1))
    )


def count_rows(condition: Column | None = None) -> Column:
    """Aggregate distinct records into a count of rows matching `condition`, including duplicates."""
    weight = (
        F.col(DUPLICATE_COUNT)
        if condition is None
        else F.when(condition, F.col(DUPLICATE_COUNT))
    )
    return F.coalesce(F.sum(weight), F.lit(0))


def null_counts(columns: Sequence[str]) -> Column:
    """Aggregate distinct records into an array of per-column null counts, including duplicates."""
    counts = [
        f"coalesce(sum(if({quoted(name)} IS NULL, {DUPLICATE_COUNT}, 0)), 0)"
        for name in columns
    ]
    return F.expr(f"array({', '.join(counts)})")


def duplicate_ratio_expr() -> Column:
    """Aggregate distinct records into the fraction of rows that are duplicates."""
    return safe_divide(count_rows() - F.count("*"), count_rows())


def duplicate_ratio(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `row_count`, `distinct_rows` and `duplicate_ratio` per group. The ratio is 0 for empty input."""
    return (
        distinct_records(rows, by)
        .groupBy(*by)
        .agg(
            count_rows().alias("row_count"),
            F.count("*").alias("distinct_rows"),
            duplicate_ratio_expr().alias("duplicate_ratio"),
        )
    )


def missing_ratio(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `null_count` and `missing_ratio` per group and record column. Empty input returns no rows."""
    columns = record_columns(rows, by)
    counts = (
        already_distinct(rows)
        .groupBy(*by)
        .agg(count_rows().alias("_rows"), null_counts(columns).alias("_nulls"))
    )
    return missing_ratio_from_counts(counts, columns, by)


def missing_ratio_from_counts(
    counts: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `missing_ratio` from each group's row count (`_rows`) and `null_counts` array (`_nulls`)."""
    column_null_counts = F.explode(
        F.map_from_arrays(constant_array(columns, "string"), "_nulls")
    )
    return (
        counts.filter(F.col("_rows") > 0)
        .select(*by, "_rows", column_null_counts.alias("column_name", "null_count"))
        .withColumn("missing_ratio", F.col("null_count") / F.col("_rows"))
        .drop("_rows")
    )


def batch_profile(
    rows: DataFrame, by: Sequence[str] = (), time_column: str = PURCHASE_TIME
) -> DataFrame:
    """Compute each group's row and column counts, time range, duplicate ratio and total missing values."""
    records = distinct_records(rows, by)
    columns = record_columns(records, by)
    timestamp = (
        as_timestamp(records, time_column)
        if time_column in columns
        else F.lit(None).cast("timestamp_ntz")
    )
    return records.groupBy(*by).agg(
        count_rows().alias("row_count"),
        F.lit(len(columns)).alias("column_count"),
        F.min(timestamp).alias("time_min"),
        F.max(timestamp).alias("time_max"),
        duplicate_ratio_expr().alias("duplicate_ratio"),
        F.aggregate(
            null_counts(columns),
            F.lit(0).cast("long"),
            lambda acc, null_count: acc + null_count,
        ).alias("missing_total"),
    )


def column_moments(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max per group and column."""
    value = F.col("value")
    if DUPLICATE_COUNT in rows.columns:
        initial_moments = {
            "value_count": F.when(value.isNotNull(), F.col(DUPLICATE_COUNT)).otherwise(
                0
            ),
            "squares": F.lit(0.0),
        }
        initial_moments |= dict.fromkeys(
            ["mean_value", "min_value", "max_value"], value
        )
        partial_moments = stack_columns(
            rows, columns, "double", [*by, DUPLICATE_COUNT]
        ).withColumns(initial_moments)
        summaries = partial_moments.groupBy(*by, "column_name").agg(
            *moments.merge_moments()
        )
    else:
        values = stack_columns(rows, columns, "double", by)
        summaries = values.groupBy(*by, "column_name").agg(
            *moments.moment_aggregates(value)
        )
    return summaries.withColumn("std_value", moments.sample_stddev()).drop("squares")


def numeric_summary(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles per group and numeric column."""
    columns = numeric_columns(rows, by)
    quartiles = exact_quantiles(rows, columns, QUARTILES, by).drop("value_count")
    summary = join_null_safe(
        column_moments(rows, columns, by), quartiles, [*by, "column_name"], "left"
    )
    return summary.select(*by, *_SUMMARY_COLUMNS)


def approx_numeric_summary(
    rows: DataFrame, group_column: str, sketch_size: int = 8192
) -> DataFrame:
    """Approximate `numeric_summary` in one scan, for each group and for the whole table (`scope` 'all').

    Quartiles come from KLL sketches, whose rank error rarely exceeds 0.04% at the default size.
    Table-level statistics are computed by merging the per-group statistics.
    """
    columns = numeric_columns(rows, [group_column])
    summaries = [
        F.struct(
            *moments.moment_aggregates(value),
            F.kll_sketch_agg_double(value, sketch_size).alias("_sketch"),
        )
        for value in (named(name).cast("double") for name in columns)
    ]
    quartiles = {
        name: F.when(
            F.col("value_count") > 0,
            F.kll_sketch_get_quantile_double("_sketch", F.lit(probability)),
        )
        for name, probability in QUARTILES.items()
    }
    return (
        nan_to_null(rows)
        .groupBy(group_column)
        .agg(
            F.map_from_arrays(
                constant_array(columns, "string"), F.array(*summaries)
            ).alias("_columns")
        )
        .withColumn(
            "scope",
            F.explode(F.array(F.col(group_column).cast("string"), F.lit("all"))),
        )
        .select("scope", F.explode("_columns").alias("column_name", "_summary"))
        .select("scope", "column_name", "_summary.*")
        .groupBy("scope", "column_name")
        .agg(
            *moments.merge_moments(),
            F.kll_merge_agg_double("_sketch", sketch_size).alias("_sketch"),
        )
        .withColumns({"std_value": moments.sample_stddev(), **quartiles})
        .select("scope", *_SUMMARY_COLUMNS)
    )


def categorical_cardinality(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact number of distinct non-null values per group and string column."""
    values = stack_columns(rows, text_columns(rows, by), "string", by)
    return values.groupBy(*by, "column_name").agg(
        F.count_distinct("value").alias("distinct_count")
    )


def approx_cardinality(
    rows: DataFrame, group_column: str, precision_bits: int = 14
) -> DataFrame:
    """Estimate each string column's distinct count per group and cumulatively in `group_column` order.

    Only HyperLogLog sketches are shuffled. At 14 bits their standard error is below 1%.
    """
    # Hash first so empty strings are counted; the sketch would otherwise skip them.
    hashed = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    sketches = (
        stack_columns(
            rows, text_columns(rows, [group_column]), "string", [group_column]
        )
        .groupBy(group_column, "column_name")
        .agg(
            F.count("value").alias("value_count"),
            F.hll_sketch_agg(hashed, precision_bits).alias("_sketch"),
        )
    )
    running_union = RunningAggregate(F.col("_sketch"), F.hll_union_agg, F.hll_union)
    return with_preceding_aggregate(
        sketches, ["column_name"], [group_column], "_earlier", running_union
    ).select(
        group_column,
        "column_name",
        "value_count",
        F.hll_sketch_estimate("_sketch").alias("distinct_in_batch"),
        F.hll_sketch_estimate(
            F.coalesce(running_union.combine("_earlier", "_sketch"), "_sketch")
        ).alias("distinct_so_far"),
    )


def class_distribution(
    rows: DataFrame, by: Sequence[str] = (), target: str = LABEL
) -> DataFrame:
    """Compute `row_count` and `share` per group and label. Labels are cast to string, with nulls as 'null'."""
    label = F.coalesce(named(target).cast("string"), F.lit("null")).alias(
        "target_value"
    )
    class_counts = materialise(
        already_distinct(rows).groupBy(*by, label).agg(count_rows().alias("row_count"))
    )
    totals = class_counts.groupBy(*by).agg(F.sum("row_count").alias("_total"))
    return (
        join_lookup(class_counts, totals, by)
        .withColumn("share", F.col("row_count") / F.col("_total"))
        .drop("_total")
    )
