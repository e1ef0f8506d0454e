"""Data quality checks for training batches. Failures are reported but do not block the pipeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.columns import constant_array, named, record_columns, safe_divide
from shiplag.functions.temporal import as_timestamp
from shiplag.operators.lookup import join_lookup
from shiplag.operators.profiling import (
    count_rows,
    distinct_records,
    missing_ratio,
    null_counts,
)
from shiplag.settings import QualityRules


def column_checks(
    rows: DataFrame, rules: QualityRules = QualityRules(), by: Sequence[str] = ()
) -> DataFrame:
    """Report, per group, each column's type, whether it is required and whether its missing ratio is too high.

    A required column absent from the schema is reported with a null `data_type` and all values missing.
    """
    dtypes = dict(rows.dtypes)
    missing_columns = {
        name: F.lit(None) for name in rules.required_columns if name not in dtypes
    }
    name = F.col("column_name")
    type_by_name = F.map_from_arrays(
        constant_array(dtypes.keys(), "string"),
        constant_array(dtypes.values(), "string"),
    )
    return missing_ratio(rows.withColumns(missing_columns), by).select(
        *by,
        name,
        type_by_name[name].alias("data_type"),
        name.isin(*rules.required_columns).alias("is_required"),
        "null_count",
        "missing_ratio",
        (F.col("missing_ratio") > rules.max_missing_ratio).alias("is_high_missing"),
    )


def has_invalid_time(rows: DataFrame, rules: QualityRules) -> Column:
    """Flag rows with a null or unparseable timestamp. Always false if the time column is missing."""
    return (
        as_timestamp(rows, rules.time_column).isNull()
        if rules.time_column in rows.columns
        else F.lit(False)
    )


def has_invalid_target(rows: DataFrame, rules: QualityRules) -> Column:
    """Flag rows with a non-null label that is not an allowed target value."""
    if rules.target_column not in rows.columns:
        return F.lit(False)
    label = named(rules.target_column)
    is_allowed = label.try_cast("double").isin(*rules.allowed_targets)
    return label.isNotNull() & ~F.coalesce(is_allowed, F.lit(False))


def violation_counts(
    records: DataFrame, columns: Sequence[str], rules: QualityRules
) -> list[Column]:
    """Return the aggregates over distinct records that `evaluate_quality_rules` needs, except `distinct_rows`."""
    return [
        count_rows().alias("row_count"),
        null_counts(columns).alias("null_counts"),
        count_rows(has_invalid_time(records, rules)).alias("invalid_time_rows"),
        count_rows(has_invalid_target(records, rules)).alias("invalid_target_rows"),
    ]


def evaluate_quality_rules(
    counts: DataFrame, columns: Sequence[str], rules: QualityRules, by: Sequence[str]
) -> DataFrame:
    """Build each group's report from its violation counts. `dropped_columns` skip the missing ratio check."""
    dropped_columns = (
        F.col("dropped_columns") if "dropped_columns" in counts.columns else F.array()
    )
    column_names = constant_array(columns, "string")
    sorted_null_counts = F.array_sort(
        F.transform(
            "null_counts",
            lambda null_count, i: F.struct(
                -null_count, i, null_count.alias("nulls"), column_names[i].alias("name")
            ),
        )
    )
    high_missing_columns = F.filter(
        sorted_null_counts,
        lambda column: safe_divide(column["nulls"], F.col("row_count"))
        > rules.max_missing_ratio,
    )
    missing_columns = [
        name
        for name in rules.required_columns
        if name not in columns and name not in by
    ]
    report = counts.select(
        *by,
        constant_array(missing_columns, "string").alias("missing_columns"),
        "row_count",
        F.array_except(high_missing_columns["name"], dropped_columns).alias(
            "high_missing_columns"
        ),
        safe_divide(
            F.col("row_count") - F.col("distinct_rows"), F.col("row_count")
        ).alias("duplicate_ratio"),
        "invalid_time_rows",
        "invalid_target_rows",
    )
    return report.withColumn(
        "is_acceptable",
        (F.col("row_count") > 0)
        & (F.size("missing_columns") == 0)
        & (F.size("high_missing_columns") == 0)
        & (F.col("duplicate_ratio") <= rules.max_duplicate_ratio)
        & (F.col("invalid_time_rows") == 0)
        & (F.col("invalid_target_rows") == 0),
    )


def quality_report(
    rows: DataFrame,
    rules: QualityRules = QualityRules(),
    by: Sequence[str] = (),
    cleaning_report: DataFrame | None = None,
) -> DataFrame:
    """Report missing and high-null columns, duplicates, invalid timestamps and labels, and pass/fail per group.

    When validating cleaned rows, pass their `cleaning_report` so that columns dropped from a batch
    during cleaning are not flagged for missing values in that batch.
    """
    records = distinct_records(rows, by)
    columns = record_columns(records, by)
    counts = records.groupBy(*by).agg(
        F.count("*").alias("distinct_rows"), *violation_counts(records, columns, rules)
    )
    if cleaning_report is not None:
        counts = join_lookup(counts, cleaning_report.select(*by, "dropped_columns"), by)
    return evaluate_quality_rules(counts, columns, rules, by)
