"""Data cleaning: deduplicate rows, drop sparse columns, then impute the remaining missing values."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.functions.columns import (
    DUPLICATE_COUNT,
    constant_array,
    named,
    nan_to_null,
    numeric_columns,
    record_columns,
    safe_divide,
    text_columns,
)
from shiplag.operators.lookup import join_lookup, materialise
from shiplag.operators.profiling import count_rows, distinct_records
from shiplag.operators.quantiles import exact_quantiles
from shiplag.runtime import checkpoint, run_concurrently
from shiplag.settings import QualityRules


def drop_duplicate_rows(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate records within each group, keeping the first occurrence."""
    return distinct_records(rows, by).drop(DUPLICATE_COUNT)


def fill_categorical(
    rows: DataFrame, columns: Sequence[str], fill_value: str = "unknown"
) -> DataFrame:
    """Replace nulls in the given text columns with `fill_value`."""
    return rows.withColumns(
        {name: F.coalesce(named(name), F.lit(fill_value)) for name in columns}
    )


def fill_median(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing numeric values with the group's exact median, or 0 if the group has no values.

    The columns are cast to double, since the median of integers can be fractional.
    """
    if not columns:
        return rows
    aliases = {name: f"_median_{i}" for i, name in enumerate(columns)}
    medians_df = (
        exact_quantiles(rows, columns, {"median": 0.5}, by)
        .groupBy(*by)
        .agg(
            *[
                F.max(F.when(F.col("column_name") == name, F.col("median"))).alias(
                    aliases[name]
                )
                for name in columns
            ]
        )
    )
    imputed_columns = {
        name: F.coalesce(named(name).cast("double"), aliases[name], F.lit(0.0))
        for name in columns
    }
    return (
        join_lookup(nan_to_null(rows), medians_df, by, "left")
        .withColumns(imputed_columns)
        .drop(*aliases.values())
    )


class TableCleaner:
    """Clean a table, processing each group independently.

    The input is deduplicated once and checkpointed for reuse by all steps. Output from `distinct_records`
    or `already_distinct` is used as is, so callers that read it only once can skip the checkpoint.
    """

    def __init__(
        self,
        rows: DataFrame,
        rules: QualityRules = QualityRules(),
        by: Sequence[str] = (),
    ):
        self.records = (
            rows
            if DUPLICATE_COUNT in rows.columns
            else checkpoint(distinct_records(rows, by))
        )
        self._rules = rules
        self._by = list(by)
        self._columns = record_columns(rows, by)
        self._numeric = [
            name for name in numeric_columns(rows, by) if name not in rules.never_fill
        ]
        self._text = [
            name for name in text_columns(rows, by) if name not in rules.never_fill
        ]
        self._optional = [
            name for name in self._columns if name not in rules.required_columns
        ]

    @cached_property
    def report(self) -> DataFrame:
        """Per-group summary of row counts before and after cleaning, dropped and imputed columns, and remaining nulls."""
        max_null_ratio = F.lit(self._rules.drop_missing_ratio)
        null_counts = {name: F.count_if(named(name).isNull()) for name in self._columns}
        sparse_columns = [
            F.when(safe_divide(null_counts[name], F.count("*")) > max_null_ratio, name)
            for name in self._optional
        ]
        dropped_columns = F.array_compact(
            F.array(*sparse_columns).cast("array<string>")
        )
        unfilled_columns = [
            name for name in self._columns if name not in self._numeric + self._text
        ]
        remaining_nulls = [
            F.when(F.array_contains(dropped_columns, name), 0).otherwise(
                null_counts[name]
            )
            for name in unfilled_columns
        ]
        return materialise(
            self.records.groupBy(*self._by).agg(
                count_rows().alias("rows_before"),
                F.count("*").alias("rows_after"),
                (count_rows() - F.count("*")).alias("duplicates_removed"),
                dropped_columns.alias("dropped_columns"),
                F.array_except(
                    constant_array(self._numeric, "string"), dropped_columns
                ).alias("filled_numeric_columns"),
                F.array_except(
                    constant_array(self._text, "string"), dropped_columns
                ).alias("filled_categorical_columns"),
                sum(remaining_nulls, F.lit(0).cast("long")).alias(
                    "remaining_missing_total"
                ),
            )
        )

    def rows(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the cleaned rows, keeping any duplicates introduced by imputation.

        Pass `columns` to select a subset and avoid computing medians for the rest.
        """
        excluded_columns = (
            []
            if columns is None
            else [name for name in self._columns if name not in columns]
        )
        records_df = self.records.drop(DUPLICATE_COUNT, *excluded_columns)
        numeric_names, text_names = (
            [name for name in names if name not in excluded_columns]
            for names in (self._numeric, self._text)
        )
        # The medians and the report are both required and are independent, so compute them concurrently.
        imputed_df, _ = run_concurrently(
            records_df.sparkSession,
            [
                lambda: fill_median(records_df, numeric_names, self._by),
                lambda: self.report,
            ],
        )
        return self.drop_sparse_columns(
            fill_categorical(imputed_df, text_names, self._rules.text_fill)
        )

    def drop_sparse_columns(self, rows: DataFrame) -> DataFrame:
        """Drop the sparse columns listed in the report.

        For grouped data, set them to null in the affected groups instead, since all groups share a schema.
        """
        if not self._by:
            return rows.drop(*self.report.first()["dropped_columns"])
        optional_columns = [name for name in self._optional if name in rows.columns]
        masked_columns = {
            name: F.when(~F.array_contains("dropped_columns", name), named(name))
            for name in optional_columns
        }
        joined_df = join_lookup(
            rows, self.report.select(*self._by, "dropped_columns"), self._by
        )
        return joined_df.withColumns(masked_columns).drop("dropped_columns")
