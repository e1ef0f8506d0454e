"""Helpers for column selection, null handling and common expressions.

Throughout the project, expressions applied to every column of a wide table are written as SQL strings.
Each Column method call is a round trip to the JVM, and a model search builds thousands of them.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from shiplag.schemas import ARRIVAL_ORDER

# Number of identical input rows that a deduplicated record represents.
DUPLICATE_COUNT = "_copies"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Headers from external files may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def record_columns(
    df: DataFrame, group_cols: Sequence[str] = (), of_type: type = DataType
) -> list[str]:
    """Return the data columns of the given type in schema order, excluding metadata and grouping columns."""
    excluded_cols = {*ARRIVAL_ORDER, DUPLICATE_COUNT, *group_cols}
    return [
        field.name
        for field in df.schema
        if field.name not in excluded_cols and isinstance(field.dataType, of_type)
    ]


def numeric_columns(df: DataFrame, group_cols: Sequence[str] = ()) -> list[str]:
    return record_columns(df, group_cols, NumericType)


def text_columns(df: DataFrame, group_cols: Sequence[str] = ()) -> list[str]:
    return record_columns(df, group_cols, StringType)


def with_duplicate_count(df: DataFrame) -> DataFrame:
    """Add the duplicate count column with a value of 1, unless it already exists."""
    return (
        df
        if DUPLICATE_COUNT in df.columns
        else df.withColumn(DUPLICATE_COUNT, F.lit(1))
    )


def null_if_nan(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Both mean "missing" here, but Spark treats NaN as greater than any other number."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def stack_columns(
    df: DataFrame,
    value_cols: Sequence[str],
    data_type: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `value_cols` to long format, returning `id_cols`, `column_name` and `value`. NaN becomes null."""
    if not value_cols:
        null_lit = F.lit(None)
        return df.select(
            *id_cols,
            null_lit.cast("string").alias("column_name"),
            null_lit.cast(data_type).alias("value"),
        ).limit(0)
    alias_to_name = {f"_kept_{i}": name for i, name in enumerate(id_cols)}
    typed_df = nan_to_null(df).selectExpr(
        *[f"{quoted(name)} AS {alias}" for alias, name in alias_to_name.items()],
        *[f"CAST({name} AS {data_type}) AS {name}" for name in map(quoted, value_cols)],
    )
    return typed_df.unpivot(
        list(alias_to_name), None, "column_name", "value"
    ).withColumnsRenamed(alias_to_name)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length from a single JSON string, which Spark constant-folds."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def arrays_to_strings(df: DataFrame) -> DataFrame:
    """Convert array columns to comma-separated strings for flat formats such as CSV."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: F.array_join(named(name), ",") for name in array_cols})
