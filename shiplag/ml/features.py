"""DataFrame-based preprocessing: fit fill values and categories on training data, then apply them to any dataset.

Numeric columns are imputed with the median and left unscaled. Text columns are imputed with the mode
and one-hot encoded using the training categories. Columns with no training values are excluded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shiplag.functions.columns import (
    constant_array,
    numeric_columns,
    quoted,
    stack_columns,
    text_columns,
)
from shiplag.operators.lookup import join_null_safe, join_lookup, materialise
from shiplag.operators.merging import append_by_name
from shiplag.operators.modes import most_frequent
from shiplag.operators.ordering import with_group_position
from shiplag.operators.quantiles import exact_quantiles
from shiplag.runtime import checkpoint
from shiplag.schemas import (
    DOUBLE,
    DURATION,
    INT,
    LABEL,
    ORDER_ID,
    PURCHASE_TIME,
    TEXT,
    struct_of,
)

# Identifiers, the label, and columns that would cause target leakage.
NON_FEATURES = (
    "request_id",
    ORDER_ID,
    "customer_id",
    "order_status",
    PURCHASE_TIME,
    "order_note",
    DURATION,
    LABEL,
)

# Encoded feature name templates, formatted with the column name and, for text columns, the category.
NUMERIC_NAME_FORMAT = "num__%s"
INDICATOR_NAME_FORMAT = "cat__%s_%s"

FillValues = Mapping[str, float | str]

_FILL_SCHEMA = struct_of(
    column_name=TEXT, fill_number=DOUBLE, fill_text=TEXT, encoded_width=INT
)
_FEATURE_SCHEMA = struct_of(
    feature_idx=INT, feature_name=TEXT, column_name=TEXT, category=TEXT, slot=INT
)
_CELL_SCHEMA = struct_of(
    column_name=TEXT, category=TEXT, feature_value=DOUBLE, slot_count=INT
)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows labelled 0 or 1, which can be used for training or evaluation."""
    if LABEL not in df.columns:
        raise ValueError(f"Training needs the label column {LABEL}.")
    return df.filter(F.col(LABEL).isin(0, 1))


@dataclass(frozen=True)
class FeatureColumns:
    """The model's numeric and text input columns, each in schema order."""

    numeric: Sequence[str] = ()
    text: Sequence[str] = ()

    @classmethod
    def of(
        cls, df: DataFrame, exclude: Sequence[str] = NON_FEATURES
    ) -> "FeatureColumns":
        return cls(numeric_columns(df, exclude), text_columns(df, exclude))

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.text]


def category_counts(
    train_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the `frequency` of each non-null `category` per group and text column."""
    values_df = stack_columns(train_df, columns, "string", by).filter(
        F.col("value").isNotNull()
    )
    return values_df.groupBy(*by, "column_name", F.col("value").alias("category")).agg(
        F.count("*").alias("frequency")
    )


def compute_median_fills(
    train_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return exact_quantiles(train_df, columns, {"fill_number": 0.5}, by).withColumn(
        "encoded_width", F.lit(1)
    )


def fit_fill_values(
    train_df: DataFrame,
    columns: FeatureColumns,
    by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute `fill_number` or `fill_text` and the encoded feature count per group and column.

    Columns with no values are omitted. Pass precomputed `category_counts` as `counts` to avoid a scan.
    """
    counts = category_counts(train_df, columns.text, by) if counts is None else counts
    modes_df = counts.groupBy(*by, "column_name").agg(
        most_frequent(F.col("category"), F.col("frequency")).alias("fill_text"),
        F.count("*").cast("int").alias("encoded_width"),
    )
    return append_by_name(
        compute_median_fills(train_df, columns.numeric, by), modes_df
    ).select(*by, *_FILL_SCHEMA.names)


def describe_fill_values(
    train_df: DataFrame, columns: FeatureColumns, by: Sequence[str]
) -> DataFrame:
    """Return `fit_fill_values` with a row for every group and column. Columns with no values have width 0."""
    column_names = F.explode(constant_array(columns.names, "string")).alias(
        "column_name"
    )
    group_columns_df = train_df.select(*by).distinct().select(*by, column_names)
    fill_values_df = fit_fill_values(train_df, columns, by)
    return join_null_safe(
        group_columns_df, fill_values_df, [*by, "column_name"], "left"
    ).fillna(0, ["encoded_width"])


def fills_by_column(fill_rows: Sequence[Mapping]) -> FillValues:
    """Convert collected rows, one per column, to a mapping from column name to fill value."""
    return {
        row["column_name"]: (
            row["fill_text"] if row["fill_number"] is None else row["fill_number"]
        )
        for row in fill_rows
    }


def impute_column(column_name: str, fill_value: float | str) -> Column:
    """Replace a column's missing values with `fill_value`, casting numeric columns to double."""
    if isinstance(fill_value, str):
        return F.ifnull(F.expr(f"string({quoted(column_name)})"), F.lit(fill_value))
    return F.expr(
        f"ifnull(nanvl(double({quoted(column_name)}), NULL), double('{fill_value!r}'))"
    )


def impute(df: DataFrame, train_df: DataFrame, columns: FeatureColumns) -> DataFrame:
    """Impute `columns` in `df` from the labelled rows of `train_df`. Columns with no training values become null."""
    fill_values = fills_by_column(
        fit_fill_values(filter_labelled(train_df), columns).collect()
    )
    dtypes = dict.fromkeys(columns.numeric, DOUBLE) | dict.fromkeys(columns.text, TEXT)
    return df.withColumns(
        {
            name: (
                impute_column(name, fill_values[name])
                if name in fill_values
                else F.lit(None).cast(dtypes[name])
            )
            for name in dtypes
        }
    )


@dataclass(frozen=True)
class FeatureSpace:
    """A fitted imputer and one-hot encoder. Categories are stored in a DataFrame to support any cardinality."""

    # One row per input column.
    fills: DataFrame
    # One row per encoded feature. `slot` is the category's index within its column, in code point order.
    features: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: FeatureColumns | None = None
    ) -> "FeatureSpace":
        train_df = filter_labelled(train_df)
        columns = columns or FeatureColumns.of(train_df)
        counts_df = checkpoint(category_counts(train_df, columns.text))
        fill_values_df = materialise(
            fit_fill_values(train_df, columns, counts=counts_df)
        )
        widths = {
            row["column_name"]: row["encoded_width"] for row in fill_values_df.collect()
        }
        offsets = [
            sum(widths.get(name, 0) for name in columns.names[:i])
            for i in range(len(columns.names))
        ]
        offset_by_column = F.map_from_arrays(
            constant_array(columns.names, "string"), constant_array(offsets, "int")
        )

        indicators_df = with_group_position(
            counts_df, ["column_name"], ["category"], "slot"
        )
        features_df = append_by_name(
            fill_values_df.filter(F.col("fill_number").isNotNull()), indicators_df
        ).select(
            (offset_by_column[F.col("column_name")] + F.coalesce("slot", F.lit(0)))
            .cast("int")
            .alias("feature_idx"),
            F.when(
                F.col("category").isNull(),
                F.format_string(NUMERIC_NAME_FORMAT, "column_name"),
            )
            .otherwise(
                F.format_string(INDICATOR_NAME_FORMAT, "column_name", "category")
            )
            .alias("feature_name"),
            "column_name",
            "category",
            F.col("slot").cast("int"),
        )
        return cls(fill_values_df, features_df)

    def save(self, path: str) -> None:
        self.fills.coalesce(1).write.parquet(f"{path}/fills")
        self.features.write.parquet(f"{path}/features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpace":
        return cls(
            spark.read.schema(_FILL_SCHEMA).parquet(f"{path}/fills"),
            spark.read.schema(_FEATURE_SCHEMA).parquet(f"{path}/features"),
        )

    def one_hot(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Return the `category` and one-hot index (`hot_slot`) for each row and text column.

        The index is null for categories not seen during training.
        """
        text_fill_rows = self.fills.filter(F.col("fill_text").isNotNull()).collect()
        return self._match(df, passthrough_columns, text_fill_rows).select(
            *passthrough_columns,
            "column_name",
            "category",
            F.col("slot").alias("hot_slot"),
            "slot_count",
        )

    def encode(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Return the sparse feature matrix in long format, with one row per input row and non-zero feature."""
        joined_df = self._match(df, passthrough_columns, self.fills.collect())
        non_zero_df = joined_df.filter(
            F.col("feature_idx").isNotNull() & (F.col("feature_value") != 0)
        )
        return non_zero_df.select(
            *passthrough_columns, "feature_idx", "feature_name", "feature_value"
        )

    def _match(
        self,
        df: DataFrame,
        passthrough_columns: Sequence[str],
        fill_rows: Sequence[Mapping],
    ) -> DataFrame:
        """Impute and unpivot the columns in `fill_rows`, then left join each value to its encoded feature."""
        widths = {row["column_name"]: row["encoded_width"] for row in fill_rows}
        structs = []
        for name, fill_value in fills_by_column(fill_rows).items():
            imputed = impute_column(name, fill_value)
            category, feature_value = (
                (imputed, F.lit(1.0))
                if isinstance(fill_value, str)
                else (F.lit(None), imputed)
            )
            structs.append(
                F.struct(
                    F.lit(name), category, feature_value, F.lit(widths[name])
                ).cast(_CELL_SCHEMA)
            )
        unpivoted_df = df.select(
            *passthrough_columns,
            F.inline(F.array(*structs).cast(ArrayType(_CELL_SCHEMA))),
        )
        return join_lookup(
            unpivoted_df, self.features, ["column_name", "category"], "left"
        )
