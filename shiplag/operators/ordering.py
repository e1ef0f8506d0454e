"""Row indexing, running aggregates, batching and time-series cross-validation folds.

A standard window processes each group in a single task. These operators instead range-partition the rows,
compute within each partition and propagate one total per partition to later ones. Range boundaries come from
a random sample, so the partitioned rows are checkpointed to keep the boundaries stable across task retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiplag.functions.columns import constant_array
from shiplag.functions.labels import batch_id
from shiplag.operators.lookup import join_null_safe
from shiplag.runtime import checkpoint
from shiplag.schemas import BATCH_NO, PURCHASE_TIME

ROW_IDX = "row_idx"


def with_row_index(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based `row_idx` in ascending `order_by` order, nulls last. `order_by` should break all ties."""
    sort_columns = [F.col(name).asc_nulls_last() for name in order_by]
    partitioned = checkpoint(
        rows.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    start_index = 0
    for partition_id, min_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = start_index - min_serial
        start_index += row_count
    row_index = F.col("_serial") + constant_array(offsets, "bigint")[F.col("_range")]
    return partitioned.withColumn(ROW_IDX, row_index).drop("_range", "_serial")


def with_time_index(
    rows: DataFrame, tiebreakers: Sequence[str], time_column: str = PURCHASE_TIME
) -> DataFrame:
    """Add `row_idx` ordered by `time_column` and then `tiebreakers`, nulls last."""
    return with_row_index(rows, [time_column, *tiebreakers])


def assign_batches(indexed: DataFrame, batch_size: int) -> DataFrame:
    """Assign rows to consecutive batches by `row_idx`, adding a one-based `batch_no` and a `batch_id`."""
    if batch_size < 1:
        raise ValueError(f"The batch size must be positive, not {batch_size}.")
    batch_no = (F.expr(f"{ROW_IDX} div {batch_size:d}") + 1).cast("int")
    return indexed.withColumns({BATCH_NO: batch_no, "batch_id": batch_id(batch_no)})


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, an aggregate function that can merge its own partial results, and its pairwise form."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, values: Column, window: WindowSpec) -> Column:
        """Aggregate over a window. A window with no non-null values yields null, never an empty sketch."""
        return F.when(
            F.count(values).over(window) > 0, self.aggregate(values).over(window)
        )


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda left, right: left + right)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def with_preceding_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    running_agg: RunningAggregate,
) -> DataFrame:
    """Add `output_column` with the aggregate of all preceding rows in the group, or null for the first row."""
    partitioned = checkpoint(
        rows.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "_range"]
    preceding_partitions = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    prefix_totals = (
        partitioned.groupBy(*partition_keys)
        .agg(running_agg.aggregate(running_agg.value).alias("_total"))
        .select(
            *partition_keys,
            running_agg.over(F.col("_total"), preceding_partitions).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    windowed = partitioned.withColumn(
        "_within", running_agg.over(running_agg.value, preceding_rows)
    )
    total = F.coalesce(
        running_agg.combine(F.col("_carried"), F.col("_within")), "_carried", "_within"
    )
    joined = join_null_safe(
        windowed, F.broadcast(prefix_totals), partition_keys, "left"
    )
    return joined.withColumn(output_column, total).drop("_range", "_carried", "_within")


def with_group_position(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add `output_column` with each row's zero-based position within its group."""
    indexed = with_preceding_aggregate(
        rows, by, order_by, output_column, running_sum(F.lit(1))
    )
    return indexed.withColumn(output_column, F.coalesce(output_column, F.lit(0)))


@dataclass(frozen=True)
class Fold:
    """A time-ordered split that trains on the first `train_rows` rows and tests on the next `test_rows`."""

    fold_no: int
    train_rows: int
    test_rows: int

    @property
    def trains(self) -> Column:
        return F.col(ROW_IDX) < self.train_rows

    @property
    def tests(self) -> Column:
        return F.col(ROW_IDX).between(
            self.train_rows, self.train_rows + self.test_rows - 1
        )


class TooFewRowsError(ValueError):
    """Raised when there are too few rows for every fold to have a test row."""


def expanding_folds(row_count: int, fold_count: int = 4) -> list[Fold]:
    """Build folds with equal, disjoint test sets ending at the last row. Remainder rows go to training."""
    if fold_count < 1:
        raise ValueError(f"The number of folds must be positive, not {fold_count}.")
    if row_count <= fold_count:
        raise TooFewRowsError(
            f"Cannot make {fold_count} time-ordered folds from {row_count} rows."
        )
    test_rows = row_count // (fold_count + 1)
    return [
        Fold(fold_no, row_count - (fold_count - fold_no) * test_rows, test_rows)
        for fold_no in range(fold_count)
    ]


def with_fold_roles(indexed: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row into the folds that use it, adding `fold_no` and a `fold_role` of 'train' or 'test'."""
    roles = [
        F.struct(
            F.lit(fold.fold_no).alias("fold_no"),
            F.when(fold.trains, "train").when(fold.tests, "test").alias("fold_role"),
        )
        for fold in folds
    ]
    return indexed.select("*", F.inline(F.array(*roles))).filter(
        F.col("fold_role").isNotNull()
    )
