import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from shiplag.operators.ordering import (
    TooFewRowsError,
    assign_batches,
    expanding_folds,
    running_max,
    with_time_index,
    with_fold_roles,
    with_group_position,
    with_preceding_aggregate,
    with_row_index,
)
from shiplag.queries import batches
from tests.support import assert_same_rows, make_order_feed, order, make_df

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_index_matches_global_sort_order(spark, partitions):
    rng = random.Random(2)
    rows = [(rng.choice([None, 0, 0, 0, rng.randrange(40)]), key) for key in range(300)]
    indexed_df = with_row_index(
        make_df(spark, "time int, key int", rows).repartition(partitions),
        ["time", "key"],
    )
    sorted_rows = sorted(
        rows, key=lambda row: (math.inf if row[0] is None else row[0], row[1])
    )
    assert_same_rows(
        indexed_df, [(*row, position) for position, row in enumerate(sorted_rows)]
    )


def test_time_index_handles_empty_input(spark):
    assert with_time_index(make_order_feed(spark, []), ["row_id"]).isEmpty()


def test_running_aggregates_span_range_partitions_of_skewed_group(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            step,
            rng.choice([None, rng.randrange(step + 1)]),
        )
        for step in range(400)
    ]
    df = make_df(spark, "g string, step int, x int", rows)
    df = with_preceding_aggregate(
        df, ["g"], ["step"], "highest", running_max(F.col("x"))
    )
    df = with_group_position(df, ["g"], ["step"], "position")

    expected = []
    for group, step, x in rows:
        preceding_values = [
            value for other_group, _, value in rows[:step] if other_group == group
        ]
        preceding_max = max(
            (value for value in preceding_values if value is not None), default=None
        )
        expected.append((group, step, x, preceding_max, len(preceding_values)))
    assert_same_rows(df, expected)


def test_only_last_batch_is_partial(spark):
    batched_df = assign_batches(
        with_time_index(make_order_feed(spark, map(order, range(12))), ["row_id"]), 5
    )
    batch_sizes_df = batched_df.groupBy("batch_no", "batch_id").agg(
        F.count("*"), F.min("row_id")
    )
    assert_same_rows(
        batch_sizes_df,
        [(1, "batch_0001", 5, 0), (2, "batch_0002", 5, 5), (3, "batch_0003", 2, 10)],
    )


def test_folds_train_on_preceding_rows_and_have_disjoint_test_sets(spark):
    folds = expanding_folds(23)
    assert [(fold.train_rows, fold.test_rows) for fold in folds] == [
        (7, 4),
        (11, 4),
        (15, 4),
        (19, 4),
    ]

    rows = with_fold_roles(spark.range(23).toDF("row_idx"), folds).collect()
    assert Counter(
        row["row_idx"] for row in rows if row["fold_role"] == "test"
    ) == Counter(range(7, 23))
    for fold in folds:
        train_indices = [
            row["row_idx"] for row in rows if row[1:] == (fold.fold_no, "train")
        ]
        assert sorted(train_indices) == list(range(fold.train_rows))


def test_four_folds_require_at_least_five_rows():
    assert len(expanding_folds(5)) == 4
    with pytest.raises(TooFewRowsError):
        expanding_folds(4)
