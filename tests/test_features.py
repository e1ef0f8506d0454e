import pytest
from pyspark.sql import functions as F
from shiplag.ml.features import (
    FeatureColumns,
    FeatureSpace,
    describe_fill_values,
    impute,
)
from shiplag.operators import lookup
from tests.support import assert_same_rows, make_df

SCHEMA = "row_id long, state string, blank string, amount double, none double, is_long_delivery int"
TRAINING_ROWS = [
    (1, "b", None, 1.0, None, 0),
    (2, "", None, 2.0, None, 1),
    (3, "B", None, float("nan"), None, 1),
    (4, "b", None, 0.0, None, 0),
    (5, None, None, 9.0, None, 0),
    (6, "unlabelled", "x", 500.0, 1.0, None),
    (7, "invalid", "x", 500.0, 1.0, 2),
]
REQUEST_ROWS = [
    (10, None, "x", None, 4.0, None),
    (11, "unseen", None, 0.0, None, None),
    (12, "", None, 3.0, None, None),
]


@pytest.fixture
def training(spark):
    return make_df(spark, SCHEMA, TRAINING_ROWS)


@pytest.fixture
def requests(spark):
    return make_df(spark, SCHEMA, REQUEST_ROWS).drop("is_long_delivery")


def test_imputation_uses_only_labelled_training_rows(training, requests):
    assert_same_rows(
        impute(requests, training, FeatureColumns.of(training)),
        [
            (10, "b", None, 1.5, None),
            (11, "unseen", None, 0.0, None),
            (12, "", None, 3.0, None),
        ],
    )


@pytest.mark.parametrize("max_broadcast_rows", [lookup.MAX_BROADCAST_ROWS, 1])
def test_reloaded_feature_space_encodes_unlabelled_rows(
    spark, training, requests, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    FeatureSpace.fit(training).save(str(tmp_path))
    feature_space = FeatureSpace.load(spark, str(tmp_path))
    assert_same_rows(
        feature_space.one_hot(requests, ["row_id"]),
        [
            (10, "state", "b", 2, 3),
            (11, "state", "unseen", None, 3),
            (12, "state", "", 0, 3),
        ],
    )
    assert_same_rows(
        feature_space.encode(requests, ["row_id"]),
        [
            (10, 0, "num__amount", 1.5),
            (10, 3, "cat__state_b", 1.0),
            (12, 0, "num__amount", 3.0),
            (12, 1, "cat__state_", 1.0),
        ],
    )


def test_fit_requires_label_column(requests):
    with pytest.raises(ValueError, match="label"):
        FeatureSpace.fit(requests)


def test_all_null_column_has_zero_encoded_width(training):
    fold_df = training.filter("row_id < 6").withColumn("fold_no", F.lit(0))
    fill_values_df = describe_fill_values(
        fold_df, FeatureColumns.of(training), ["fold_no"]
    ).drop("fold_no")
    assert_same_rows(
        fill_values_df,
        [
            ("amount", 1.5, None, 1),
            ("none", None, None, 0),
            ("state", None, "b", 3),
            ("blank", None, None, 0),
        ],
    )
