from dataclasses import replace

import numpy as np
import pytest
from shiplag.queries import models, orders_sql
from tests import exact_models as exact
from tests.support import data_dir, connect_duckdb, make_df

LABEL = "is_long_delivery"


@pytest.fixture(scope="module")
def labelled_feed():
    return (
        connect_duckdb(data_dir("sf0.01"))
        .sql(
            f"FROM order_feed WHERE {LABEL} IN (0, 1) ORDER BY order_purchase_timestamp NULLS LAST, row_id"
        )
        .df()
    )


def test_logistic_regression_converges_to_optimum(spark, labelled_feed):
    rows = (
        models.train_logistic_regression(spark, data_dir("sf0.01"))
        .orderBy("feature_idx")
        .collect()
    )
    x = exact.encode(labelled_feed, labelled_feed)
    y = labelled_feed[LABEL].to_numpy(int)
    assert [row["feature_name"] for row in rows] == ["intercept", *x.columns]

    args = x.to_numpy(), y, exact.class_weights(y, balanced=True), 0.5
    loss = exact.regression_objective(
        np.array([row["coefficient"] for row in rows]), *args
    )
    assert loss == pytest.approx(
        exact.regression_objective(exact.fit_exact_regression(*args), *args), rel=1e-4
    )


def get_regression_terms(model):
    return np.array(
        [model.intercept, *(feature.coefficient for feature in model.features)]
    )


def test_decision_tree_has_correct_node_counts_and_impurity_close_to_exact_tree(
    spark, labelled_feed
):
    nodes = sorted(models.train_decision_tree(spark, data_dir("sf0.01")).collect())
    x = exact.encode(labelled_feed, labelled_feed)
    y = labelled_feed[LABEL].to_numpy(int)
    weights = exact.class_weights(y, balanced=True)

    node_masks = {1: np.ones(len(y), bool)}
    impurity = 0.0
    for (
        node_id,
        depth,
        feature,
        threshold,
        row_count,
        positive_count,
        prediction,
    ) in nodes:
        mask = node_masks.pop(node_id)
        assert (row_count, positive_count) == (mask.sum(), y[mask].sum())
        assert row_count >= 10 and depth == node_id.bit_length() - 1 <= 8
        assert prediction == (
            positive_count * (len(y) - y.sum()) > (row_count - positive_count) * y.sum()
        )
        if feature is None:
            impurity += exact.gini(
                weights[mask & (y == 0)].sum(), weights[mask & (y == 1)].sum()
            )
        else:
            assert 0 < positive_count < row_count
            left_mask = x[feature].to_numpy() <= threshold
            node_masks |= {
                2 * node_id: mask & left_mask,
                2 * node_id + 1: mask & ~left_mask,
            }
    assert not node_masks
    exact_leaves = exact.fit_exact_tree(x.to_numpy(), y, weights, depth=8, leaf_size=10)
    assert impurity <= 1.03 * sum(
        exact.gini(weight_0, weight_1) for _, weight_0, weight_1 in exact_leaves
    )


def test_open_order_predictions_match_exact_regression(spark):
    table_dir = data_dir("sf0.01")
    train_df = connect_duckdb(table_dir).sql(orders_sql.ORDER_MART).df()
    open_ids_sql = (
        "SELECT order_id FROM shop_orders WHERE order_delivered_customer_date IS NULL"
    )
    open_df = (
        connect_duckdb(table_dir)
        .sql(f"FROM ({orders_sql.ASSEMBLE_ORDERS}) WHERE order_id IN ({open_ids_sql})")
        .df()
    )
    y = train_df[LABEL].to_numpy(int)
    coefs = exact.fit_exact_regression(
        exact.encode(train_df, train_df).to_numpy(),
        y,
        exact.class_weights(y, True),
        0.5,
    )
    expected = dict(
        zip(
            open_df["order_id"],
            coefs[0] + exact.encode(train_df, open_df).to_numpy() @ coefs[1:] > 0,
        )
    )

    predictions = models.score_open_orders(spark, table_dir).collect()
    assert sorted(row["order_id"] for row in predictions) == sorted(expected)
    assert (
        np.mean([row["predict"] == expected[row["order_id"]] for row in predictions])
        >= 0.99
    )
