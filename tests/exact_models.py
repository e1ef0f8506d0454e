"""Brute-force NumPy reference implementations of encoding and fitting, used to validate the Spark models."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from shiplag.queries.common_sql import NUMERIC_FEATURES, TEXT_FEATURES

LABEL = "is_long_delivery"
TIME_ORDER = "order_purchase_timestamp NULLS LAST, row_id"


def encode(train_df: pd.DataFrame, df: pd.DataFrame) -> pd.DataFrame:
    """Build the feature matrix for `df` using imputation values and one-hot categories learned from `train_df`."""
    features = {}
    for name in NUMERIC_FEATURES:
        if train_df[name].count():
            features[f"num__{name}"] = (
                df[name].astype(float).fillna(train_df[name].astype(float).median())
            )
    for name in TEXT_FEATURES:
        for category in sorted(train_df[name].dropna().unique()):
            features[f"cat__{name}_{category}"] = (
                df[name].fillna(min(train_df[name].mode())) == category
            )
    return pd.DataFrame(features).astype(float)


def class_weights(labels: np.ndarray, balanced: bool) -> np.ndarray:
    return (
        len(labels) / (2 * np.bincount(labels)[labels])
        if balanced
        else np.ones(len(labels))
    )


def regression_objective(
    params: np.ndarray, x: np.ndarray, y: np.ndarray, weights: np.ndarray, c: float
) -> float:
    """Compute the weighted, L2-regularised log loss. `params` is the intercept followed by the coefficients."""
    z = params[0] + x @ params[1:]
    return params[1:] @ params[1:] / 2 + c * weights @ (np.logaddexp(0, z) - y * z)


def fit_exact_regression(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, c: float
) -> np.ndarray:
    """Return the parameters that minimise `regression_objective`, using Newton's method."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    params = np.zeros(design.shape[1])
    for _ in range(15):
        p = (1 + np.tanh(design @ params / 2)) / 2
        gradient = penalty @ params + c * design.T @ (weights * (p - y))
        params -= np.linalg.solve(
            penalty + c * (design.T * (weights * p * (1 - p))) @ design, gradient
        )
    return params


def gini(weight_0, weight_1):
    return 2 * weight_0 * weight_1 / (weight_0 + weight_1)


def _find_best_split(
    x: np.ndarray, weights_by_class: np.ndarray, leaf_size: int
) -> tuple[int, float] | None:
    """Return the feature and threshold that minimise Gini impurity, with at least `leaf_size` rows per child."""
    order = np.argsort(x.T, axis=1)
    values = np.take_along_axis(x.T, order, axis=1)
    left_counts = np.arange(1, len(x))
    meets_leaf_size = np.minimum(left_counts, len(x) - left_counts) >= leaf_size
    features, split_indices = np.nonzero(
        (values[:, :-1] < values[:, 1:]) & meets_leaf_size
    )
    if not len(split_indices):
        return None
    left_weights = np.stack(
        [
            weights[order].cumsum(axis=1)[features, split_indices]
            for weights in weights_by_class.T
        ]
    )
    best = (
        gini(*left_weights)
        + gini(*(weights_by_class.sum(axis=0)[:, None] - left_weights))
    ).argmin()
    return (
        features[best],
        values[features[best], split_indices[best] : split_indices[best] + 2].mean(),
    )


def fit_exact_tree(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    depth: int,
    leaf_size: int,
    path: tuple = (),
) -> Iterator[tuple[tuple, float, float]]:
    """Fit a decision tree by exhaustive split search.

    Yields each leaf's path of (feature, threshold, is_left) conditions and its total weight per class.
    """
    weights_by_class = np.column_stack([weights * (1 - y), weights * y])
    class_totals = weights_by_class.sum(axis=0)
    split = (
        _find_best_split(x, weights_by_class, leaf_size)
        if depth and class_totals.all()
        else None
    )
    if split is None:
        yield path, *class_totals
        return
    feature, threshold = split
    for is_left in (True, False):
        mask = (x[:, feature] <= threshold) == is_left
        condition = (feature, threshold, is_left)
        yield from fit_exact_tree(
            x[mask], y[mask], weights[mask], depth - 1, leaf_size, (*path, condition)
        )


def predict_tree(
    leaves: Iterator[tuple[tuple, float, float]], x: np.ndarray
) -> np.ndarray:
    predictions = np.zeros(len(x), bool)
    for path, weight_0, weight_1 in leaves:
        leaf_mask = np.ones(len(x), bool)
        for feature, threshold, is_left in path:
            leaf_mask &= (x[:, feature] <= threshold) == is_left
        predictions[leaf_mask] = weight_1 > weight_0
    return predictions


def f1(predictions: np.ndarray, labels: np.ndarray) -> float:
    return (
        2
        * np.sum(predictions & (labels == 1))
        / max(1, predictions.sum() + labels.sum())
    )
