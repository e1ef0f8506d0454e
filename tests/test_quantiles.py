import random

import numpy as np
import pytest

from shiplag.operators import lookup, quantiles
from shiplag.operators.quantiles import (
    exact_quantile,
    exact_quantiles,
    nested_quantiles,
)
from shiplag.queries.orders import approx_quantile_label
from tests.support import assert_same_rows, data_dir, make_df

PROBABILITIES = {"lowest": 0.0, "q25": 0.25, "q50": 0.5, "q90": 0.9, "highest": 1.0}


def make_edge_case_groups() -> dict[str | None, list[float]]:
    rng = random.Random(1)
    return {
        "single": [7.0],
        "pair": [1.0, 2.0],
        "constant": [0.1] * 50,
        "signs": [-0.0, 0.0, -3.5, 2.0, -1e-320, 1e-320, -1e300, 1e300],
        "ties": [float(rng.randrange(4)) for _ in range(300)],
        "narrow": [1e9 + rng.random() * 1e-3 for _ in range(400)],
        "nested": [1 + 2.0**-exponent for exponent in range(8, 53)],
        "long tail": [rng.lognormvariate(0, 6) for _ in range(400)],
        None: [rng.gauss(0, 1) for _ in range(101)],
    }


@pytest.mark.parametrize(
    ("max_sorted_rows", "max_broadcast_rows"),
    [
        pytest.param(
            quantiles.MAX_SORTED_ROWS, lookup.MAX_BROADCAST_ROWS, id="two passes"
        ),
        pytest.param(3, lookup.MAX_BROADCAST_ROWS, id="crowded cells"),
        pytest.param(30, 2, id="too many groups to broadcast"),
    ],
)
def test_exact_quantiles_match_numpy(
    spark, monkeypatch, max_sorted_rows, max_broadcast_rows
):
    monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", max_sorted_rows)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    groups = make_edge_case_groups()
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, float("nan")]
    ]
    actual = exact_quantiles(
        make_df(spark, "g string, x double", [*rows, ("empty", None)]),
        ["x"],
        PROBABILITIES,
        ["g"],
    )

    by_group = {row["g"]: row for row in actual.collect()}
    assert by_group.keys() == groups.keys()
    for name, values in groups.items():
        expected = (len(values), *np.quantile(values, list(PROBABILITIES.values())))
        assert by_group[name][2:] == pytest.approx(expected, rel=1e-15, abs=1e-320)


def test_exact_quantile_interpolates_between_integers(spark):
    assert (
        exact_quantile(make_df(spark, "x int", [(1,), (2,), (3,), (4,)]), "x", 0.75)
        == 3.25
    )


def test_empty_input_returns_no_quantiles(spark):
    assert exact_quantile(make_df(spark, "x double", []), "x", 0.5) is None
    assert_same_rows(
        exact_quantiles(make_df(spark, "x double", [(1.0,)]), [], PROBABILITIES), []
    )


def test_approx_quantile_label_stays_within_rank_error(spark):
    rows = approx_quantile_label(spark, data_dir("sf0.1")).collect()
    (threshold,) = {row["threshold_days"] for row in rows}
    durations = np.array([row["delivery_time_days"] for row in rows])
    assert (durations < threshold).sum() <= 0.751 * len(rows) + 1
    assert (durations <= threshold).sum() >= 0.749 * len(rows) - 1
    assert [row["is_long_delivery"] for row in rows] == list(durations > threshold)


@pytest.mark.parametrize("max_sorted_rows", [quantiles.MAX_SORTED_ROWS, 3])
def test_nested_quantiles_match_numpy_on_cumulative_sets(
    spark, monkeypatch, max_sorted_rows
):
    monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", max_sorted_rows)
    slices = [*make_edge_case_groups().values(), []]
    rows = [(i, value) for i, values in enumerate(slices) for value in [*values, None]]

    actual = nested_quantiles(
        make_df(spark, "first int, x double", rows),
        ["x"],
        PROBABILITIES,
        "first",
        len(slices),
    )

    cumulative_sets = [np.concatenate(slices[: i + 1]) for i in range(len(slices))]
    probs = list(PROBABILITIES.values())
    expected = [
        (i, "x", len(values), *np.quantile(values, probs).tolist())
        for i, values in enumerate(cumulative_sets)
    ]
    assert_same_rows(actual, expected)
