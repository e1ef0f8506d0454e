import json

import pytest
from shiplag.operators.lookup import create_local_table
from shiplag.operators.registry import champion_history, model_drift
from shiplag.schemas import MODEL_REGISTRY
from tests.support import assert_same_rows, make_df

LOG_LINE_SCHEMA = "line_id long, deployment string, log_name string, line_text string"
# Synthetic log lines that are deliberately malformed.
INVALID_LOG_LINES = [
    "",
    " \t",
    "null",
    "7",
    '"text"',
    '[{"rows": 1}]',
    '{"rows": 1',
    '{"rows": 1} and more',
    '{"rows": 1}{"rows": 2}',
    '{"rows": 1}, {"rows": 2}',
    '{"rows": 1}]}',
    "{'rows': 1}",
    '{"other": tru, "rows": 1}',
]


def make_registry(spark, f1_scores):
    entries = [
        {
            "entry_id": version,
            "deployment": "main",
            "model_version": f"v{version}",
            "validation_metrics": {"f1": score, "recall": -version},
        }
        for version, score in enumerate(f1_scores, start=1)
    ]
    return create_local_table(spark, entries, MODEL_REGISTRY)


@pytest.mark.usefixtures("many_partitions")
def test_tied_score_promotes_newer_version_without_flagging_drift(spark):
    registry_df = make_registry(spark, [None, 0.5, float("nan"), 0.5, 0.25, 0.75])
    champions_df = champion_history(registry_df).select(
        "model_version", "is_promoted", "best_version"
    )
    assert_same_rows(
        champions_df,
        [
            ("v2", True, "v2"),
            ("v4", True, "v4"),
            ("v5", False, "v4"),
            ("v6", True, "v6"),
        ],
    )
    drift_df = model_drift(registry_df).select(
        "model_version", "metric_drop", "is_model_drift"
    )
    assert_same_rows(
        drift_df,
        [
            ("v2", 0.0, False),
            ("v4", 0.0, False),
            ("v5", 0.25, True),
            ("v6", -0.25, False),
        ],
    )


def test_champion_history_supports_custom_metric(spark):
    champions_df = champion_history(make_registry(spark, [0.1, 0.9]), "recall")
    assert_same_rows(
        champions_df.select("best_version", "best_recall"), [("v1", -1.0)] * 2
    )
