"""Thresholds and model grids, with defaults that a TOML file can override."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from shiplag.schemas import LABEL, METRICS_SCHEMA, ORDER_ID, PURCHASE_TIME

ParamGrid = Mapping[str, Mapping[str, Sequence]]

# The columns that every training batch must have.
REQUIRED_COLUMNS = (
    ORDER_ID,
    PURCHASE_TIME,
    "customer_state",
    "seller_state",
    "price_sum",
    "freight_value_sum",
    "items_count",
    LABEL,
)

# Hyperparameter grid per model type: 24 decision trees and 6 logistic regressions.
DEFAULT_GRID: ParamGrid = {
    "decision_tree": {
        "max_depth": (6, 8, 12),
        "min_samples_split": (2, 10),
        "min_samples_leaf": (5, 10),
        "class_weight": (None, "balanced"),
    },
    "logistic_regression": {
        "C": (0.5, 1.0, 2.0),
        "class_weight": (None, "balanced"),
        "max_iter": (1000,),
    },
}


@dataclass(frozen=True)
class QualityRules:
    """Data quality thresholds and cleaning rules for a batch."""

    required_columns: Sequence[str] = REQUIRED_COLUMNS
    time_column: str = PURCHASE_TIME
    target_column: str = LABEL
    allowed_targets: Sequence[int] = (0, 1)
    max_missing_ratio: float = 0.35
    max_duplicate_ratio: float = 0.05
    # Cleaning drops optional columns whose null ratio exceeds this threshold; None disables dropping.
    drop_missing_ratio: float | None = 0.60
    text_fill: str = "unknown"
    # Columns excluded from imputation, such as keys or labels, whose values must not be fabricated.
    never_fill: Sequence[str] = ()


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter search settings, including the metric that selects the best candidate and model version."""

    grid: ParamGrid = field(default_factory=lambda: DEFAULT_GRID)
    folds: int = 4
    metric: str = "f1"
    seed: int = 42
    # Columns to exclude from the features, in addition to known identifiers and target leakage columns.
    drop_columns: Sequence[str] = ()
    # Cross-validation and final regression fits stop once the remaining relative loss reduction is about this small.
    tolerance: float = 1e-9
    # Number of candidate split thresholds per numeric feature.
    tree_bins: int = 256
    # Maximum concurrent fits across all searches. Models that share passes over the data count as one fit.
    concurrent_fits: int = 8
    concurrent_searches: int = 3

    def __post_init__(self) -> None:
        if self.metric not in METRICS_SCHEMA.names:
            raise ValueError(
                f"Unknown metric {self.metric!r}; choose one of {METRICS_SCHEMA.names}."
            )


@dataclass(frozen=True)
class Settings:
    """Configuration for one deployment of the predictor."""

    deployment: str = "main"
    batch_size: int = 5000
    quality: QualityRules = field(default_factory=QualityRules)
    search: SearchSettings = field(default_factory=SearchSettings)


def load_settings(path: str) -> Settings:
    """Read settings from a TOML file. Missing keys keep their defaults; unknown keys raise an error."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    quality = QualityRules(**config.pop("quality", {}))
    search = SearchSettings(**config.pop("search", {}))
    return Settings(quality=quality, search=search, **config)
