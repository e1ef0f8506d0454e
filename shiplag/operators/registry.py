"""Model registry queries. The best version is derived from validation scores rather than stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.columns import null_if_nan
from shiplag.operators.ordering import running_max, with_preceding_aggregate
from shiplag.schemas import DOUBLE, LONG, TEXT, struct_of

RANKING_KEY_SCHEMA = struct_of(score=DOUBLE, entry_id=LONG, model_version=TEXT)


def model_type_or_unknown(model_type: Column) -> Column:
    return F.coalesce(model_type, F.lit("unknown"))


def ranking_key(metric: str = "f1") -> Column:
    """Return a struct that orders entries by validation score, then recency. It is null for unscored entries.

    The maximum of this struct identifies the best version, with ties going to the newer entry.
    """
    score = null_if_nan(F.col("validation_metrics")[metric])
    return F.when(
        score.isNotNull(), F.struct(score.alias("score"), "entry_id", "model_version")
    )


def with_promotion(
    entries: DataFrame, previous_best: Column, metric: str = "f1"
) -> DataFrame:
    """Add promotion and drift columns relative to the previous best `ranking_key` (null for the first entry)."""
    candidate = ranking_key(metric)
    reference_score = F.coalesce(previous_best["score"], candidate["score"])
    best = F.greatest(previous_best, candidate)
    return entries.withColumns(
        {
            "score": candidate["score"],
            "previous_best_score": previous_best["score"],
            "reference_score": reference_score,
            "metric_drop": reference_score - candidate["score"],
            "is_model_drift": candidate["score"] < reference_score,
            "is_promoted": candidate["score"] >= reference_score,
            "best_version": best["model_version"],
            "best_score": best["score"],
        }
    )


def promotion_history(registry: DataFrame, metric: str = "f1") -> DataFrame:
    """Apply `with_promotion` to each deployment's scored entries in `entry_id` order."""
    scored = registry.select(
        "entry_id", "deployment", "model_version", "batch_id", "validation_metrics"
    ).filter(ranking_key(metric).isNotNull())
    history = with_preceding_aggregate(
        scored,
        ["deployment"],
        ["entry_id"],
        "_previous_best",
        running_max(ranking_key(metric)),
    )
    return with_promotion(history, F.col("_previous_best"), metric).drop(
        "_previous_best"
    )


def champion_history(registry: DataFrame, metric: str = "f1") -> DataFrame:
    """Return each scored entry's promotion status and the best version as of that entry."""
    return promotion_history(registry, metric).select(
        "entry_id",
        "deployment",
        "model_version",
        F.col("score").alias(f"validation_{metric}"),
        "is_promoted",
        "best_version",
        F.col("best_score").alias(f"best_{metric}"),
    )


def model_drift(registry: DataFrame, metric: str = "f1") -> DataFrame:
    """Return each scored entry's metric drop from the previous best, flagging strictly lower scores as drift."""
    return promotion_history(registry, metric).select(
        "entry_id",
        "deployment",
        "model_version",
        "batch_id",
        F.col("score").alias(f"validation_{metric}"),
        F.col("reference_score").alias(f"reference_best_{metric}"),
        "metric_drop",
        "is_model_drift",
    )
