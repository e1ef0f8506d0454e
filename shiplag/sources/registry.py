"""Readers for model registries stored as Parquet, or as JSON documents listing the versions and the best model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shiplag.functions.columns import null_if_nan
from shiplag.functions.temporal import parse_timestamp
from shiplag.operators.registry import model_type_or_unknown
from shiplag.schemas import (
    MODEL_BUNDLE,
    METRICS_SCHEMA,
    MODEL_REGISTRY,
    TEXT,
    struct_of,
)
from shiplag.sources import files
from shiplag.sources.tables import read_or_empty

# Legacy documents use `version` instead of `model_version` and store the parameters as an object. Declaring
# `model_params` as a string reads either form as a JSON string.
_VERSION_ENTRY = struct_of(
    model_version=TEXT,
    version=TEXT,
    batch_id=TEXT,
    model_type=TEXT,
    model_params=TEXT,
    validation_metrics=METRICS_SCHEMA,
    training_metrics=METRICS_SCHEMA,
    created_at=TEXT,
)
REGISTRY_DOCUMENT = struct_of(
    deployment=TEXT, best_model=TEXT, models=ArrayType(_VERSION_ENTRY)
)


def read_registry(
    spark: SparkSession, path: str, deployment: str = "main"
) -> DataFrame:
    """Read registry entries from JSON if `path` ends in `.json`, else from Parquet. A missing path yields no rows."""
    if not files.base_name(path).endswith(".json"):
        return read_or_empty(spark, path, MODEL_REGISTRY).select(*MODEL_REGISTRY.names)
    versions_df = _read_version_entries(spark, path, deployment)
    entry_columns = {
        "entry_id": F.col("list_position").cast("long"),
        "bundle": F.lit(None).cast(MODEL_BUNDLE),
    }
    return versions_df.withColumns(entry_columns).select(*MODEL_REGISTRY.names)


def read_registry_documents(
    spark: SparkSession, path: str, deployment: str = "main"
) -> DataFrame:
    """Read one row per model version from a JSON document or directory tree. A missing path yields no rows.

    `deployment` is the default for documents that do not specify one.
    """
    return _read_version_entries(spark, path, deployment).select(
        "deployment",
        "model_version",
        "list_position",
        "batch_id",
        model_type_or_unknown(F.col("model_type")).alias("model_type"),
        "model_params",
        null_if_nan(F.col("validation_metrics.f1")).alias("validation_f1"),
        null_if_nan(F.col("training_metrics.f1")).alias("training_f1"),
        "created_at",
        F.coalesce(F.col("model_version") == F.col("best_model"), F.lit(False)).alias(
            "is_best"
        ),
    )


def _read_version_entries(spark: SparkSession, path: str, deployment: str) -> DataFrame:
    paths = [path] if files.exists(spark, path) else []
    documents_df = spark.read.json(
        paths,
        REGISTRY_DOCUMENT,
        multiLine=True,
        recursiveFileLookup=True,
        mode="FAILFAST",
    )
    return (
        documents_df.select(
            "deployment",
            "best_model",
            F.posexplode("models").alias("position", "model"),
        )
        .select("deployment", "best_model", "position", "model.*")
        .withColumns(
            {
                "deployment": F.coalesce("deployment", F.lit(deployment)),
                "model_version": F.coalesce("model_version", "version"),
                "list_position": F.col("position") + 1,
                "created_at": parse_timestamp(F.col("created_at")),
            }
        )
    )
