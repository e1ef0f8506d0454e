"""Monitoring reports built from the logs and model registries of all deployments."""

from pyspark.sql import DataFrame, SparkSession

from shiplag.operators import monitoring, registry
from shiplag.plans.intake import run_intake
from shiplag.plans.summary import run_summary
from shiplag.plans.workspace import Workspace
from shiplag.runtime import new_scratch_dir
from shiplag.sources.logs import read_log_lines
from shiplag.sources.tables import load_table, table_path


def _load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_lines(spark, table_path(data_dir, "history_log"))


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log lines into typed, numbered records."""
    return monitoring.history_records(_load_log_lines(spark, data_dir))


def history_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and read back the audit, quality and drift records written to the log files."""
    workspace = Workspace(spark, new_scratch_dir(spark, "logged-intake"))
    run_intake(workspace, load_table(spark, data_dir, "order_feed"))
    log_df = monitoring.history_records(read_log_lines(spark, workspace.history_path))
    return log_df.select(
        "log_name",
        "record_no",
        "batch_id",
        "row_count",
        "quality_acceptable",
        "target_ratio_change",
    )


def latest_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature mean shifts from each deployment's latest drift record."""
    return monitoring.latest_feature_drift(_load_log_lines(spark, data_dir))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for the validation, training, update and scoring stages."""
    return monitoring.stage_durations(_load_log_lines(spark, data_dir))


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model version as of each training run."""
    return registry.champion_history(load_table(spark, data_dir, "model_registry"))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's validation F1 with that of the best earlier version."""
    return registry.model_drift(load_table(spark, data_dir, "model_registry"))


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the monitoring summary for every deployment."""
    history_path = table_path(data_dir, "history_log")
    registry_path = table_path(data_dir, "model_registry")
    return run_summary(
        spark, history_path, registry_path, new_scratch_dir(spark, "summary")
    )
