"""Streaming jobs for order records and scoring requests. Late data is always accepted, so none uses a watermark."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiplag.functions.columns import nan_to_null
from shiplag.ml.scoring import best_model, score
from shiplag.plans.intake import run_intake
from shiplag.plans.update import run_update
from shiplag.plans.workspace import Workspace
from shiplag.schemas import ORDER_FEED, ORDER_ID, SCORING_REQUESTS
from shiplag.sources.upserts import UpsertTable
from shiplag.streaming.inbox import FileStreamSource


def ingest(
    spark: SparkSession, inbox: FileStreamSource, table_path: str
) -> StreamingQuery:
    """Append each incoming record to a Parquet table exactly once."""
    return inbox.append(nan_to_null(inbox.read(spark, ORDER_FEED)), table_path)


def upsert_latest(inbox: FileStreamSource, table: UpsertTable) -> StreamingQuery:
    """Upsert the latest record for each order into `table`, even if records arrive out of order."""
    return inbox.upsert(inbox.read(table.spark, ORDER_FEED), table)


def take_in_batches(inbox: FileStreamSource, workspace: Workspace) -> StreamingQuery:
    """Run the intake pipeline on each incoming batch: clean it, measure drift, then merge it."""
    return _for_each_complete_batch(inbox, workspace, run_intake)


def retrain_on_batches(inbox: FileStreamSource, workspace: Workspace) -> StreamingQuery:
    """Run the intake pipeline on incoming batches, training and registering a model version after each."""
    return _for_each_complete_batch(inbox, workspace, run_update)


def _for_each_complete_batch(
    inbox: FileStreamSource, workspace: Workspace, job: Callable[..., int | None]
) -> StreamingQuery:
    """Run `job` on each micro-batch.

    Order batches must arrive complete and in increasing order. Replays are idempotent; late rows fail the query.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        job(workspace, batch_df, max_batches=None)

    return inbox.start(
        inbox.read(workspace.spark, ORDER_FEED).writeStream.foreachBatch(process_batch)
    )


def score_requests(
    inbox: FileStreamSource,
    registry_df: DataFrame,
    table_path: str,
    deployment: str = "main",
    metric: str = "f1",
) -> StreamingQuery:
    """Append one prediction per incoming request, using the best model version at the time the stream starts."""
    version, model = best_model(registry_df, deployment, metric)
    scored_df = score(
        inbox.read(registry_df.sparkSession, SCORING_REQUESTS), version, model
    )
    return inbox.append(
        scored_df.select("request_id", ORDER_ID, "model_version", "predict"), table_path
    )
