"""Batch ingestion: store, profile, validate, clean, check for drift and upsert incoming batches.

A feed is a table of order records with `batch_no` and `row_id`. Its pending batches are those above the
last committed batch number. They go through each step together, so backfilling a hundred batches takes
the same number of Spark jobs as ingesting one.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.operators.cleaning import TableCleaner
from shiplag.operators.drift import (
    DRIFT_COLUMNS,
    compare_batches,
    feature_drift,
    target_drift,
)
from shiplag.operators.lookup import materialise
from shiplag.operators.monitoring import RECORD_FIELDS
from shiplag.operators.profiling import (
    already_distinct,
    batch_profile,
    categorical_cardinality,
    class_distribution,
    distinct_records,
    numeric_summary,
)
from shiplag.operators.quality import column_checks, quality_report
from shiplag.operators.repeats import Repeats
from shiplag.plans.workspace import BEFORE_FIRST_BATCH, Tally, Workspace
from shiplag.runtime import checkpoint, run_concurrently
from shiplag.schemas import (
    ARRIVAL_ORDER,
    BATCH_NO,
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    ORDER_ID,
    TEXT,
    struct_of,
)
from shiplag.sources.logs import as_one_entry
from shiplag.sources.tables import read_batches, write_batches
from shiplag.sources.upserts import UpsertTable

_BATCH_KEY = [BATCH_NO]

_AUDIT_SCHEMA = struct_of(
    batch_no=INT,
    batch_id=TEXT,
    rows=LONG,
    is_acceptable=BOOLEAN,
    rows_after_cleaning=LONG,
    is_acceptable_after_cleaning=BOOLEAN,
    target_ratio_change=DOUBLE,
    accumulated_rows=LONG,
)
_DRIFT_SCHEMA = struct_of(
    batch_no=INT,
    current_target_ratio=DOUBLE,
    reference_target_ratio=DOUBLE,
    target_ratio_change=DOUBLE,
    feature_mean_shift=RECORD_FIELDS["feature_mean_shift"],
)


@dataclass(frozen=True)
class StagedBatches:
    """Batches that are stored and merged, but not yet committed."""

    batches: range
    arrived: Tally
    cleaned: DataFrame
    accumulated: UpsertTable

    @property
    def last_batch(self) -> int:
        return self.batches[-1]

    def accumulated_after(
        self, batch_numbers: Sequence[int]
    ) -> AbstractContextManager[Callable[[int], DataFrame]]:
        """Return a context manager yielding a function that reads the accumulated table as of any given batch."""
        if set(batch_numbers) <= {self.last_batch}:
            return nullcontext(self.accumulated.read)
        return self.accumulated.previews(self.cleaned, self.batches.start - 1)


def run_intake(
    workspace: Workspace,
    feed: DataFrame,
    max_batches: int | None = None,
    before_commit: Callable[[StagedBatches], None] | None = None,
) -> int | None:
    """Ingest up to `max_batches` pending batches (default: all) and return the last batch number, if any.

    Failed quality checks are logged but do not block ingestion. `before_commit` runs on the merged batches;
    if it fails, they stay pending. New rows at or below the last committed batch raise a ValueError.
    """

    def ingest_through(last_batch: int) -> int:
        staged = _stage_batches(workspace, feed, last_batch)
        if before_commit:
            before_commit(staged)
        workspace.commit(
            last_batch,
            workspace.committed_rows(staged.batches.start - 1).plus(staged.arrived),
        )
        return last_batch

    _reject_late_rows(workspace, feed)

    # First resume any run interrupted after its merge, using the same batches so that none is merged twice.
    last_merged = workspace.accumulated.last_step()
    last_resumed = (
        ingest_through(last_merged)
        if last_merged and last_merged > workspace.committed_batch()
        else None
    )
    if last_resumed and max_batches is not None:
        return last_resumed

    pending_df = feed.select(BATCH_NO).filter(
        F.col(BATCH_NO) > workspace.committed_batch()
    )
    if max_batches is not None:
        pending_df = pending_df.distinct().orderBy(BATCH_NO).limit(max_batches)
    last_pending = pending_df.agg(F.max(BATCH_NO)).first()[0]
    return last_resumed if last_pending is None else ingest_through(last_pending)


def _stage_batches(
    workspace: Workspace, feed: DataFrame, last_batch: int
) -> StagedBatches:
    """Run every ingestion step except the commit for the pending batches up to `last_batch`."""
    batches = range(workspace.committed_batch() + 1, last_batch + 1)
    spark = workspace.spark
    rules = workspace.settings.quality

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        write_batches(df, workspace.path(name))
        return read_batches(spark, workspace.path(name), df.schema, batches)

    def deduplicate(df: DataFrame) -> DataFrame:
        # Deduplication shuffles batches across partitions. Range partitioning avoids both writing
        # one file per task per batch and limiting each batch to a single task.
        return distinct_records(df, _BATCH_KEY).repartitionByRange(*ARRIVAL_ORDER)

    raw_df = write_and_reload(
        feed.filter(F.col(BATCH_NO).between(batches.start, last_batch)), "raw"
    )
    deduped_df = Repeats.find(raw_df, [BATCH_NO, ORDER_ID]).treat(
        raw_df, deduplicate, already_distinct
    )
    cleaner = TableCleaner(checkpoint(deduped_df), rules, _BATCH_KEY)
    profilers = {
        "numeric_summary": partial(numeric_summary, raw_df, _BATCH_KEY),
        "distinct_counts": partial(categorical_cardinality, raw_df, _BATCH_KEY),
        "class_distribution": partial(
            class_distribution, raw_df, _BATCH_KEY, rules.target_column
        ),
        "batch_profile": partial(
            batch_profile, cleaner.records, _BATCH_KEY, rules.time_column
        ),
        "column_checks": partial(column_checks, cleaner.records, rules, _BATCH_KEY),
    }

    def write_profile(name: str) -> None:
        profilers[name]().write.parquet(
            workspace.path("profiles", name, f"run={batches.start}"), mode="overwrite"
        )

    def clean_and_merge() -> DataFrame:
        cleaned = write_and_reload(cleaner.rows(), "cleaned")
        repeats = Repeats.find(cleaned, [ORDER_ID])
        log_task = partial(_log_batches, workspace, cleaner, cleaned, repeats, batches)
        run_concurrently(
            spark,
            [
                log_task,
                partial(
                    workspace.accumulated.merge, cleaned, last_batch, repeats=repeats
                ),
            ],
        )
        return cleaned

    tasks = [
        clean_and_merge,
        partial(Tally.of, raw_df),
        *[partial(write_profile, name) for name in profilers],
    ]
    cleaned, raw_tally, *_ = run_concurrently(spark, tasks)
    return StagedBatches(batches, raw_tally, cleaned, workspace.accumulated)


def _reject_late_rows(workspace: Workspace, feed: DataFrame) -> None:
    """Raise on late-arriving rows for committed batches instead of silently skipping them. Replays are allowed.

    A feed usually holds all committed rows or none, which a tally detects without reading the stored batches.
    """
    committed = workspace.committed_batch()
    old_keys_df = feed.select(*ARRIVAL_ORDER).filter(F.col(BATCH_NO) <= committed)
    if committed == BEFORE_FIRST_BATCH or Tally.of(old_keys_df) in (
        Tally(),
        workspace.committed_rows(committed),
    ):
        return
    replayed_batches = range(old_keys_df.agg(F.min(BATCH_NO)).first()[0], committed + 1)
    stored_keys_df = read_batches(
        workspace.spark, workspace.path("raw"), old_keys_df.schema, replayed_batches
    )
    late_row = old_keys_df.join(
        stored_keys_df, list(ARRIVAL_ORDER), "left_anti"
    ).first()
    if late_row is not None:
        raise ValueError(
            f"Rows of batch {late_row[BATCH_NO]} arrived after batch {committed}; give them a higher number."
        )


def _log_batches(
    workspace: Workspace,
    cleaner: TableCleaner,
    cleaned: DataFrame,
    repeats: Repeats,
    batches: range,
) -> None:
    """Append each batch's records to the quality, drift and audit logs."""
    rules = workspace.settings.quality
    monitored_columns = [rules.target_column, *DRIFT_COLUMNS]
    deduped_df = repeats.treat(
        cleaned, lambda df: distinct_records(df, _BATCH_KEY), already_distinct
    )
    reference_df = workspace.accumulated.read(batches.start - 1, monitored_columns)
    raw_report_df, cleaned_report_df, comparison_df = run_concurrently(
        workspace.spark,
        [
            lambda: materialise(quality_report(cleaner.records, rules, _BATCH_KEY)),
            lambda: materialise(
                quality_report(deduped_df, rules, _BATCH_KEY, cleaner.report)
            ),
            lambda: materialise(
                compare_batches(
                    cleaned, monitored_columns, reference_df, repeats=repeats
                )
            ),
        ],
    )
    quality_df = (
        _nest_report(raw_report_df, "quality_report")
        .join(_nest_report(cleaner.report, "cleaning_report"), BATCH_NO)
        .join(_nest_report(cleaned_report_df, "post_clean_quality_report"), BATCH_NO)
    )
    logs = {
        "data_quality": quality_df,
        "drift": _build_drift_records(comparison_df, rules.target_column),
        "stream": _build_audit_records(workspace, quality_df, comparison_df),
    }
    workspace.log(as_one_entry(logs, batches))


def _nest_report(report_df: DataFrame, name: str) -> DataFrame:
    return report_df.select(
        BATCH_NO, F.struct(*report_df.drop(BATCH_NO).columns).alias(name)
    )


def _build_drift_records(comparison_df: DataFrame, target_column: str) -> DataFrame:
    shift_entry = F.struct(
        "column_name", F.struct("current_mean", "reference_mean", "standardized_shift")
    )
    shift_map = F.map_from_entries(F.array_sort(F.collect_list(shift_entry)))
    shifts_df = (
        feature_drift(comparison_df)
        .groupBy(BATCH_NO)
        .agg(shift_map.alias("feature_mean_shift"))
    )
    return target_drift(comparison_df, target_column).join(shifts_df, BATCH_NO, "left")


def _build_audit_records(
    workspace: Workspace, quality_df: DataFrame, comparison_df: DataFrame
) -> DataFrame:
    target_column = workspace.settings.quality.target_column
    row_counts_df = comparison_df.filter(F.col("column_name") == target_column).select(
        BATCH_NO, "accumulated_rows"
    )
    return (
        quality_df.join(target_drift(comparison_df, target_column), BATCH_NO)
        .join(row_counts_df, BATCH_NO)
        .select(
            BATCH_NO,
            F.concat(F.lit(workspace.path("raw", f"{BATCH_NO}=")), BATCH_NO).alias(
                "raw_batch_path"
            ),
            F.concat(F.lit(workspace.path("cleaned", f"{BATCH_NO}=")), BATCH_NO).alias(
                "cleaned_batch_path"
            ),
            F.col("quality_report.row_count").alias("rows"),
            F.col("post_clean_quality_report.row_count").alias("rows_after_cleaning"),
            "quality_report.is_acceptable",
            F.col("post_clean_quality_report.is_acceptable").alias(
                "is_acceptable_after_cleaning"
            ),
            "target_ratio_change",
            "accumulated_rows",
        )
    )


def audit_history(workspace: Workspace) -> DataFrame:
    """Return the audit log for each ingested batch.

    Includes row counts and quality status before and after cleaning, target drift and the accumulated row count.
    """
    return workspace.log_records("stream", _AUDIT_SCHEMA).withColumnRenamed(
        "rows", "row_count"
    )


def drift_history(workspace: Workspace) -> DataFrame:
    """Return the current mean, reference mean and shift per batch and monitored column, including the label."""
    log_df = workspace.log_records("drift", _DRIFT_SCHEMA)
    label = F.lit(workspace.settings.quality.target_column)
    target_df = log_df.select(
        BATCH_NO,
        label,
        "current_target_ratio",
        "reference_target_ratio",
        "target_ratio_change",
    )
    features_df = log_df.select(BATCH_NO, F.explode("feature_mean_shift")).select(
        BATCH_NO, "key", "value.*"
    )
    return target_df.union(features_df).toDF(
        BATCH_NO, "column_name", "current_mean", "reference_mean", "shift"
    )
