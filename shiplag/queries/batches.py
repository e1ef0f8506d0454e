"""Queries that profile, validate, clean and merge batches of the order feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.functions.columns import (
    arrays_to_strings,
    nan_to_null,
    numeric_columns,
    text_columns,
)
from shiplag.functions.temporal import as_timestamp
from shiplag.operators import (
    cleaning,
    drift,
    masking,
    merging,
    ordering,
    profiling,
    quality,
)
from shiplag.plans.intake import audit_history, run_intake
from shiplag.plans.workspace import Workspace
from shiplag.runtime import new_scratch_dir
from shiplag.schemas import BATCH_NO, LABEL, ORDER_FEED, ORDER_ID, PURCHASE_TIME, ROW_ID
from shiplag.settings import QualityRules
from shiplag.sources.csv import read_export, write_csv
from shiplag.sources.tables import load_table
from shiplag.sources.upserts import UpsertTable

BY_BATCH = (BATCH_NO,)
MASK_RATE = 0.03


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_feed")


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's size, time range, duplicate ratio and missing value count."""
    return profiling.batch_profile(_load_feed(spark, data_dir), BY_BATCH)


def missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null ratio of each column per batch."""
    return profiling.missing_ratio(_load_feed(spark, data_dir), BY_BATCH)


def duplicate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of duplicate rows in each batch."""
    return profiling.duplicate_ratio(_load_feed(spark, data_dir), BY_BATCH)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for each numeric column per batch."""
    return profiling.numeric_summary(_load_feed(spark, data_dir), BY_BATCH)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics per batch and overall, with approximate quartiles."""
    return profiling.approx_numeric_summary(
        _load_feed(spark, data_dir), BATCH_NO
    ).withColumnRenamed("scope", "batch_scope")


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each string column per batch."""
    return profiling.categorical_cardinality(_load_feed(spark, data_dir), BY_BATCH)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch and cumulative approximate distinct counts for each string column."""
    return profiling.approx_cardinality(_load_feed(spark, data_dir), BATCH_NO)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's label distribution, treating null and invalid labels as separate classes."""
    return profiling.class_distribution(_load_feed(spark, data_dir), BY_BATCH)


def column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, required flag and null ratio of each column per batch."""
    return quality.column_checks(_load_feed(spark, data_dir), by=BY_BATCH)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics and pass/fail status for each raw batch."""
    return arrays_to_strings(
        quality.quality_report(_load_feed(spark, data_dir), by=BY_BATCH).drop(
            "missing_columns"
        )
    )


def invalid_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each batch with a missing or invalid purchase timestamp."""
    feed = _load_feed(spark, data_dir)
    is_invalid = quality.has_invalid_time(feed, QualityRules())
    return feed.groupBy(BATCH_NO).agg(F.count_if(is_invalid).alias("invalid_time_rows"))


def invalid_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each batch with a label other than 0 or 1."""
    feed = _load_feed(spark, data_dir)
    is_invalid = quality.has_invalid_target(feed, QualityRules())
    return feed.groupBy(BATCH_NO).agg(
        F.count_if(is_invalid).alias("invalid_target_rows")
    )


def scoring_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the scoring requests against the quality rules for training data."""
    return arrays_to_strings(
        quality.quality_report(
            load_table(spark, data_dir, "scoring_requests").drop("request_id")
        )
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw and parsed purchase timestamp, flagging invalid values."""
    requests = load_table(spark, data_dir, "scoring_requests")
    timestamps_df = requests.select(
        "request_id",
        F.col(PURCHASE_TIME).alias("raw_time"),
        as_timestamp(requests, PURCHASE_TIME).alias("parsed_time"),
    )
    return timestamps_df.withColumn("is_invalid", F.col("parsed_time").isNull())


def mask_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask 3% of the feed's categories, payment types and freight values as missing."""
    masks = masking.DEFAULT_MASKS
    masked_df = masking.mask_values(
        _load_feed(spark, data_dir), ROW_ID, MASK_RATE, masks
    )
    return masked_df.select(ROW_ID, BATCH_NO, ORDER_ID, *masks.keys(), *masks.values())


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records within each batch, keeping the first occurrence."""
    return cleaning.drop_duplicate_rows(_load_feed(spark, data_dir), BY_BATCH)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop mostly null columns from the scoring requests."""
    requests = load_table(spark, data_dir, "scoring_requests")
    return cleaning.TableCleaner(
        profiling.already_distinct(requests)
    ).drop_sparse_columns(nan_to_null(requests))


def fill_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the feed's string columns with 'unknown'."""
    feed = _load_feed(spark, data_dir)
    columns = text_columns(feed)
    return cleaning.fill_categorical(feed, columns).select(ROW_ID, BATCH_NO, *columns)


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the feed's numeric columns with the per-batch median."""
    feed = _load_feed(spark, data_dir)
    columns = numeric_columns(feed)
    return cleaning.fill_median(feed, columns, BY_BATCH).select(
        ROW_ID, BATCH_NO, *columns
    )


def clean_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each batch independently."""
    return cleaning.TableCleaner(_load_feed(spark, data_dir), by=BY_BATCH).rows()


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that cleaning makes to each batch."""
    deduped_df = profiling.distinct_records(_load_feed(spark, data_dir), BY_BATCH)
    return arrays_to_strings(cleaning.TableCleaner(deduped_df, by=BY_BATCH).report)


def post_clean_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics and pass/fail status for each batch after cleaning."""
    cleaner = cleaning.TableCleaner(_load_feed(spark, data_dir), by=BY_BATCH)
    report_df = quality.quality_report(
        cleaner.rows(), by=BY_BATCH, cleaning_report=cleaner.report
    )
    return arrays_to_strings(report_df.drop("missing_columns"))


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive index to all records, ordered by purchase time."""
    return ordering.with_time_index(
        _load_feed(spark, data_dir).select(ROW_ID, ORDER_ID, PURCHASE_TIME), [ROW_ID]
    )


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled records and scoring requests by column name."""
    requests = load_table(spark, data_dir, "scoring_requests")
    sources = {
        "order_feed": _load_feed(spark, data_dir),
        "scoring_requests": requests.withColumn(
            PURCHASE_TIME, as_timestamp(requests, PURCHASE_TIME)
        ),
    }
    id_renames = {ROW_ID: "source_id", "request_id": "source_id"}
    tagged_dfs = [
        df.withColumnsRenamed(id_renames).select(F.lit(name).alias("source_table"), "*")
        for name, df in sources.items()
    ]
    return nan_to_null(merging.append_by_name(*tagged_dfs))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed to CSV, overwrite the export once and read it back."""
    feed = _load_feed(spark, data_dir)
    path = f"{new_scratch_dir(spark, 'export')}/order_feed.csv"
    write_csv(feed, path)
    write_csv(feed, path)
    return read_export(spark, path, ORDER_FEED)


def get_latest_batch_no(feed: DataFrame) -> int:
    """Return the feed's highest batch number, or 0 if it is empty."""
    return feed.agg(F.max(BATCH_NO)).first()[0] or 0


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of the latest raw row per order by loading the older batches, then upserting the latest."""
    feed = _load_feed(spark, data_dir)
    table = UpsertTable(spark, new_scratch_dir(spark, "latest-orders"))
    latest_batch = get_latest_batch_no(feed)
    table.merge(feed.filter(F.col(BATCH_NO) < latest_batch), step=1)
    table.merge(feed.filter(F.col(BATCH_NO) == latest_batch), step=2)
    return table.read()


def accumulated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from all cleaned batches, keeping the latest row per order, sorted by time.

    The table is first written from the older batches, then rewritten to include the latest batch.
    """
    table = Workspace(spark, new_scratch_dir(spark, "accumulated")).accumulated
    cleaned = clean_batch(spark, data_dir)
    latest_batch = get_latest_batch_no(_load_feed(spark, data_dir))
    table.merge(cleaned.filter(F.col(BATCH_NO) < latest_batch), step=1)
    table.merge(cleaned.filter(F.col(BATCH_NO) == latest_batch), step=2, rewrite=True)
    table.retire(step=2)
    return table.read()


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cleaned batch's long-delivery rate with that of the previously accumulated orders."""
    return drift.target_drift(
        _compare_cleaned_batches(_load_feed(spark, data_dir), [LABEL])
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cleaned batch's feature means with those of the previously accumulated orders."""
    return drift.feature_drift(
        _compare_cleaned_batches(_load_feed(spark, data_dir), drift.DRIFT_COLUMNS)
    )


def _compare_cleaned_batches(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return drift.compare_batches(
        cleaning.TableCleaner(feed, by=BY_BATCH).rows([ORDER_ID, *columns]), columns
    )


def batch_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire feed into a new workspace and return its audit history."""
    workspace = Workspace(spark, new_scratch_dir(spark, "intake"))
    run_intake(workspace, _load_feed(spark, data_dir))
    return audit_history(workspace)
