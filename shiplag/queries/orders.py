"""Queries that build the order mart from the shop exports, as individual steps and end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.functions import temporal
from shiplag.functions.columns import arrays_to_strings
from shiplag.operators import exploration, mart, modes, ordering
from shiplag.operators.drift import compare_batches, target_drift
from shiplag.operators.profiling import already_distinct, batch_profile
from shiplag.operators.quality import quality_report
from shiplag.operators.quantiles import approx_quantile, exact_quantile
from shiplag.plans.prepare import MANIFEST, cut_into_batches, write_manifest
from shiplag.runtime import checkpoint, new_scratch_dir
from shiplag.schemas import (
    BATCH_NO,
    CATEGORY,
    DELIVERY_TIME,
    DURATION,
    LABEL,
    ORDER_ID,
    PURCHASE_TIME,
)
from shiplag.settings import Settings
from shiplag.sources.tables import load_exports, load_table


def duration_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's time from purchase to delivery, in fractional days."""
    return mart.with_duration(load_table(spark, data_dir, "shop_orders")).select(
        ORDER_ID, DURATION
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month, day of week, hour and weekend flag from each purchase timestamp."""
    calendar_cols = temporal.calendar_features(F.col(PURCHASE_TIME))
    return (
        load_table(spark, data_dir, "shop_orders")
        .withColumns(calendar_cols)
        .select(ORDER_ID, *calendar_cols)
    )


def valid_duration_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep orders delivered at or after their purchase time, since only these can be labelled."""
    delivered_df = mart.filter_valid_deliveries(
        load_table(spark, data_dir, "shop_orders")
    )
    return delivered_df.select(
        ORDER_ID, "order_status", PURCHASE_TIME, DELIVERY_TIME, DURATION
    )


def match_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each order's customer and main seller are in the same state."""
    return assemble_orders(spark, data_dir).select(
        ORDER_ID, "customer_state", "seller_state", "same_state_flag"
    )


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its original and English category names."""
    exports = load_exports(spark, data_dir)
    translated_df = mart.translate_categories(
        exports.products, exports.category_translation
    )
    return translated_df.select(*exports.products.columns, CATEGORY)


def enrich_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order item with its English category name and seller state."""
    return mart.enrich_items(load_exports(spark, data_dir))


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items per order: count, totals, and the most frequent category and seller state."""
    return mart.aggregate_items(enrich_items(spark, data_dir))


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments per order: count, total, most frequent payment type and maximum instalments."""
    return mart.aggregate_payments(load_table(spark, data_dir, "order_payments"))


def assemble_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature set for every order, including undelivered orders."""
    exports = load_exports(spark, data_dir)
    return mart.assemble_orders(exports.shop_orders, exports)


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's most frequently sold product."""
    items_df = load_table(spark, data_dir, "order_items").filter(
        F.col("seller_id").isNotNull()
    )
    return modes.group_mode(items_df, "product_id", ["seller_id"]).withColumnRenamed(
        "group_rows", "item_rows"
    )


def quantile_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label deliveries as long if their duration exceeds the exact 75th percentile."""
    delivered_df = mart.filter_valid_deliveries(
        load_table(spark, data_dir, "shop_orders")
    )
    return _label_deliveries(
        delivered_df,
        exact_quantile(delivered_df, DURATION, mart.LONG_DELIVERY_QUANTILE),
    )


def approx_quantile_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label long deliveries using the approximate 75th percentile, which saves a scan."""
    delivered_df = mart.filter_valid_deliveries(
        load_table(spark, data_dir, "shop_orders")
    )
    return _label_deliveries(
        delivered_df,
        approx_quantile(delivered_df, DURATION, mart.LONG_DELIVERY_QUANTILE),
    )


def _label_deliveries(delivered_df: DataFrame, threshold: float | None) -> DataFrame:
    threshold_col = F.lit(threshold).cast("double").alias("threshold_days")
    return mart.label_above_threshold(delivered_df, threshold).select(
        ORDER_ID, DURATION, threshold_col, LABEL
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order mart's manifest, write it as JSON and return it."""
    manifest_df = mart.build_dataset_manifest(
        load_table(spark, data_dir, "shop_orders")
    )
    write_manifest(manifest_df, f"{new_scratch_dir(spark, 'manifest')}/{MANIFEST}")
    return arrays_to_strings(manifest_df)


def _build_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order mart, treating markers such as 'N/A' as null to match the table published from CSV."""
    return mart.build_order_mart(load_exports(spark, data_dir, markers=True))


def slowest_segments(
    spark: SparkSession, data_dir: str, min_orders: int = 100
) -> DataFrame:
    """Return the customer states, seller states and categories with the highest long-delivery rates."""
    return exploration.top_segments(
        _build_order_table(spark, data_dir), min_rows=min_orders
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index orders by purchase time and assign each one to a batch."""
    orders_df = load_table(spark, data_dir, "shop_orders").select(
        ORDER_ID, PURCHASE_TIME
    )
    return ordering.assign_batches(
        ordering.with_time_index(orders_df, [ORDER_ID]), Settings.batch_size
    ).drop(PURCHASE_TIME)


def backfill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the order mart into batches and report each batch's time range, quality check result and target drift."""
    feed_df = cut_into_batches(
        checkpoint(_build_order_table(spark, data_dir)), Settings.batch_size
    )
    # The mart has one row per order, so there are no duplicate or superseded rows.
    records = already_distinct(feed_df)
    profile_df = batch_profile(records, [BATCH_NO]).select(
        BATCH_NO, "row_count", "time_min", "time_max"
    )
    quality_df = quality_report(records, by=[BATCH_NO]).select(
        BATCH_NO, "is_acceptable"
    )
    drift_df = target_drift(compare_batches(feed_df, [LABEL], key=None)).drop(
        "reference_rows"
    )
    return profile_df.join(quality_df, BATCH_NO).join(drift_df, BATCH_NO)
