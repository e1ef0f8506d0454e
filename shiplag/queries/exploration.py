"""Exploratory analysis of the order feed."""

from pyspark.sql import DataFrame, SparkSession

from shiplag.functions.columns import numeric_columns
from shiplag.operators import exploration
from shiplag.plans.explore import run_exploration
from shiplag.runtime import new_scratch_dir
from shiplag.schemas import ORDER_ID, ROW_ID
from shiplag.sources.tables import load_table, table_path


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_feed")


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all EDA report tables and return the summary metrics."""
    return run_exploration(
        spark,
        table_path(data_dir, "order_feed"),
        new_scratch_dir(spark, "reports"),
        "order_feed",
    )


def eda_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's row count, column counts and duplicate ratio."""
    return exploration.overview(_load_feed(spark, data_dir))


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 columns with the most missing values."""
    return exploration.top_missing_columns(_load_feed(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per calendar month of purchase."""
    return exploration.monthly_volume(_load_feed(spark, data_dir))


def target_rate_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-delivery rate by month of year, day of week and same-state flag."""
    return exploration.target_rate_by(_load_feed(spark, data_dir))


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states and categories with the highest long-delivery rate."""
    return exploration.top_segments(_load_feed(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-bin histograms of price, freight, item count and delivery time."""
    return exploration.histogram(_load_feed(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Gaussian kernel density estimate for each histogram, scaled to its bin counts."""
    columns = exploration.DISTRIBUTION_COLUMNS
    return exploration.density_curve(
        exploration.ValueCounts(_load_feed(spark, data_dir), columns).of(columns)
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for price and freight by label."""
    return exploration.box_stats(_load_feed(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose price or freight is an outlier for their label under the 1.5 * IQR rule."""
    return exploration.box_outliers(_load_feed(spark, data_dir), [ROW_ID, ORDER_ID])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation for every pair of numeric columns."""
    feed = _load_feed(spark, data_dir)
    return exploration.correlation_matrix(feed, numeric_columns(feed))
