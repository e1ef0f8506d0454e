"""Build the order mart, with one labelled row per order, from the seven shop exports."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.columns import nan_to_null, null_if_nan
from shiplag.functions.labels import flag, match_flag
from shiplag.functions.temporal import calendar_features, duration_days
from shiplag.operators.dimensions import join_dimensions
from shiplag.operators.lookup import create_local_table
from shiplag.operators.quantiles import exact_quantiles
from shiplag.schemas import (
    CATEGORY,
    DELIVERY_TIME,
    DOUBLE,
    DURATION,
    LABEL,
    LONG,
    TEXT_ARRAY,
    ORDER_ID,
    ORDER_RECORD,
    PURCHASE_TIME,
    TEXT,
    struct_of,
)

LONG_DELIVERY_QUANTILE = 0.75
# Columns of `shop_orders` required to build the order mart.
ORDER_COLUMNS = (ORDER_ID, "customer_id", "order_status", PURCHASE_TIME, DELIVERY_TIME)
_MANIFEST_SCHEMA = struct_of(
    target_column=TEXT,
    delivery_time_q75_days=DOUBLE,
    row_count=LONG,
    column_names=TEXT_ARRAY,
)


@dataclass(frozen=True)
class ShopExports:
    shop_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    shop_customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    category_translation: DataFrame


def translate_categories(rows: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name, or null if the category has no translation."""
    return join_dimensions(
        rows,
        {
            "product_category_name": translation.select(
                "product_category_name", CATEGORY
            )
        },
    )


def enrich_items(exports: ShopExports) -> DataFrame:
    """Add the English category and the seller's state to every item."""
    dimensions = {
        "product_id": exports.products.select("product_id", "product_category_name"),
        "seller_id": exports.sellers.select("seller_id", "seller_state"),
    }
    items = join_dimensions(nan_to_null(exports.order_items), dimensions)
    translated = translate_categories(items, exports.category_translation)
    return translated.select(*exports.order_items.columns, CATEGORY, "seller_state")


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(null_if_nan(F.col(column))), F.lit(0.0))


def _deterministic_mode(column: str) -> Column:
    # `mode` aggregates map-side and keeps one counter per distinct value, however many rows an order has.
    return F.mode(column, deterministic=True)


def aggregate_items(enriched_items: DataFrame) -> DataFrame:
    """Compute each order's item count, price and freight totals, and most frequent category and seller state."""
    return (
        enriched_items.filter(F.col(ORDER_ID).isNotNull())
        .groupBy(ORDER_ID)
        .agg(
            F.count("order_item_id").alias("items_count"),
            _sum_or_zero("price").alias("price_sum"),
            _sum_or_zero("freight_value").alias("freight_value_sum"),
            _deterministic_mode(CATEGORY).alias(CATEGORY),
            _deterministic_mode("seller_state").alias("seller_state"),
        )
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Compute each order's payment count, total paid, most frequent payment type and maximum instalments."""
    return (
        payments.filter(F.col(ORDER_ID).isNotNull())
        .groupBy(ORDER_ID)
        .agg(
            F.count("payment_sequential").alias("payments_count"),
            _sum_or_zero("payment_value").alias("payment_value_sum"),
            _deterministic_mode("payment_type").alias("payment_type_main"),
            F.max("payment_installments").alias("payment_installments_max"),
        )
    )


def with_duration(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        DURATION, duration_days(F.col(PURCHASE_TIME), F.col(DELIVERY_TIME))
    )


def filter_valid_deliveries(orders: DataFrame) -> DataFrame:
    """Keep orders delivered at or after their purchase time, regardless of status, and add the duration."""
    return with_duration(orders.filter(F.col(DELIVERY_TIME) >= F.col(PURCHASE_TIME)))


def assemble_orders(orders: DataFrame, exports: ShopExports) -> DataFrame:
    """Enrich `orders` with customer, item, payment, calendar and duration columns.

    Items and payments are aggregated per order before joining to avoid fan-out. Orders
    without items or payments get nulls rather than zeros.
    """
    customers = exports.shop_customers.select("customer_id", "customer_state")
    return (
        join_dimensions(with_duration(orders), {"customer_id": customers})
        .join(aggregate_items(enrich_items(exports)), ORDER_ID, "left")
        .join(aggregate_payments(exports.order_payments), ORDER_ID, "left")
        .withColumn(
            "same_state_flag",
            match_flag(F.col("customer_state"), F.col("seller_state")),
        )
        .withColumns(calendar_features(F.col(PURCHASE_TIME)))
        .select(*[name for name in ORDER_RECORD.names if name != LABEL])
    )


def label_above_threshold(
    rows: DataFrame, threshold: float | None, column: str = DURATION, label: str = LABEL
) -> DataFrame:
    """Add `label`: 1 where `column` is strictly above the threshold, else 0."""
    return rows.withColumn(label, flag(null_if_nan(F.col(column)) > F.lit(threshold)))


def build_dataset_manifest(orders: DataFrame) -> DataFrame:
    """Build a single-row manifest with the order mart's label name, label threshold, row count and columns.

    Only `orders` is read, since the mart's joins preserve the row count.
    """
    quantile_row = exact_quantiles(
        filter_valid_deliveries(orders),
        [DURATION],
        {"threshold": LONG_DELIVERY_QUANTILE},
    ).first()
    manifest = {
        "target_column": LABEL,
        "delivery_time_q75_days": quantile_row["threshold"] if quantile_row else None,
        "row_count": quantile_row["value_count"] if quantile_row else 0,
        "column_names": ORDER_RECORD.names,
    }
    return create_local_table(orders.sparkSession, [manifest], _MANIFEST_SCHEMA)


def build_order_mart(
    exports: ShopExports, threshold_days: float | None = None
) -> DataFrame:
    """Build one labelled row per valid delivery. The threshold defaults to the exact 75th percentile duration."""
    if threshold_days is None:
        threshold_days = build_dataset_manifest(exports.shop_orders).first()[
            "delivery_time_q75_days"
        ]
    return label_above_threshold(
        assemble_orders(filter_valid_deliveries(exports.shop_orders), exports),
        threshold_days,
    )
