"""DuckDB SQL equivalents of the queries in `queries.orders`."""

from shiplag.queries.common_sql import (
    NAN_TO_NULL,
    RECORD_COLUMNS,
    render_per_column,
    top_segments_sql,
    markers_to_null_sql,
)

_DAYS = "(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6"

_CALENDAR = """
    month(order_purchase_timestamp)::INT AS purchase_month,
    (isodow(order_purchase_timestamp) - 1)::INT AS purchase_dayofweek,
    hour(order_purchase_timestamp)::INT AS purchase_hour,
    coalesce(isodow(order_purchase_timestamp) >= 6, false)::INT AS is_weekend
"""


def _mode_per_order_sql(table: str, column: str) -> str:
    return f"""(
        SELECT order_id, {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY order_id, {column}
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, {column}) = 1
    )"""


DURATION_DAYS = f"SELECT order_id, {_DAYS} AS delivery_time_days FROM shop_orders"

CALENDAR_FEATURES = f"SELECT order_id, {_CALENDAR} FROM shop_orders"

VALID_DURATION_FILTER = f"""
SELECT order_id, order_status, order_purchase_timestamp, order_delivered_customer_date, {_DAYS} AS delivery_time_days
FROM shop_orders WHERE delivery_time_days >= 0
"""

TRANSLATE_CATEGORIES = "SELECT * FROM products LEFT JOIN category_translation USING (product_category_name)"

ENRICH_ITEMS = f"""
SELECT i.* REPLACE ({render_per_column(NAN_TO_NULL, ["price", "freight_value"])}), product_category_name_english, seller_state
FROM order_items i LEFT JOIN ({TRANSLATE_CATEGORIES}) USING (product_id) LEFT JOIN sellers USING (seller_id)
"""

ITEM_ROLLUP = f"""
WITH items AS ({ENRICH_ITEMS})
SELECT * FROM (
    SELECT order_id, count(order_item_id) AS items_count, coalesce(sum(price), 0) AS price_sum,
        coalesce(sum(freight_value), 0) AS freight_value_sum
    FROM items WHERE order_id IS NOT NULL GROUP BY order_id
)
LEFT JOIN {_mode_per_order_sql("items", "product_category_name_english")} USING (order_id)
LEFT JOIN {_mode_per_order_sql("items", "seller_state")} USING (order_id)
"""

PAYMENT_ROLLUP = f"""
SELECT order_id, count(payment_sequential) AS payments_count,
    coalesce(sum(payment_value) FILTER (NOT isnan(payment_value)), 0) AS payment_value_sum,
    any_value(m.payment_type) AS payment_type_main, max(payment_installments) AS payment_installments_max
FROM order_payments LEFT JOIN {_mode_per_order_sql("order_payments", "payment_type")} m USING (order_id)
WHERE order_id IS NOT NULL GROUP BY order_id
"""

ASSEMBLE_ORDERS = f"""
SELECT {", ".join(RECORD_COLUMNS[:14])}, coalesce(customer_state = seller_state, false)::INT AS same_state_flag,
    {_CALENDAR}, {_DAYS} AS delivery_time_days
FROM shop_orders
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN ({ITEM_ROLLUP}) USING (order_id)
LEFT JOIN ({PAYMENT_ROLLUP}) USING (order_id)
"""

MATCH_FLAG = f"SELECT order_id, customer_state, seller_state, same_state_flag FROM ({ASSEMBLE_ORDERS})"

GROUP_MODE = """
SELECT seller_id, product_id, count(product_id) AS mode_rows,
    (sum(count(*)) OVER (PARTITION BY seller_id))::BIGINT AS item_rows
FROM order_items WHERE seller_id IS NOT NULL GROUP BY seller_id, product_id
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY mode_rows DESC, product_id) = 1
"""

QUANTILE_LABEL = f"""
SELECT order_id, delivery_time_days, quantile_cont(delivery_time_days, 0.75) OVER () AS threshold_days,
    (delivery_time_days > threshold_days)::INT AS is_long_delivery
FROM ({VALID_DURATION_FILTER})
"""

_TEXT_COLUMNS = {
    "shop_orders": ["order_id", "customer_id", "order_status"],
    "order_items": ["order_id", "product_id", "seller_id"],
    "order_payments": ["order_id", "payment_type"],
    "shop_customers": ["customer_id", "customer_state"],
    "sellers": ["seller_id", "seller_state"],
    "products": ["product_id", "product_category_name"],
    "category_translation": ["product_category_name", "product_category_name_english"],
}
_AS_READ_FROM_CSV = ", ".join(
    f"{table} AS (SELECT * REPLACE ({markers_to_null_sql(*columns)}) FROM {table})"
    for table, columns in _TEXT_COLUMNS.items()
)

ORDER_MART = f"""
WITH {_AS_READ_FROM_CSV}
SELECT o.*, is_long_delivery FROM ({ASSEMBLE_ORDERS}) o JOIN ({QUANTILE_LABEL}) USING (order_id)
"""

DATASET_MANIFEST = f"""
SELECT 'is_long_delivery' AS target_column, quantile_cont(delivery_time_days, 0.75) AS delivery_time_q75_days,
    count(*) AS row_count, '{",".join(RECORD_COLUMNS)}' AS column_names
FROM ({VALID_DURATION_FILTER})
"""

SLOWEST_SEGMENTS = f"WITH mart AS ({ORDER_MART}) {top_segments_sql('mart')}"

ASSIGN_BATCHES = """
SELECT order_id, row_number() OVER (ORDER BY order_purchase_timestamp NULLS LAST, order_id) - 1 AS row_idx,
    (row_idx // 5000 + 1)::INT AS batch_no, printf('batch_%04d', batch_no) AS batch_id
FROM shop_orders
"""

BACKFILL_BATCHES = f"""
WITH batched AS (
    SELECT *, ((row_number() OVER (ORDER BY order_purchase_timestamp, order_id) - 1) // 5000 + 1)::INT AS batch_no
    FROM ({ORDER_MART})
)
SELECT batch_no, count(*) AS row_count,
    min(order_purchase_timestamp) AS time_min, max(order_purchase_timestamp) AS time_max,
    greatest({render_per_column("count(*) - count(@)", RECORD_COLUMNS)}) / count(*) <= 0.35 AS is_acceptable,
    avg(is_long_delivery) AS current_target_ratio,
    coalesce(sum(sum(is_long_delivery)) OVER earlier / sum(count(*)) OVER earlier, current_target_ratio)
        AS reference_target_ratio,
    abs(current_target_ratio - reference_target_ratio) AS target_ratio_change
FROM batched GROUP BY batch_no
WINDOW earlier AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
