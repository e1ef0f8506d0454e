"""Generate copies of the tables with synthetic edge-case values for testing."""

from pathlib import Path

from shiplag.schemas import TABLE_SCHEMAS
from tests.support import connect_duckdb

# The last two sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_STRINGS = """['', ' ', 'NA', 'unknown', 'a,"b"', e'two\\nlines', 'it''s `a.b` %s \\', 'Ａ', '📦']"""
_EDGE_CASE_TIMESTAMPS = "[TIMESTAMP '0001-01-01', '1582-10-10 01:02:03.000004', '9999-12-31 23:59:59.999999']"


def _replace_half_sql(
    column: str, values: str = _EDGE_CASE_STRINGS, by: str | None = None
) -> str:
    """Build SQL that replaces about half of a column's values. Equal values of `by` get the same replacement."""
    return f"coalesce(({values})[(hash({by or column}) % (2 * len({values})))::INT + 1], {column}) AS {column}"


_COLUMN_REPLACEMENTS = {
    "shop_orders": [
        _replace_half_sql("order_status", by="order_id"),
        _replace_half_sql("order_purchase_timestamp", _EDGE_CASE_TIMESTAMPS),
    ],
    "order_items": ["-price AS price"],
    "order_payments": [_replace_half_sql("payment_type", by="payment_value")],
    "shop_customers": [_replace_half_sql("customer_state", by="customer_id")],
    "sellers": [_replace_half_sql("seller_state", by="seller_id")],
    "category_translation": [_replace_half_sql("product_category_name_english")],
    "order_feed": [
        "-row_id AS row_id",
        "(CASE WHEN row_id = (SELECT max(row_id) FROM order_feed) THEN 2 ELSE batch_no * 3000 END)::INT AS batch_no",
        _replace_half_sql("order_id"),
        _replace_half_sql("customer_state", by="order_id"),
        _replace_half_sql("order_purchase_timestamp", _EDGE_CASE_TIMESTAMPS),
        _replace_half_sql("price_sum", "[-0.0::DOUBLE, 0, -7.5, 1e9, 1e-300]"),
        "NULL::VARCHAR AS payment_type_main",
        "NULL::BIGINT AS payments_count",
        "'NaN'::DOUBLE AS delivery_time_days",
        "CASE WHEN freight_value_sum > 0 THEN 0.1::DOUBLE END AS freight_value_sum",
        "CASE WHEN batch_no <> 3 THEN is_long_delivery END AS is_long_delivery",
    ],
    "scoring_requests": [
        _replace_half_sql("order_id"),
        _replace_half_sql("customer_state", by="request_id"),
        _replace_half_sql("order_note", by="request_id"),
        _replace_half_sql(
            "order_purchase_timestamp",
            "['0001-01-01', '1582-10-10T00:00:00.5', '0000-01-01', 'epoch']",
        ),
    ],
    "model_registry": [
        "CASE WHEN deployment = 'main' THEN deployment ELSE 'a/b=' || deployment || '\"*' END AS deployment",
        """struct_update(validation_metrics,
            f1 := CASE WHEN model_type = 'logistic_regression' THEN 'NaN'::DOUBLE ELSE validation_metrics.f1 END
        ) AS validation_metrics""",
        _replace_half_sql("created_at", _EDGE_CASE_TIMESTAMPS),
        _replace_half_sql("model_type", by="entry_id"),
    ],
    "history_log": [
        "-line_id AS line_id",
        _replace_half_sql("deployment", by="line_id"),
        _replace_half_sql(
            "line_text",
            "['{}', '[{}]', 'null', line_text || '}', line_text || line_text, line_text[:-2]]",
        ),
    ],
    "fold_results": [
        "CASE WHEN candidate_no > 3 THEN 0 ELSE true_pos END AS true_pos",
        "fold_no * 7 + 1 AS fold_no",
    ],
}


def write_edge_case_tables(source: str, target: Path) -> str:
    for name in TABLE_SCHEMAS:
        replace_clause = (
            f"REPLACE ({', '.join(_COLUMN_REPLACEMENTS[name])})"
            if name in _COLUMN_REPLACEMENTS
            else ""
        )
        connect_duckdb(source).execute(
            f"COPY (SELECT * {replace_clause} FROM {name}) TO '{target / name}.parquet'"
        )
    return str(target)
