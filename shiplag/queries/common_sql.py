"""DuckDB SQL fragments shared by the reference queries.

The reference queries define their own column lists and rules to stay independent of the Spark code.
"""

from collections.abc import Sequence

TEXT_FEATURES = [
    "customer_state",
    "seller_state",
    "product_category_name_english",
    "payment_type_main",
]
FEATURES = [
    "customer_state",
    "seller_state",
    "product_category_name_english",
    "items_count",
    "price_sum",
    "freight_value_sum",
    "payments_count",
    "payment_value_sum",
    "payment_type_main",
    "payment_installments_max",
    "same_state_flag",
    "purchase_month",
    "purchase_dayofweek",
    "purchase_hour",
    "is_weekend",
]
NUMERIC_FEATURES = [name for name in FEATURES if name not in TEXT_FEATURES]
RECORD_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    *FEATURES,
    "delivery_time_days",
    "is_long_delivery",
]
TEXT_COLUMNS = ["order_id", "customer_id", "order_status", *TEXT_FEATURES]
NUMERIC_COLUMNS = [*NUMERIC_FEATURES, "delivery_time_days", "is_long_delivery"]
AMOUNT_COLUMNS = ["price_sum", "freight_value_sum", "payment_value_sum"]


def render_per_column(
    template: str, columns: Sequence[str], separator: str = ", "
) -> str:
    """Render and join the template for each column, replacing `@` with its name and `#` with its index."""
    return separator.join(
        template.replace("@", name).replace("#", str(i))
        for i, name in enumerate(columns)
    )


def unpivot_sql(
    table: str, id_columns: str, value_columns: Sequence[str], data_type: str
) -> str:
    """Build a subquery that unpivots `value_columns` into `column_name`, `column_no` and `v`, keeping `id_columns`."""
    template = f"SELECT {id_columns}, '@' AS column_name, # AS column_no, @::{data_type} AS v FROM {table}"
    return f"({render_per_column(template, value_columns, ' UNION ALL ')})"


def parse_timestamp_sql(column: str) -> str:
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?"
    trimmed = f"trim({column}, ' ')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%'
        THEN try_cast({trimmed} AS TIMESTAMP) END"""


def markers_to_null_sql(*columns: str) -> str:
    """Build a select list that replaces CSV missing-value markers with null in the given columns."""
    null_markers = """(
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    )"""
    return ", ".join(
        f"CASE WHEN {name} NOT IN {null_markers} THEN {name} END AS {name}"
        for name in columns
    )


NAN_TO_NULL = "CASE WHEN NOT isnan(@) THEN @ END AS @"

FEED_CTE = f"feed AS (SELECT * REPLACE ({render_per_column(NAN_TO_NULL, [*AMOUNT_COLUMNS, 'delivery_time_days'])}) FROM order_feed)"

REQUESTS_CTE = f"requests AS (SELECT * REPLACE ({render_per_column(NAN_TO_NULL, AMOUNT_COLUMNS)}) FROM scoring_requests)"

METRIC_EXPRESSIONS = """
    coalesce((true_pos + true_neg) / nullif(true_pos + false_pos + false_neg + true_neg, 0), 0) AS accuracy,
    coalesce(true_pos / nullif(true_pos + false_pos, 0), 0) AS "precision",
    coalesce(true_pos / nullif(true_pos + false_neg, 0), 0) AS recall,
    coalesce(2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0), 0) AS f1
"""


def top_segments_sql(table: str) -> str:
    return f"""
    SELECT column_name AS dimension, v AS segment,
        row_number() OVER (PARTITION BY column_name ORDER BY sum(y) / count(y) DESC NULLS LAST, v)::INT AS segment_rank,
        count(*) AS sample_size, sum(y) / count(y) AS long_delivery_ratio
    FROM {unpivot_sql(table, "is_long_delivery AS y", TEXT_FEATURES[:3], "VARCHAR")}
    WHERE v IS NOT NULL
    GROUP BY column_name, v HAVING count(*) >= 100 QUALIFY segment_rank <= 15
    """
