"""DuckDB SQL reference implementations of `queries.batches`."""

from collections.abc import Sequence

from shiplag.queries.common_sql import (
    FEATURES,
    FEED_CTE,
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
    REQUESTS_CTE,
    TEXT_COLUMNS,
    render_per_column,
    parse_timestamp_sql,
    unpivot_sql,
)

_REQUIRED = [
    "order_id",
    "order_purchase_timestamp",
    "customer_state",
    "seller_state",
    "price_sum",
    "freight_value_sum",
    "items_count",
    "is_long_delivery",
]
_OPTIONAL = [name for name in RECORD_COLUMNS if name not in _REQUIRED]
_REQUEST_RECORD = ["order_id", "order_purchase_timestamp", *FEATURES, "order_note"]
_WATCHED = ["price_sum", "freight_value_sum", "items_count", "payment_value_sum"]
_QUOTED = "'@'"


def _duplicate_ratio_sql(columns: Sequence[str]) -> str:
    return f"coalesce((count(*) - count(DISTINCT ({render_per_column('@', columns)}))) / nullif(count(*), 0), 0)"


def _high_missing_columns_sql(
    columns: Sequence[str], exclude_condition: str = "false"
) -> str:
    null_ratios_sql = render_per_column(
        "{'share': -(count(*) - count(@)) / greatest(count(*), 1), 'no': #, 'name': '@'}",
        columns,
    )
    names_sql = f"[c.name FOR c IN list_sort([{null_ratios_sql}]) IF -c.share > 0.35 AND NOT {exclude_condition}]"
    return f"coalesce(array_to_string({names_sql}, ','), '')"


def _quality_report_sql(table: str, exclude_condition: str) -> str:
    return f"""
    SELECT *, high_missing_columns = '' AND duplicate_ratio <= 0.05 AND invalid_time_rows + invalid_target_rows = 0
        AS is_acceptable
    FROM (
        SELECT batch_no, count(*) AS row_count, {_high_missing_columns_sql(RECORD_COLUMNS, exclude_condition)} AS high_missing_columns,
            {_duplicate_ratio_sql(RECORD_COLUMNS)} AS duplicate_ratio,
            count(*) - count(order_purchase_timestamp) AS invalid_time_rows,
            count(*) FILTER (is_long_delivery NOT IN (0, 1)) AS invalid_target_rows
        FROM {table} GROUP BY batch_no
    )
    """


_LAST_ARRIVAL = (
    "row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC, row_id DESC) = 1"
)
_SPARSE = "CASE WHEN (count(*) - count(@)) / count(*) > 0.6 THEN '@' END"
_FILL_TEXT = (
    "CASE WHEN NOT list_contains(dropped, '@') THEN coalesce(@, 'unknown') END AS @"
)
_FILL_NUMBER = "CASE WHEN NOT list_contains(dropped, '@') THEN coalesce(@::DOUBLE, @_median, 0) END AS @"

CLEANING_STEPS = f"""
{FEED_CTE},
records AS (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM feed GROUP BY ALL),
plan AS (
    SELECT batch_no, list_filter([{render_per_column(_SPARSE, _OPTIONAL)}], lambda c: c IS NOT NULL) AS dropped,
        {render_per_column("median(@::DOUBLE) AS @_median", NUMERIC_COLUMNS)}
    FROM records GROUP BY batch_no
),
cleaned AS (
    SELECT records.* REPLACE ({render_per_column(_FILL_TEXT, TEXT_COLUMNS)}, {render_per_column(_FILL_NUMBER, NUMERIC_COLUMNS)})
    FROM records JOIN plan USING (batch_no)
),
baselines AS (
    SELECT plan.batch_no, c.* EXCLUDE (batch_no) FROM plan JOIN cleaned c ON c.batch_no < plan.batch_no
    QUALIFY row_number() OVER (PARTITION BY plan.batch_no, order_id ORDER BY c.batch_no DESC, row_id DESC) = 1
)
"""

BATCH_PROFILE = f"""
WITH {FEED_CTE}
SELECT batch_no, count(*) AS row_count, 21 AS column_count,
    min(order_purchase_timestamp) AS time_min, max(order_purchase_timestamp) AS time_max,
    {_duplicate_ratio_sql(RECORD_COLUMNS)} AS duplicate_ratio, {render_per_column("count(*) - count(@)", RECORD_COLUMNS, " + ")} AS missing_total
FROM feed GROUP BY batch_no
"""

_COLUMN_CHECK = f"""
SELECT batch_no, '@' AS column_name,
    CASE any_value(typeof(@)) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(any_value(typeof(@))) END AS data_type,
    '@' IN ({render_per_column(_QUOTED, _REQUIRED)}) AS is_required,
    count(*) - count(@) AS null_count, null_count / count(*) AS missing_ratio, missing_ratio > 0.35 AS is_high_missing
FROM feed GROUP BY batch_no
"""

COLUMN_CHECKS = (
    f"WITH {FEED_CTE} {render_per_column(_COLUMN_CHECK, RECORD_COLUMNS, 'UNION ALL')}"
)

MISSING_RATIO = (
    f"SELECT batch_no, column_name, null_count, missing_ratio FROM ({COLUMN_CHECKS})"
)

DUPLICATE_RATIO = f"""
WITH {FEED_CTE}
SELECT batch_no, count(*) AS row_count, count(DISTINCT ({render_per_column("@", RECORD_COLUMNS)})) AS distinct_rows,
    {_duplicate_ratio_sql(RECORD_COLUMNS)} AS duplicate_ratio
FROM feed GROUP BY batch_no
"""

NUMERIC_SUMMARY = f"""
WITH {FEED_CTE}
SELECT batch_no, column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
    max(v) AS max_value
FROM {unpivot_sql("feed", "batch_no", NUMERIC_COLUMNS, "DOUBLE")} GROUP BY ALL
"""

CATEGORICAL_CARDINALITY = f"""
SELECT batch_no, column_name, count(DISTINCT v) AS distinct_count
FROM {unpivot_sql("order_feed", "batch_no", TEXT_COLUMNS, "VARCHAR")} GROUP BY ALL
"""

CLASS_DISTRIBUTION = """
SELECT batch_no, coalesce(is_long_delivery::VARCHAR, 'null') AS target_value, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY batch_no) AS share
FROM order_feed GROUP BY batch_no, is_long_delivery
"""

QUALITY_REPORT = f"WITH {FEED_CTE} {_quality_report_sql('feed', 'false')}"

INVALID_TIME_ROWS = f"SELECT batch_no, invalid_time_rows FROM ({QUALITY_REPORT})"

INVALID_TARGET_ROWS = f"SELECT batch_no, invalid_target_rows FROM ({QUALITY_REPORT})"

SCORING_FILE_CHECK = f"""
WITH {REQUESTS_CTE}
SELECT 'is_long_delivery' AS missing_columns, count(*) AS row_count,
    {_high_missing_columns_sql(_REQUEST_RECORD)} AS high_missing_columns, {_duplicate_ratio_sql(_REQUEST_RECORD)} AS duplicate_ratio,
    count(*) - count({parse_timestamp_sql("order_purchase_timestamp")}) AS invalid_time_rows,
    0::BIGINT AS invalid_target_rows, false AS is_acceptable
FROM requests
"""

COERCE_TIMESTAMP = f"""
SELECT request_id, order_purchase_timestamp AS raw_time, {parse_timestamp_sql("order_purchase_timestamp")} AS parsed_time,
    parsed_time IS NULL AS is_invalid
FROM scoring_requests
"""

DROP_DUPLICATE_ROWS = f"WITH {CLEANING_STEPS} SELECT * FROM records"

_OR_UNKNOWN = "coalesce(@, 'unknown') AS @"

FILL_CATEGORICAL = f"SELECT row_id, batch_no, {render_per_column(_OR_UNKNOWN, TEXT_COLUMNS)} FROM order_feed"

FILL_MEDIAN = f"""
WITH {FEED_CTE}
SELECT row_id, batch_no, {render_per_column("coalesce(@::DOUBLE, median(@::DOUBLE) OVER batch, 0) AS @", NUMERIC_COLUMNS)}
FROM feed WINDOW batch AS (PARTITION BY batch_no)
"""

CLEAN_BATCH = f"WITH {CLEANING_STEPS} SELECT * FROM cleaned"

CLEANING_REPORT = f"""
WITH {CLEANING_STEPS}
SELECT batch_no, rows_before, rows_after, rows_before - rows_after AS duplicates_removed,
    coalesce(array_to_string(dropped, ','), '') AS dropped_columns,
    array_to_string([c FOR c IN [{render_per_column(_QUOTED, NUMERIC_COLUMNS)}] IF c NOT IN dropped], ',') AS filled_numeric_columns,
    array_to_string([c FOR c IN [{render_per_column(_QUOTED, TEXT_COLUMNS)}] IF c NOT IN dropped], ',') AS filled_categorical_columns,
    remaining_missing_total
FROM plan
JOIN (SELECT batch_no, count(*) AS rows_before FROM feed GROUP BY batch_no) USING (batch_no)
JOIN (
    SELECT batch_no, count(*) AS rows_after, count(*) - count(order_purchase_timestamp) AS remaining_missing_total
    FROM cleaned GROUP BY batch_no
) USING (batch_no)
"""

POST_CLEAN_QUALITY_REPORT = f"""
WITH {CLEANING_STEPS}
{_quality_report_sql("cleaned JOIN plan USING (batch_no)", "list_contains(any_value(dropped), c.name)")}
"""

TIME_INDEX = """
SELECT row_id, order_id, order_purchase_timestamp,
    row_number() OVER (ORDER BY order_purchase_timestamp NULLS LAST, row_id) - 1 AS row_idx
FROM order_feed
"""

APPEND_BY_NAME = f"""
WITH {FEED_CTE}, {REQUESTS_CTE}
SELECT 'order_feed' AS source_table, * RENAME (row_id AS source_id) FROM feed
UNION ALL BY NAME
SELECT 'scoring_requests' AS source_table,
    * REPLACE ({parse_timestamp_sql("order_purchase_timestamp")} AS order_purchase_timestamp) RENAME (request_id AS source_id)
FROM requests
"""

_EMPTY_AS_NULL = "nullif(@, '') AS @"

CSV_SINK = f"WITH {FEED_CTE} SELECT * REPLACE ({render_per_column(_EMPTY_AS_NULL, TEXT_COLUMNS)}) FROM feed"

UPSERT_LATEST = f"WITH {FEED_CTE} SELECT * FROM feed QUALIFY {_LAST_ARRIVAL}"

ACCUMULATED_ORDERS = (
    f"WITH {CLEANING_STEPS} SELECT * FROM cleaned QUALIFY {_LAST_ARRIVAL}"
)

TARGET_DRIFT = f"""
WITH {CLEANING_STEPS}
SELECT batch_no, coalesce(n, 0) AS reference_rows, current_target_ratio,
    coalesce(ratio, current_target_ratio) AS reference_target_ratio,
    abs(current_target_ratio - reference_target_ratio) AS target_ratio_change
FROM (SELECT batch_no, avg(is_long_delivery) AS current_target_ratio FROM cleaned GROUP BY batch_no)
LEFT JOIN (SELECT batch_no, count(*) AS n, avg(is_long_delivery) AS ratio FROM baselines GROUP BY ALL) USING (batch_no)
"""

FEATURE_DRIFT = f"""
WITH {CLEANING_STEPS}
SELECT *, coalesce(abs(current_mean - reference_mean) / nullif(reference_std, 0), 0) AS standardized_shift
FROM (
    SELECT batch_no, column_name, avg(v) AS current_mean
    FROM {unpivot_sql("cleaned", "batch_no", _WATCHED, "DOUBLE")} WHERE v IS NOT NULL GROUP BY ALL
) JOIN (
    SELECT batch_no, column_name, avg(v) AS reference_mean, coalesce(stddev_samp(v), 0) AS reference_std
    FROM {unpivot_sql("baselines", "batch_no", _WATCHED, "DOUBLE")} WHERE v IS NOT NULL GROUP BY ALL
) USING (batch_no, column_name)
"""

BATCH_INTAKE = f"""
SELECT batch_no, printf('batch_%04d', batch_no) AS batch_id, raw.row_count, raw.is_acceptable,
    clean.row_count AS rows_after_cleaning, clean.is_acceptable AS is_acceptable_after_cleaning, target_ratio_change,
    (SELECT count(DISTINCT coalesce(order_id, 'unknown')) FROM order_feed f WHERE f.batch_no <= raw.batch_no)
        AS accumulated_rows
FROM ({QUALITY_REPORT}) raw
JOIN ({POST_CLEAN_QUALITY_REPORT}) clean USING (batch_no)
JOIN ({TARGET_DRIFT}) USING (batch_no)
"""
