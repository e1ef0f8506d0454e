"""DuckDB SQL reference implementations of `queries.exploration`."""

from shiplag.queries.common_sql import (
    FEED_CTE,
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
    render_per_column,
    unpivot_sql,
    top_segments_sql,
)

_DISTRIBUTED = ["price_sum", "freight_value_sum", "items_count", "delivery_time_days"]
_RATE_DIMENSIONS = ["purchase_month", "purchase_dayofweek", "same_state_flag"]
_VALUES = f"{FEED_CTE}, vals AS (SELECT * FROM {unpivot_sql('feed', 'row_id', _DISTRIBUTED, 'DOUBLE')} WHERE v IS NOT NULL)"

EDA_OVERVIEW = f"""
WITH {FEED_CTE}
SELECT count(*) AS "rows", 21 AS "columns", 13 AS numeric_columns, 7 AS categorical_columns,
    coalesce((count(*) - count(DISTINCT ({render_per_column("@", RECORD_COLUMNS)}))) / nullif(count(*), 0), 0) AS duplicate_ratio
FROM feed
"""

TOP_MISSING_COLUMNS = f"""
WITH {FEED_CTE}
SELECT column_name, count(*) - count(v) AS null_count, null_count / count(*) AS missing_ratio
FROM {unpivot_sql("feed", "row_id", RECORD_COLUMNS, "VARCHAR")}
GROUP BY column_name HAVING null_count > 0 ORDER BY null_count DESC, column_name LIMIT 20
"""

EDA_REPORT = f"""
SELECT 'overview' AS section, *
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({EDA_OVERVIEW})) ON * INTO NAME figure VALUE amount)
UNION ALL
SELECT 'missing', column_name, missing_ratio FROM ({TOP_MISSING_COLUMNS})
UNION ALL
SELECT 'target', coalesce(is_long_delivery::VARCHAR, 'null'), count(*) / sum(count(*)) OVER ()
FROM order_feed GROUP BY is_long_delivery
"""

MONTHLY_VOLUME = """
SELECT coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'NaT') AS order_month, count(*) AS order_count
FROM order_feed GROUP BY order_month
"""

TARGET_RATE_BY = f"""
SELECT column_name AS dimension, v AS group_value, count(*) AS row_count, avg(is_long_delivery) AS long_delivery_ratio
FROM {unpivot_sql("order_feed", "is_long_delivery", _RATE_DIMENSIONS, "INT")} WHERE v IS NOT NULL GROUP BY ALL
"""

TOP_SEGMENTS = top_segments_sql("order_feed")

HISTOGRAM = f"""
WITH {_VALUES},
spans AS (
    SELECT column_name, min(v) - 0.5 * (min(v) = max(v))::INT AS lo, max(v) + 0.5 * (min(v) = max(v))::INT AS hi
    FROM vals GROUP BY column_name
),
bins AS (
    SELECT column_name, bin_no, lo + bin_no * ((hi - lo) / 30) AS lower_edge,
        CASE WHEN bin_no = 29 THEN hi ELSE lo + (bin_no + 1) * ((hi - lo) / 30) END AS upper_edge
    FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM spans)
)
SELECT bins.*, count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin_no = 29)) AS value_count
FROM bins JOIN vals USING (column_name) GROUP BY ALL
"""

DENSITY_CURVE = f"""
WITH {_VALUES},
shapes AS (
    SELECT column_name, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM vals GROUP BY column_name HAVING lo < hi
),
grid AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shapes)
),
curve AS (
    SELECT column_name, point_no, x, sum((hi - lo) / 30 * exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS y
    FROM grid JOIN vals USING (column_name) GROUP BY ALL
)
SELECT column_name, point_no, x, CASE WHEN y < 1e-9 THEN 0 ELSE y END AS curve_count FROM curve
"""

_BOXED = f"""
{FEED_CTE},
boxed AS (
    SELECT *, quantile_cont(v, 0.25) OVER box AS q25, median(v) OVER box AS q50, quantile_cont(v, 0.75) OVER box AS q75,
        CASE WHEN v < q25 - 1.5 * (q75 - q25) - 1e-9 THEN 'low' WHEN v > q75 + 1.5 * (q75 - q25) + 1e-9 THEN 'high' END
            AS side
    FROM {unpivot_sql("feed", "row_id, order_id, is_long_delivery", ["price_sum", "freight_value_sum"], "DOUBLE")}
    WHERE v IS NOT NULL AND is_long_delivery IS NOT NULL
    WINDOW box AS (PARTITION BY column_name, is_long_delivery)
)
"""

BOX_STATS = f"""
WITH {_BOXED}
SELECT column_name, is_long_delivery, count(*) AS value_count, q25, q50, q75,
    least(min(v) FILTER (side IS NULL), q25) AS whisker_low,
    greatest(max(v) FILTER (side IS NULL), q75) AS whisker_high,
    count(side) AS outlier_count
FROM boxed GROUP BY column_name, is_long_delivery, q25, q50, q75
"""

BOX_OUTLIERS = f"""
WITH {_BOXED}
SELECT column_name, row_id, order_id, is_long_delivery, v AS amount, side FROM boxed WHERE side IS NOT NULL
"""

CORRELATION_MATRIX = f"""
WITH {FEED_CTE}, cells AS {unpivot_sql("feed", "row_id", NUMERIC_COLUMNS, "DOUBLE")}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS pair_count,
    CASE WHEN min(a.v + 0 * b.v) < max(a.v + 0 * b.v) AND min(b.v + 0 * a.v) < max(b.v + 0 * a.v)
        THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b USING (row_id) GROUP BY ALL
"""
