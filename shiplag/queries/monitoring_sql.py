"""DuckDB SQL equivalents of the queries in `queries.monitoring`."""

from shiplag.queries.batches_sql import BATCH_INTAKE
from shiplag.queries.common_sql import parse_timestamp_sql

LOG_RECORDS = """
records AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS j FROM history_log
    WHERE json_type(j) = 'OBJECT'
),
latest AS (
    SELECT deployment, log_name, count(*) AS n, max(line_id) AS line_id, arg_max(j, line_id) AS j
    FROM records GROUP BY deployment, log_name
)
"""

HISTORY_SCAN = f"""
WITH {LOG_RECORDS}
SELECT line_id, deployment, log_name,
    row_number() OVER (PARTITION BY deployment, log_name ORDER BY line_id) AS record_no,
    {parse_timestamp_sql("(j ->> 'timestamp')")} AS logged_at, j ->> 'batch_id' AS batch_id, j ->> 'stage' AS stage,
    (j ->> 'duration_seconds')::DOUBLE AS duration_seconds,
    (j ->> 'target_ratio_change')::DOUBLE AS target_ratio_change, (j ->> 'rows')::BIGINT AS row_count,
    (j ->> '$.post_clean_quality_report.is_acceptable')::BOOLEAN AS quality_acceptable,
    (j ->> '$.avg_metrics.f1')::DOUBLE AS validation_f1, (j ->> '$.training_metrics.f1')::DOUBLE AS training_f1,
    len((j -> 'fold_metrics')::JSON[])::INT AS fold_count
FROM records
"""

HISTORY_SINK = f"""
SELECT log_name, row_number() OVER (PARTITION BY log_name ORDER BY batch_no) AS record_no, batch_id,
    CASE WHEN log_name = 'stream' THEN row_count END AS row_count,
    CASE WHEN log_name = 'data_quality' THEN is_acceptable_after_cleaning END AS quality_acceptable,
    CASE WHEN log_name <> 'data_quality' THEN target_ratio_change END AS target_ratio_change
FROM (SELECT *, unnest(['stream', 'data_quality', 'drift']) AS log_name FROM ({BATCH_INTAKE}))
"""

LATEST_FEATURE_DRIFT = f"""
WITH {LOG_RECORDS}
SELECT deployment, e.key AS column_name, j ->> 'batch_id' AS batch_id,
    (e.value ->> 'current_mean')::DOUBLE AS current_mean, (e.value ->> 'reference_mean')::DOUBLE AS reference_mean,
    (e.value ->> 'standardized_shift')::DOUBLE AS standardized_shift
FROM (
    SELECT *, unnest(map_entries((j -> 'feature_mean_shift')::MAP(VARCHAR, JSON))) AS e
    FROM latest WHERE log_name = 'drift'
)
"""

STAGE_DURATIONS = f"""
WITH {LOG_RECORDS}
SELECT stage, count(*) AS record_count, avg(s) AS mean_seconds, min(s) AS min_seconds, median(s) AS median_seconds,
    max(s) AS max_seconds
FROM (SELECT log_name, j ->> 'stage' AS stage, (j ->> 'duration_seconds')::DOUBLE AS s FROM records)
WHERE log_name = 'performance' AND stage IS NOT NULL AND s IS NOT NULL GROUP BY stage
"""

MODEL_DRIFT = """
SELECT entry_id, deployment, model_version, batch_id, validation_metrics.f1 AS validation_f1,
    coalesce(max(validation_metrics.f1) OVER earlier, validation_f1) AS reference_best_f1,
    reference_best_f1 - validation_f1 AS metric_drop, validation_f1 < reference_best_f1 AS is_model_drift
FROM model_registry WHERE NOT isnan(validation_metrics.f1)
WINDOW earlier AS (PARTITION BY deployment ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

CHAMPION_HISTORY = f"""
SELECT entry_id, deployment, model_version, validation_f1, NOT is_model_drift AS is_promoted,
    arg_max(model_version, entry_id) FILTER (NOT is_model_drift) OVER so_far AS best_version,
    max(validation_f1) OVER so_far AS best_f1
FROM ({MODEL_DRIFT}) WINDOW so_far AS (PARTITION BY deployment ORDER BY entry_id)
"""

MONITORING_SUMMARY = f"""
WITH {LOG_RECORDS},
deployments AS (SELECT deployment FROM history_log UNION SELECT deployment FROM model_registry),
versions AS (SELECT deployment, count(*) AS n FROM model_registry GROUP BY deployment),
best AS (
    SELECT * REPLACE (coalesce(model_type, 'unknown') AS model_type)
    FROM model_registry WHERE NOT isnan(validation_metrics.f1)
    QUALIFY row_number() OVER (PARTITION BY deployment ORDER BY validation_metrics.f1 DESC, entry_id DESC) = 1
),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY deployment) AS n FROM ({MODEL_DRIFT})
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY deployment)
)
SELECT deployment,
    coalesce(q.n, 0) AS quality_records, q.j ->> 'batch_id' AS quality_batch_id,
    (q.j ->> '$.post_clean_quality_report.is_acceptable')::BOOLEAN AS quality_acceptable,
    coalesce(v.n, 0) AS validation_records, v.j ->> 'batch_id' AS validation_batch_id,
    v.j ->> 'best_params' AS validation_params, (v.j ->> '$.avg_metrics.f1')::DOUBLE AS validation_f1,
    coalesce(t.n, 0) AS training_records, (t.j ->> 'rows')::BIGINT AS training_rows,
    (t.j ->> 'feature_count_after_encoding')::INT AS feature_count,
    (t.j ->> '$.training_metrics.f1')::DOUBLE AS training_f1,
    coalesce(p.n, 0) AS performance_records, p.j ->> 'stage' AS stage,
    (p.j ->> 'duration_seconds')::DOUBLE AS duration_seconds,
    coalesce(d.n, 0) AS drift_records, d.j ->> 'batch_id' AS drift_batch_id,
    (d.j ->> 'target_ratio_change')::DOUBLE AS target_ratio_change,
    coalesce(versions.n, 0) AS version_count, best.model_version AS best_version, best.model_type AS best_model_type,
    best.model_params AS best_model_params, best.validation_metrics.f1 AS best_f1,
    coalesce(newest.n, 0) AS model_drift_records, newest.model_version AS latest_version, metric_drop, is_model_drift
FROM deployments
LEFT JOIN (FROM latest WHERE log_name = 'data_quality') q USING (deployment)
LEFT JOIN (FROM latest WHERE log_name = 'validation') v USING (deployment)
LEFT JOIN (FROM latest WHERE log_name = 'training') t USING (deployment)
LEFT JOIN (FROM latest WHERE log_name = 'performance') p USING (deployment)
LEFT JOIN (FROM latest WHERE log_name = 'drift') d USING (deployment)
LEFT JOIN versions USING (deployment)
LEFT JOIN best USING (deployment)
LEFT JOIN newest USING (deployment)
"""
