"""DuckDB SQL equivalents of the queries in `queries.models` that need no model training."""

from shiplag.queries.batches_sql import CLEAN_BATCH
from shiplag.queries.common_sql import (
    FEED_CTE,
    METRIC_EXPRESSIONS,
    NUMERIC_FEATURES,
    REQUESTS_CTE,
    TEXT_FEATURES,
    TEXT_COLUMNS,
    render_per_column,
    unpivot_sql,
    markers_to_null_sql,
)

_TRAINING = f"{FEED_CTE}, training AS (SELECT *, 0 AS fold_no FROM feed WHERE is_long_delivery IN (0, 1))"

_CONFUSION = """
    count(*) FILTER (predict = 1 AND is_long_delivery = 1) AS true_pos,
    count(*) FILTER (predict = 1 AND is_long_delivery = 0) AS false_pos,
    count(*) FILTER (predict = 0 AND is_long_delivery = 1) AS false_neg,
    count(*) FILTER (predict = 0 AND is_long_delivery = 0) AS true_neg
"""

SAVED_MODELS = "SELECT * FROM model_registry WHERE bundle IS NOT NULL"

BEST_MODEL = f"""
{SAVED_MODELS} AND deployment = 'main' AND NOT isnan(validation_metrics.f1)
ORDER BY validation_metrics.f1 DESC, entry_id DESC LIMIT 1
"""


def _unpivot_features_sql(table: str, key: str) -> str:
    """Build a subquery that unpivots features into rows, with numeric values in `number` and categories in `word`."""
    return f"""(
        SELECT {key}, column_name, column_no, v AS number, NULL AS word
        FROM {unpivot_sql(table, key, NUMERIC_FEATURES, "DOUBLE")}
        UNION ALL
        SELECT {key}, column_name, column_no + {len(NUMERIC_FEATURES)}, NULL, v
        FROM {unpivot_sql(table, key, TEXT_FEATURES, "VARCHAR")}
    )"""


def _fill_values_sql(table: str) -> str:
    return f"""
    SELECT fold_no, column_name, median(number) AS fill_number, first(word ORDER BY seen DESC, word) AS fill_text,
        (count(DISTINCT word) + sign(count(number)))::INT AS encoded_width
    FROM (SELECT *, count(word) OVER (PARTITION BY fold_no, column_name, word) AS seen FROM {_unpivot_features_sql(table, "fold_no")})
    GROUP BY fold_no, column_name
    """


def prediction_ctes(models: str, table: str, key: str) -> str:
    """Build CTEs for a WITH RECURSIVE clause, ending in `predictions` with one `predict` per model and input row."""
    return f"""
    models AS ({models}),
    model_fills AS (SELECT entry_id, unnest(bundle.fills, recursive := true) FROM models),
    model_features AS (SELECT entry_id, unnest(bundle.features, recursive := true) FROM models),
    nodes AS (SELECT entry_id, unnest(bundle.nodes, recursive := true) FROM models),
    inputs AS (
        SELECT entry_id, {key}, feature_name, coefficient,
            CASE WHEN category IS NULL THEN coalesce(number, fill_number)
                ELSE (coalesce(word, fill_text) = category)::INT END AS x
        FROM {_unpivot_features_sql(table, key)} JOIN model_fills USING (column_name) JOIN model_features USING (entry_id, column_name)
    ),
    walk AS (
        SELECT DISTINCT entry_id, {key}, 0 AS node_no FROM inputs WHERE coefficient IS NULL
        UNION ALL
        SELECT entry_id, {key}, CASE WHEN x <= threshold THEN left_no ELSE right_no END
        FROM walk JOIN nodes USING (entry_id, node_no) JOIN inputs USING (entry_id, {key}, feature_name)
    ),
    predictions AS (
        SELECT entry_id, model_version, {key}, (weight_1 > weight_0)::INT AS predict
        FROM walk JOIN nodes USING (entry_id, node_no) JOIN models USING (entry_id) WHERE feature_name IS NULL
        UNION ALL
        SELECT entry_id, model_version, {key}, (any_value(bundle.intercept) + sum(coefficient * x) > 0)::INT
        FROM inputs JOIN models USING (entry_id) WHERE coefficient IS NOT NULL GROUP BY ALL
    )
    """


_PREPARATION = f"""
{_TRAINING}, {REQUESTS_CTE},
fills AS ({_fill_values_sql("training")}),
features AS (
    SELECT column_name, word, (row_number() OVER (ORDER BY column_no, word) - 1)::INT AS feature_idx,
        (row_number() OVER (PARTITION BY column_no ORDER BY word) - 1)::INT AS slot,
        coalesce('cat__' || column_name || '_' || word, 'num__' || column_name) AS feature_name
    FROM {_unpivot_features_sql("training", "row_id")} WHERE number IS NOT NULL OR word IS NOT NULL
    GROUP BY column_name, column_no, word
),
filled AS (
    SELECT request_id, column_name, coalesce(number, fill_number) AS number, coalesce(word, fill_text) AS word,
        encoded_width
    FROM {_unpivot_features_sql("requests", "request_id")} JOIN fills USING (column_name) WHERE encoded_width > 0
)
"""

_NUMBER_OF = "max(number) FILTER (column_name = '@') AS @"
_WORD_OF = "max(word) FILTER (column_name = '@') AS @"

SELECT_FEATURES = f"""
WITH {_TRAINING} SELECT row_id, {render_per_column("@", NUMERIC_FEATURES + TEXT_FEATURES)}, is_long_delivery FROM training
"""

IMPUTE_MEDIAN = f"WITH {_PREPARATION} SELECT request_id, {render_per_column(_NUMBER_OF, NUMERIC_FEATURES)} FROM filled GROUP BY ALL"

IMPUTE_MODE = f"WITH {_PREPARATION} SELECT request_id, {render_per_column(_WORD_OF, TEXT_FEATURES)} FROM filled GROUP BY ALL"

ONE_HOT_ENCODE = f"""
WITH {_PREPARATION}
SELECT request_id, column_name, word AS category, slot AS hot_slot, encoded_width AS slot_count
FROM filled LEFT JOIN features USING (column_name, word) WHERE word IS NOT NULL
"""

FEATURE_MATRIX = f"""
WITH {_PREPARATION}
SELECT request_id, feature_idx, feature_name, coalesce(number, 1) AS feature_value
FROM filled f JOIN features e ON f.column_name = e.column_name AND f.word IS NOT DISTINCT FROM e.word
WHERE feature_value <> 0
"""

TIME_SERIES_FOLDS = """
WITH indexed AS (
    SELECT row_id, row_number() OVER (ORDER BY order_purchase_timestamp NULLS LAST, row_id) - 1 AS row_idx,
        count(*) OVER () AS n
    FROM order_feed WHERE is_long_delivery IN (0, 1)
)
SELECT fold_no, row_id, row_idx,
    CASE WHEN row_idx < n - (4 - fold_no) * (n // 5) THEN 'train' ELSE 'test' END AS fold_role
FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold_no FROM indexed) WHERE row_idx < n - (3 - fold_no) * (n // 5)
"""

FOLD_PREPROCESSORS = f"""
WITH {FEED_CTE}, folds AS (SELECT * FROM feed JOIN ({TIME_SERIES_FOLDS}) USING (row_id) WHERE fold_role = 'train')
{_fill_values_sql("folds")}
"""

BALANCED_WEIGHTS = """
SELECT row_id, is_long_delivery,
    count(*) OVER () / (count(DISTINCT is_long_delivery) OVER () * count(*) OVER (PARTITION BY is_long_delivery))
        AS weight
FROM order_feed WHERE is_long_delivery IN (0, 1)
"""

SELECT_BEST_CANDIDATE = f"""
WITH candidates AS (
    SELECT search_id, (count(*) OVER (PARTITION BY search_id))::INT AS candidate_count, candidate_no,
        arg_min(model_type, fold_no) AS model_type, arg_min(model_params, fold_no) AS model_params,
        count(*)::INT AS fold_count,
        avg(accuracy) AS accuracy, avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1
    FROM (SELECT DISTINCT *, {METRIC_EXPRESSIONS} FROM fold_results) GROUP BY search_id, candidate_no
),
tied AS (SELECT * FROM candidates QUALIFY f1 >= max(f1) OVER (PARTITION BY search_id) - 1e-12)
SELECT * FROM tied QUALIFY candidate_no = min(candidate_no) OVER (PARTITION BY search_id)
"""

CLASSIFICATION_METRICS = f"""
WITH RECURSIVE {_TRAINING}, {prediction_ctes(BEST_MODEL, "training", "row_id")}
SELECT *, {METRIC_EXPRESSIONS}
FROM (SELECT batch_no, model_version, {_CONFUSION} FROM predictions JOIN training USING (row_id) GROUP BY ALL)
"""

VERSION_BACKTEST = f"""
WITH RECURSIVE {_TRAINING}, {prediction_ctes(SAVED_MODELS, "training", "row_id")}
SELECT *, {METRIC_EXPRESSIONS}, row_number() OVER (ORDER BY f1 DESC, entry_id DESC) = 1 AS is_best
FROM (SELECT entry_id, model_version, {_CONFUSION} FROM predictions JOIN training USING (row_id) GROUP BY ALL)
"""

FEATURE_IMPORTANCE = """
WITH nodes AS (
    SELECT *, 2 * weight_0 * weight_1 / (weight_0 + weight_1) AS impurity
    FROM (SELECT entry_id, unnest(bundle.nodes, recursive := true) FROM model_registry)
),
gains AS (
    SELECT n.entry_id, n.feature_name, sum(n.impurity - l.impurity - r.impurity) AS gain
    FROM nodes n
    JOIN nodes l ON l.entry_id = n.entry_id AND l.node_no = n.left_no
    JOIN nodes r ON r.entry_id = n.entry_id AND r.node_no = n.right_no
    GROUP BY ALL
),
importances AS (
    SELECT entry_id, model_version, feature_name,
        coalesce(coefficient, gain / nullif(sum(gain) OVER (PARTITION BY entry_id), 0), 0) AS importance
    FROM (SELECT entry_id, model_version, unnest(bundle.features, recursive := true) FROM model_registry)
    LEFT JOIN gains USING (entry_id, feature_name)
)
SELECT *, abs(importance) AS abs_importance,
    row_number() OVER (PARTITION BY entry_id ORDER BY round(abs_importance, 9) DESC, feature_name)::INT
        AS importance_rank,
    importance_rank <= 10 AS is_top_ten
FROM importances
"""

SCORE_CLEANED_BATCHES = f"""
WITH RECURSIVE scanned AS (SELECT * REPLACE ({markers_to_null_sql(*TEXT_COLUMNS)}) FROM ({CLEAN_BATCH})),
{prediction_ctes(BEST_MODEL, "scanned", "row_id")}
SELECT scanned.*, model_version, predict FROM scanned JOIN predictions USING (row_id)
"""
