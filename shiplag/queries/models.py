"""Feature preprocessing, model training, hyperparameter search and evaluation of saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.functions.columns import nan_to_null
from shiplag.ml import evaluation, search, selection, training
from shiplag.ml.candidates import BALANCED, Regression, Tree
from shiplag.ml.features import (
    FeatureColumns,
    FeatureSpace,
    describe_fill_values,
    impute,
    filter_labelled,
)
from shiplag.ml.scoring import best_model, with_predictions
from shiplag.operators import mart
from shiplag.operators.merging import keep_latest
from shiplag.operators.ordering import (
    ROW_IDX,
    expanding_folds,
    with_time_index,
    with_fold_roles,
)
from shiplag.plans.intake import audit_history, run_intake
from shiplag.plans.score import score_file
from shiplag.plans.update import run_update
from shiplag.plans.version_logs import version_history
from shiplag.plans.versions import refit, register_version
from shiplag.plans.workspace import Workspace
from shiplag.queries.batches import clean_batch, get_latest_batch_no
from shiplag.runtime import checkpoint, new_scratch_dir
from shiplag.schemas import (
    BATCH_NO,
    DELIVERY_TIME,
    LABEL,
    ORDER_ID,
    PURCHASE_TIME,
    ROW_ID,
)
from shiplag.sources.csv import write_csv
from shiplag.sources.tables import load_exports, load_table, table_path

# Default model configurations, used when no hyperparameter search selects one.
STANDARD_TREE = Tree(max_depth=8, min_samples_leaf=10, class_weight=BALANCED)
STANDARD_REGRESSION = Regression(C=0.5, class_weight=BALANCED)


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_feed")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scoring_requests")


def _load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_registry")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the row ID, feature columns and label from the labelled records."""
    labelled_df = filter_labelled(_load_feed(spark, data_dir))
    return nan_to_null(
        labelled_df.select(ROW_ID, *FeatureColumns.of(labelled_df).names, LABEL)
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features in the scoring requests with the training medians."""
    feed_df = _load_feed(spark, data_dir)
    feature_cols = FeatureColumns(numeric=FeatureColumns.of(feed_df).numeric)
    return impute(_load_requests(spark, data_dir), feed_df, feature_cols).select(
        "request_id", *feature_cols.names
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical features in the scoring requests with the training modes."""
    feed_df = _load_feed(spark, data_dir)
    feature_cols = FeatureColumns(text=FeatureColumns.of(feed_df).text)
    return impute(_load_requests(spark, data_dir), feed_df, feature_cols).select(
        "request_id", *feature_cols.names
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each categorical feature for each scoring request."""
    feed_df = _load_feed(spark, data_dir)
    feature_space = FeatureSpace.fit(
        feed_df, FeatureColumns(text=FeatureColumns.of(feed_df).text)
    )
    return feature_space.one_hot(_load_requests(spark, data_dir), ["request_id"])


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a feature space, then use it to encode the scoring requests as named features."""
    path = new_scratch_dir(spark, "feature-space")
    FeatureSpace.fit(_load_feed(spark, data_dir)).save(path)
    return FeatureSpace.load(spark, path).encode(
        _load_requests(spark, data_dir), ["request_id"]
    )


def _assign_folds(rows: DataFrame) -> DataFrame:
    indexed_df = with_time_index(rows, [ROW_ID])
    return with_fold_roles(indexed_df, expanding_folds(indexed_df.count()))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled records to the train and test splits of four expanding-window folds."""
    labelled_df = filter_labelled(_load_feed(spark, data_dir)).select(
        ROW_ID, PURCHASE_TIME
    )
    return _assign_folds(labelled_df).select("fold_no", ROW_ID, ROW_IDX, "fold_role")


def fold_preprocessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation values and encoded widths fitted on each fold's training split."""
    labelled_df = filter_labelled(_load_feed(spark, data_dir))
    feature_cols = FeatureColumns.of(labelled_df)
    folds_df = _assign_folds(
        labelled_df.select(ROW_ID, PURCHASE_TIME, *feature_cols.names)
    )
    return describe_fill_values(
        folds_df.filter(F.col("fold_role") == "train"), feature_cols, ["fold_no"]
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give both classes the same total weight."""
    return training.balanced_weights(_load_feed(spark, data_dir)).select(
        ROW_ID, LABEL, "weight"
    )


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced decision tree to predict long deliveries and return its nodes."""
    with training.training_set(_load_feed(spark, data_dir)) as training_data:
        return training.grow_tree(training_data, STANDARD_TREE).node_table()


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced logistic regression to predict long deliveries and return its coefficients."""
    with training.training_set(_load_feed(spark, data_dir)) as training_data:
        return training.fit(training_data, STANDARD_REGRESSION).coefficient_table(spark)


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all 30 default candidates on four time-ordered folds."""
    return (
        search.GridSearch(_load_feed(spark, data_dir))
        .fold_scores()
        .drop("model_params", "false_neg", "true_neg")
    )


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate from each recorded hyperparameter search."""
    return selection.select_best_candidate(
        load_table(spark, data_dir, "fold_results"), ["search_id"]
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the best saved model on each labelled batch."""
    version, model = best_model(_load_registry(spark, data_dir))
    metrics_df = evaluation.evaluate(_load_feed(spark, data_dir), [model], [BATCH_NO])
    return metrics_df.withColumnRenamed("model_no", "model_version").withColumn(
        "model_version", F.lit(version)
    )


def version_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the same labelled records."""
    return evaluation.version_backtest(
        _load_feed(spark, data_dir), _load_registry(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each saved model by importance."""
    return evaluation.feature_importance(_load_registry(spark, data_dir))


def score_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score undelivered orders with a logistic regression trained on delivered orders."""
    delivered_df = checkpoint(
        mart.build_order_mart(load_exports(spark, data_dir, markers=True))
    )
    with training.training_set(delivered_df) as training_data:
        model = training.fit(training_data, STANDARD_REGRESSION)
    exports = load_exports(spark, data_dir)
    open_orders_df = mart.assemble_orders(
        exports.shop_orders.filter(F.col(DELIVERY_TIME).isNull()), exports
    )
    return with_predictions(open_orders_df, {"predict": model}).select(
        ORDER_ID, "order_status", "predict"
    )


def score_cleaned_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned batches to CSV, including labels and fractional imputed values, and score the file."""
    output_dir = new_scratch_dir(spark, "cleaned-scores")
    write_csv(clean_batch(spark, data_dir), f"{output_dir}/cleaned_batches.csv")
    return score_file(
        spark,
        f"{output_dir}/cleaned_batches.csv",
        table_path(data_dir, "model_registry"),
        output_dir,
    ).rows


def _continue_main_deployment(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark, new_scratch_dir(spark, "deployment"))
    workspace.import_registry(_load_registry(spark, data_dir))
    return workspace


def train_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the latest search's best candidate on the accumulated orders and register it as the next version."""
    workspace = _continue_main_deployment(spark, data_dir)
    fold_results_df = load_table(spark, data_dir, "fold_results")
    (latest_search_id,) = fold_results_df.agg(F.max("search_id")).first()
    best_candidate = selection.Winner.of(
        fold_results_df.filter(F.col("search_id") == latest_search_id)
    )
    accumulated_df = checkpoint(keep_latest(clean_batch(spark, data_dir)))
    register_version(
        workspace,
        get_latest_batch_no(accumulated_df),
        refit(accumulated_df, best_candidate),
    )
    return version_history(workspace).select(
        "model_version",
        "model_type",
        "model_params",
        "validation_f1",
        "training_rows",
        "positive_share",
        "feature_count",
        "training_counts.*",
        "training_metrics.*",
    )


def incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all earlier batches into a deployment, then run an end-to-end update on the latest batch."""
    workspace = _continue_main_deployment(spark, data_dir)
    feed_df = _load_feed(spark, data_dir)
    run_intake(
        workspace, feed_df.filter(F.col(BATCH_NO) < get_latest_batch_no(feed_df))
    )
    run_update(workspace, feed_df)
    return (
        version_history(workspace)
        .join(audit_history(workspace), BATCH_NO)
        .select(
            BATCH_NO,
            "rows_after_cleaning",
            "training_rows",
            "feature_count",
            "model_version",
            "candidate_no",
            "model_type",
            "validation_f1",
            "training_f1",
            "previous_best_f1",
            "metric_drop",
            "is_model_drift",
            "best_version",
        )
    )
