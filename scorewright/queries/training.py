"""Train individual models and fit models for interpretation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scorewright.config import MODEL_TYPES
from scorewright.models import inspection
from scorewright.plans import deep_network, features, training
from scorewright.queries.tables import ROLES, load
from scorewright.runtime import new_scratch_path
from scorewright.sources.prepared import PreparedFiles


def _train_and_score(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    dev_df = load(spark, data_dir, "subscriber_dev")
    oot1_df = load(spark, data_dir, "subscriber_oot1")
    bundle = training.train_model(
        dev_df, ROLES, model_type, new_scratch_path(spark, model_type)
    )
    return bundle.score(oot1_df, [ROLES.key, ROLES.target]).drop("model_type")


def _load_prepared_files(
    spark: SparkSession, data_dir: str, dataset: str
) -> PreparedFiles:
    return PreparedFiles.from_archive(
        load(spark, data_dir, "prepared_lines"), dataset, ROLES
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression on dev, and score the first out-of-time table."""
    return _train_and_score(spark, data_dir, "logistic")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on dev, and score the first out-of-time table."""
    return _train_and_score(spark, data_dir, "randomForest")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save gradient-boosted trees on dev, and score the first out-of-time table."""
    return _train_and_score(spark, data_dir, "gradientBoosting")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a decision tree on dev, and score the first out-of-time table."""
    return _train_and_score(spark, data_dir, "decisionTree")


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a multilayer perceptron on dev, and score the first out-of-time table."""
    return _train_and_score(spark, data_dir, "neuralNetwork")


def train_deep_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the deep network on dev, and score the first out-of-time table."""
    return _train_and_score(spark, data_dir, "deepNetwork")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write random forest feature importances for the dev table."""
    dev_df = load(spark, data_dir, "subscriber_dev")
    return features.feature_importance(
        dev_df, ROLES, new_scratch_path(spark, "importance")
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 30 features of the wide table by random forest importance."""
    roles = replace(ROLES, identifiers=(*ROLES.identifiers, "order_ref"))
    wide_df = load(spark, data_dir, "subscriber_wide")
    output_path = new_scratch_path(spark, "top-features")
    top_features_df = features.keep_top_features(wide_df, roles, output_path)
    return top_features_df.select("importance_rank", "variable", "importance")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged logistic regression coefficients for the prepared training files."""
    with training.cache_file_examples(
        _load_prepared_files(spark, data_dir, "train")
    ) as examples:
        return inspection.logistic_coefficients(examples)


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on the prepared training files and return its rules and node counts."""
    with training.cache_file_examples(
        _load_prepared_files(spark, data_dir, "train")
    ) as examples:
        return inspection.decision_tree_rules(examples)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test scores before and after a save/load round trip for five model types."""
    train_files = _load_prepared_files(spark, data_dir, "train")
    test_files = _load_prepared_files(spark, data_dir, "test")
    model_types = [
        model_type
        for model_type in MODEL_TYPES
        if model_type != deep_network.MODEL_TYPE
    ]
    scores_df = training.verify_saved_models(
        train_files, test_files, model_types, new_scratch_path(spark, "models")
    )
    return scores_df.select("model_type", "row_id", "score_before", "score_after")


def deep_network_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the deep network with early stopping on validation loss; return its learning curve."""
    train_files = _load_prepared_files(spark, data_dir, "train")
    output_path = new_scratch_path(spark, "early-stopping")
    return deep_network.train_with_early_stopping(train_files, output_path)
