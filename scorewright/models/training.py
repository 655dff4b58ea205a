"""Train the six model types and convert each trained model to plain trees or layers.

Decision trees and random forests are trained as regressors on the 0/1 label. The label variance is
half the Gini impurity, so the splits match Gini splits and each leaf predicts its positive rate.
MLlib's classification trees would merge sibling leaves that predict the same class, which discards
most of the ranking when positives are rare.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from scorewright import runtime
from scorewright.config import MODEL_TYPES, SEED, require_known
from scorewright.models import spark_models
from scorewright.models.deep import DeepSettings, train_network
from scorewright.models.examples import Examples
from scorewright.models.perceptron import fit_in_blocks
from scorewright.models.spark_models import Classifier

# Shared by all tree models. The minimum gain prevents splits on floating-point rounding noise.
TREE_PARAMS = {"maxDepth": 5, "minInfoGain": 1e-12}


def train(
    model_type: str, examples: Examples, seed: int = SEED, folder: str | None = None
) -> Classifier:
    """Train a model of one of the ``MODEL_TYPES``.

    If ``folder`` is given, all but the deep network are also saved there in Spark ML format.
    """
    require_known("model type", [model_type], MODEL_TYPES)
    if model_type not in spark_models.MODEL_CLASSES:
        return train_network(
            examples.rows, len(examples.features), DeepSettings(seed=seed)
        ).network
    spark = examples.rows.sparkSession
    model = fit(model_type, examples, seed)
    with runtime.ScratchDirectory(spark, "model") as scratch:
        path = spark_models.save(spark, model, folder or scratch.path(), model_type)
        return spark_models.as_classifier(spark, model, path)


def fit(model_type: str, examples: Examples, seed: int = SEED) -> Model:
    """Fit one of the five model types that Spark ML supports.

    A perceptron is fitted in blocks when there are enough rows to justify the Python task overhead.
    """
    require_known("model type", [model_type], list(spark_models.MODEL_CLASSES))
    estimator = _create_estimator(model_type, len(examples.features), seed)
    is_large = examples.count > runtime.get_skew_threshold(examples.rows.sparkSession)
    if model_type == "neuralNetwork" and is_large:
        return fit_in_blocks(estimator, examples)
    return estimator.fit(examples.for_mllib())


def random_forest(n_trees: int, seed: int) -> RandomForestRegressor:
    """Create a random forest that considers ``sqrt(n_features)`` features at each split."""
    return RandomForestRegressor(
        numTrees=n_trees, featureSubsetStrategy="sqrt", seed=seed, **TREE_PARAMS
    )


def _create_estimator(model_type: str, n_features: int, seed: int) -> Estimator:
    match model_type:
        case "logistic":
            return LogisticRegression(maxIter=10, family="binomial")
        case "randomForest":
            return random_forest(10, seed)
        case "gradientBoosting":
            return GBTClassifier(maxIter=10, stepSize=0.1, seed=seed, **TREE_PARAMS)
        case "decisionTree":
            return DecisionTreeRegressor(seed=seed, **TREE_PARAMS)
    layers = [n_features, 3 * n_features, 2 * n_features, 2]
    return MultilayerPerceptronClassifier(
        layers=layers, maxIter=100, blockSize=512, seed=seed
    )
