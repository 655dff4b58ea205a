"""Save, load and apply fitted Spark ML models, and convert them to plain trees or layers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scorewright.config import require_known
from scorewright.errors import InputError
from scorewright.functions import sql
from scorewright.models.dense_math import layer_views
from scorewright.models.networks import Layer, Network
from scorewright.models.trees import Node, Tree, TreeEnsemble
from scorewright.sources import storage

Classifier = TreeEnsemble | Network

MODEL_CLASSES = {
    "logistic": LogisticRegressionModel,
    "randomForest": RandomForestRegressionModel,
    "gradientBoosting": GBTClassificationModel,
    "decisionTree": DecisionTreeRegressionModel,
    "neuralNetwork": MultilayerPerceptronClassificationModel,
}

# Expected subdirectories of a saved Spark ML model or pipeline.
_SAVED_PARTS = {"metadata", "data", "treesMetadata", "stages"}
_NODE_SCHEMA = (
    "id int, prediction double, impurityStats array<double>, gain double, leftChild int,"
    " rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>>"
)


def save(spark: SparkSession, model: Model, folder: str, name: str) -> str:
    """Save a model or pipeline, overwriting any previous one, and return its path."""
    path = f"{folder}/{name}"
    if unexpected := set(storage.list_names(spark, path)) - _SAVED_PARTS:
        raise InputError(
            f"will not replace {path}: {min(unexpected)} is not from an earlier run"
        )
    model.write().overwrite().save(path)
    return path


def load(folder: str, model_type: str) -> Model:
    """Load the model saved in the ``model_type`` subdirectory of ``folder``."""
    require_known("model type", [model_type], list(MODEL_CLASSES))
    return MODEL_CLASSES[model_type].load(f"{folder}/{model_type}")


def has_probability_column(model: Model) -> bool:
    """Return whether the model outputs ``probability``. Regression trees use ``prediction``."""
    return model.hasParam("probabilityCol")


def with_score(model: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add Spark ML's probability of class 1 for the ``features`` array as ``output_col``."""
    vectors = df.withColumns(
        {"__array": F.col("features"), "features": array_to_vector("features")}
    )
    score = (
        vector_to_array("probability")[1]
        if has_probability_column(model)
        else F.col("prediction")
    )
    scored = model.transform(vectors).withColumn("features", F.col("__array"))
    return scored.select(*sql.columns(df.columns), score.alias(output_col))


def read_tree_nodes(spark: SparkSession, path: str) -> list[list[Row]]:
    """Read the nodes of a saved tree model, grouped by tree and sorted by node ID."""
    # Ensembles nest each node in nodeData alongside a treeID; single trees use a flat schema.
    schema = f"treeID int, nodeData struct<{_NODE_SCHEMA}>, {_NODE_SCHEMA}"
    node_rows = spark.read.schema(schema).parquet(f"{path}/data").collect()
    trees = defaultdict(list)
    for row in sorted(
        node_rows, key=lambda row: (row.treeID or 0, (row.nodeData or row).id)
    ):
        trees[row.treeID].append(row.nodeData or row)
    return list(trees.values())


def as_classifier(spark: SparkSession, model: Model, path: str) -> Classifier:
    """Convert ``model``, already saved at ``path``, to the representation used in bundles."""
    if isinstance(model, LogisticRegressionModel):
        weights = model.coefficients.toArray().tolist()
        return Network((Layer("sigmoid", [weights], [model.intercept]),))
    if isinstance(model, MultilayerPerceptronClassificationModel):
        views = layer_views(model.weights.toArray(), model.getLayers())
        layers = zip(["sigmoid"] * (len(views) - 1) + ["softmax"], views)
        return Network(
            tuple(Layer(name, w.T.tolist(), b.tolist()) for name, (w, b) in layers)
        )
    trees = [
        tuple(map(_node_from_row, nodes)) for nodes in read_tree_nodes(spark, path)
    ]
    boosted = isinstance(model, GBTClassificationModel)
    weights = model.treeWeights if boosted else [1 / len(trees)] * len(trees)
    return TreeEnsemble(tuple(map(Tree, weights, trees)), boosted)


def _node_from_row(row: Row) -> Node:
    if row.leftChild < 0:
        return Node(leaf_value=row.prediction)
    (threshold,) = row.split.leftCategoriesOrThreshold
    return Node(row.split.featureIndex, threshold, row.leftChild, row.rightChild)
