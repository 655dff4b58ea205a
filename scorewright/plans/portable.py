"""Export a build as one Spark ML pipeline, usable from any Spark language without this library.

``PipelineModel.load(path).transform(raw_df)`` adds the ``features`` vector and, for each model,
the columns ``<model_type>_probability`` and ``<model_type>_prediction``. Spark computes only the
columns selected downstream. All stages are built into Spark.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import SparkSession

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.functions import sql
from scorewright.models import spark_models
from scorewright.operators.columns import NUMERIC
from scorewright.operators.preparation import FittedPreprocessor
from scorewright.plans.runs import BuildResult


def export_models(result: BuildResult, output: str) -> str:
    """Export all models in a build except the deep network, and return the pipeline path.

    Overwrites ``<output>/pipeline``. Spark ML indexers hold all their categories in memory, so
    features whose cardinality is too high to broadcast are rejected; exclude them from the build.
    """
    spark, bundle = result.spark, result.bundle
    model_types = [name for name in bundle.models if name in spark_models.MODEL_CLASSES]
    if not model_types:
        raise InputError("the build has no model that Spark ML can hold")
    stages = _build_preprocessing_stages(
        spark, bundle.model(model_types[0]).preparation
    )
    load_tasks = [
        partial(spark_models.load, f"{result.folder}/spark_models", name)
        for name in model_types
    ]
    for name, model in zip(model_types, runtime.run_concurrently(spark, load_tasks)):
        stages += _build_scoring_stages(
            model, f"{name}_probability", f"{name}_prediction"
        )
    return spark_models.save(spark, PipelineModel(stages), output, "pipeline")


def _build_preprocessing_stages(
    spark: SparkSession, preprocessor: FittedPreprocessor
) -> list[Transformer]:
    """Build the stages that impute, index, scale and assemble the features.

    Scaling uses SQL division to match the rounding in training, so no value crosses a threshold.
    """
    lookup_sizes = {
        feature.name: feature.lookup_bytes for feature in preprocessor.features
    }
    if sum(lookup_sizes.values()) > runtime.broadcast_bytes(spark):
        raise InputError(
            f"{max(lookup_sizes, key=lookup_sizes.get)} has too many labels to export"
        )
    categories = {}
    for row in sorted(
        preprocessor.labels(spark).collect(), key=lambda row: row.category_index
    ):
        categories.setdefault(row.variable, []).append(row.category)

    input_exprs, indexers, scaled_exprs = [], [], []
    for i, feature in enumerate(preprocessor.features):
        column, value = sql.quoted(feature.name), "0D"
        if feature.role == NUMERIC:
            value = f"coalesce(nanvl(double({column}), NULL), {sql.double(preprocessor.fill_value)})"
        elif feature.label_count:
            input_exprs.append(f"{column} AS __label{i}")
            col_names = f"__label{i}", (value := f"__index{i}")
            indexers.append(
                StringIndexerModel.from_labels(
                    categories[feature.name], *col_names, "keep"
                )
            )
        scaled_exprs.append(f"{feature.scaled(value)} + 0D AS __slot{i}")
    col_names = [f"__slot{i}" for i in range(len(scaled_exprs))]
    indexer_cols = [
        name
        for indexer in indexers
        for name in (indexer.getInputCol(), indexer.getOutputCol())
    ]
    return [
        _build_select_transformer("*", *input_exprs),
        *indexers,
        _build_select_transformer("*", *scaled_exprs),
        VectorAssembler(inputCols=col_names, outputCol="features"),
        _build_select_transformer(f"* EXCEPT ({', '.join(col_names + indexer_cols)})"),
    ]


def _build_scoring_stages(
    model: Transformer, probability_col: str, prediction_col: str
) -> list[Transformer]:
    """Build the stages that add a model's probability and prediction columns.

    Regression trees predict the score directly, so both columns are derived from that score.
    """
    if spark_models.has_probability_column(model):
        model.setRawPredictionCol("")
        return [
            model.setProbabilityCol(probability_col).setPredictionCol(prediction_col)
        ]
    return [
        model.setPredictionCol("__score"),
        _build_select_transformer(
            "*", "1 - __score AS __rest", f"double(__score > 0.5) AS {prediction_col}"
        ),
        VectorAssembler(inputCols=["__rest", "__score"], outputCol=probability_col),
        _build_select_transformer("* EXCEPT (__rest, __score)"),
    ]


def _build_select_transformer(*columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT {', '.join(columns)} FROM __THIS__")
