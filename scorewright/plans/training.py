"""Jobs that train the specified models on all features, without model selection."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.config import SEED, Roles
from scorewright.functions import sql
from scorewright.models import spark_models
from scorewright.models.bundle import Bundle, Model
from scorewright.models.examples import Examples, cached_examples
from scorewright.models.training import fit, train
from scorewright.operators.preparation import (
    FeatureSpec,
    FittedPreprocessor,
    compute_feature_moments,
)
from scorewright.operators.targets import labelled
from scorewright.plans.preparation import fit_preprocessor
from scorewright.sources.prepared import PreparedFiles

# Logistic regression is independent of row order, and the deep network partitions its own input.
_PARTITION_INVARIANT_MODELS = ("logistic", "deepNetwork")


def cache_table_examples(
    df: DataFrame,
    preprocessor: FittedPreprocessor,
    target: str,
    repartition: bool = True,
) -> AbstractContextManager[Examples]:
    """Return a context manager that caches a raw table's labelled rows as training examples."""
    df = labelled(df, target)
    vectors_df = labelled_vectors(df, preprocessor, target)
    return cached_examples(vectors_df, df.count(), preprocessor.features, repartition)


def labelled_vectors(
    df: DataFrame, preprocessor: FittedPreprocessor, target: str
) -> DataFrame:
    """Return ``label`` and ``features`` columns. Assumes every input row is labelled."""
    return preprocessor.vectors(df, [F.col(sql.quoted(target)).alias("label")])


def cache_file_examples(files: PreparedFiles) -> AbstractContextManager[Examples]:
    """Return a context manager that caches the files' labelled rows as training examples."""
    vectors_df = runtime.materialize(files.labelled_vectors())
    return cached_examples(
        vectors_df, vectors_df.count(), [FeatureSpec(name) for name in files.features]
    )


def train_model(
    df: DataFrame, roles: Roles, model_type: str, output: str, seed: int = SEED
) -> Bundle:
    """Preprocess all labelled rows, train one model on them and save it as a bundle.

    The model is also saved in native Spark ML format under ``spark_models``.
    """
    preprocessor = fit_preprocessor(df, roles)
    repartition = model_type not in _PARTITION_INVARIANT_MODELS
    with cache_table_examples(df, preprocessor, roles.target, repartition) as examples:
        moments = compute_feature_moments(examples.rows, len(examples.features))
        preprocessor = preprocessor.scaled_by(moments.deviations)
        scaled_examples = examples.narrowed_and_scaled(preprocessor.features)
        classifier = train(model_type, scaled_examples, seed, f"{output}/spark_models")
    bundle = Bundle(
        {model_type: Model(preprocessor, classifier)},
        model_type,
        build_role_metadata(roles),
    )
    bundle.save(df.sparkSession, output)
    return bundle


def build_role_metadata(roles: Roles) -> dict:
    """Build the bundle metadata that records the target and identifier columns for scoring jobs."""
    return {"target": roles.target, "identifiers": roles.id_columns}


def verify_saved_models(
    train_files: PreparedFiles,
    holdout_files: PreparedFiles,
    model_types: Sequence[str],
    output: str,
) -> DataFrame:
    """Train and save each model, then score the holdout with its original and reloaded versions."""
    spark = train_files.fields.sparkSession

    def fit_and_round_trip(examples: Examples, model_type: str) -> dict:
        model = fit(model_type, examples)
        spark_models.save(spark, model, output, model_type)
        return {"before": model, "after": spark_models.load(output, model_type)}

    with cache_file_examples(train_files) as examples:
        tasks = [
            partial(fit_and_round_trip, examples, model_type)
            for model_type in model_types
        ]
        model_versions = runtime.run_concurrently(spark, tasks)
    holdout_df = holdout_files.vectors(train_files.features)
    for model_type, models in zip(model_types, model_versions):
        for version, model in models.items():
            holdout_df = spark_models.with_score(
                model, holdout_df, f"__{model_type}_{version}"
            )
    stack_args = ", ".join(
        f"'{name}', __{name}_before, __{name}_after" for name in model_types
    )
    unpivot_sql = f"stack({len(model_types)}, {stack_args}) AS (model_type, score_before, score_after)"
    return holdout_df.selectExpr(
        *sql.columns(holdout_files.roles.key_columns), unpivot_sql
    )
