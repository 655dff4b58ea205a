"""Jobs that train, validate and apply the deep network on prepared files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.config import DATASETS, Roles
from scorewright.errors import InputError
from scorewright.functions import sql
from scorewright.functions.scores import predicted_class
from scorewright.models.bundle import Bundle, Model
from scorewright.models.deep import DeepSettings, train_network
from scorewright.operators import selection
from scorewright.operators.columns import require_columns, union_tables
from scorewright.operators.preparation import FeatureSpec, FittedPreprocessor
from scorewright.plans.runs import Run
from scorewright.plans.training import build_role_metadata
from scorewright.plans.validation import validate_models
from scorewright.sources.prepared import PreparedFiles, count_lines, open_datasets
from scorewright.sources.tables import create_small_dataframe, write_table

MODEL_TYPE = "deepNetwork"

_CURVE_SCHEMA = (
    "epoch int, fit_rows bigint, holdout_rows bigint,"
    " fit_loss double, holdout_loss double, holdout_accuracy double"
)


def train_with_early_stopping(
    files: PreparedFiles, output: str, settings: DeepSettings = DeepSettings()
) -> DataFrame:
    """Train, save the last epoch's network as ``bundle`` and return the learning curve.

    Checkpoints are written to ``training``, so a rerun resumes after the last completed epoch.
    """
    bundle, curve_df = _train(files, settings, f"{output}/training")
    bundle.save(curve_df.sparkSession, f"{output}/bundle")
    return write_table(curve_df, f"{output}/reports/learning_curve")


def build_deep_network(
    spark: SparkSession,
    paths: Mapping[str, str],
    roles: Roles,
    output: str,
    oot2_reuses_oot1: bool = False,
    settings: DeepSettings = DeepSettings(),
) -> DataFrame:
    """Train on ``paths["train"]``, validate on all five datasets and save the network.

    Returns the metrics for each dataset. KS is signed and computed over quantile deciles. As in an
    automatic build, the bundle and reports replace the previous ones together in a final step.
    """
    dataset_aliases = {"oot2": "oot1"} if oot2_reuses_oot1 else {}
    required = [name for name in DATASETS if name not in dataset_aliases]
    if missing := [name for name in required if not paths.get(name)]:
        raise InputError(f"no path is given for {', '.join(missing)}")
    datasets = open_datasets(spark, {name: paths[name] for name in required}, roles)
    for name, files in datasets.items():
        require_columns(files.header, [roles.target], f"dataset {name!r}")

    run = Run(spark, output)
    num_features = len(datasets["train"].features)
    with run.stage("fit", MODEL_TYPE, features=num_features):
        bundle, curve_df = _train(datasets["train"], settings)
    passthrough_cols = [
        F.lit(MODEL_TYPE).alias("model_type"),
        F.col("dataset"),
        (F.col(sql.quoted(roles.key)) if roles.key else F.xxhash64("features")).alias(
            "row_id"
        ),
        F.col(sql.quoted(roles.target)).alias("actual"),
    ]
    vectors_df = union_tables(
        {name: files.vectors() for name, files in datasets.items()}
    )
    with (
        run.stage("validate", MODEL_TYPE, features=num_features),
        runtime.ScratchDirectory(spark, "scores") as scratch,
    ):
        scored_df = scratch.table(
            _score(bundle.model(MODEL_TYPE), vectors_df, passthrough_cols)
        )
        write_tasks = [
            partial(
                validate_models,
                scored_df,
                run.reports,
                signed=True,
                reused=dataset_aliases,
            ),
            partial(write_table, curve_df, f"{run.reports}/learning_curve"),
            partial(write_table, count_lines(datasets), f"{run.reports}/line_counts"),
        ]
        metrics_df, *_ = runtime.run_concurrently(spark, write_tasks)
        write_table(
            selection.leaderboard(metrics_df, ["model_type"]),
            f"{run.reports}/leaderboard",
        )
    run.publish(bundle)
    return metrics_df.drop("model_type")


def score_prepared_files(
    spark: SparkSession, model: Model, path: str, key: str | None, output: str
) -> DataFrame:
    """Score files of already preprocessed features and write ``scores`` and ``line_counts``."""
    roles = Roles(key=key)
    files = PreparedFiles.open(spark, path, roles)
    scored_df = _score(model, files.vectors(model.preparation.names), roles.key_columns)
    results = {"scores": scored_df, "line_counts": files.line_counts()}
    write_tasks = [
        partial(write_table, df, f"{output}/{name}") for name, df in results.items()
    ]
    return runtime.run_concurrently(spark, write_tasks)[0]


def _train(
    files: PreparedFiles, settings: DeepSettings, checkpoint_dir: str | None = None
) -> tuple[Bundle, DataFrame]:
    train_df = files.labelled_vectors()
    network, learning_curve = train_network(
        train_df, len(files.features), settings, checkpoint_dir
    )
    model = Model(FittedPreprocessor(tuple(map(FeatureSpec, files.features))), network)
    bundle = Bundle({MODEL_TYPE: model}, MODEL_TYPE, build_role_metadata(files.roles))
    return bundle, create_small_dataframe(
        train_df.sparkSession, learning_curve, _CURVE_SCHEMA
    )


def _score(
    model: Model, vectors_df: DataFrame, passthrough_cols: Sequence[str | Column]
) -> DataFrame:
    scored_df = vectors_df.select(
        *sql.columns(passthrough_cols), model.classifier.score().alias("score")
    )
    return scored_df.withColumn("prediction", predicted_class("score"))
