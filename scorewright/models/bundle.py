"""Model bundles: all artifacts needed to score raw rows, stored in one relocatable directory.

::

    published/<number>.json                the latest record points to the active version
    versions/<id>/manifest.json            champion, models and build metadata
        models/<model_type>.json           trees or layers
        preparations/<n>/preparation.json  feature order, short category lists, fill value, scales
        preparations/<n>/labels/           Parquet table of the long category lists

A version directory can also be loaded directly, for example to roll back.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.config import MODEL_TYPES, require_known
from scorewright.errors import InputError
from scorewright.functions import sql
from scorewright.functions.scores import predicted_class
from scorewright.models.networks import Layer, Network
from scorewright.models.spark_models import Classifier
from scorewright.models.trees import Node, Tree, TreeEnsemble
from scorewright.operators.preparation import (
    MAX_LISTED_LABEL_BYTES,
    MAX_LISTED_LABELS,
    FeatureSpec,
    FittedPreprocessor,
)
from scorewright.sources import storage
from scorewright.sources.tables import lowercase_columns


@dataclass(frozen=True)
class Model:
    """A classifier and the fitted preprocessor that builds its feature vector."""

    preparation: FittedPreprocessor
    classifier: Classifier


@dataclass(frozen=True)
class Bundle:
    """Models keyed by type, the champion model's type, and free-form build metadata."""

    models: Mapping[str, Model]
    champion: str
    details: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_known("model type", self.models, MODEL_TYPES)
        require_known("champion", [self.champion], list(self.models))

    def model(self, model_type: str) -> Model:
        """Return the model of the given type, raising an error if it is not in the bundle."""
        require_known("model", [model_type], list(self.models))
        return self.models[model_type]

    def feature_names(self, model_types: Sequence[str] | None = None) -> list[str]:
        """Return the input columns of the given models, defaulting to the champion."""
        preprocessors = self._preparations(model_types or [self.champion])
        return list(
            dict.fromkeys(
                name for preprocessor in preprocessors for name in preprocessor.names
            )
        )

    def score(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str | Column] = (),
        model_types: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return ``passthrough_cols`` plus ``model_type``, ``score`` and ``prediction``.

        The result has one row per input row and requested model; by default only the champion is
        used. The input is scanned once, and models with the same preprocessor share its output.
        """
        model_types = list(dict.fromkeys(model_types or [self.champion]))
        df = lowercase_columns(df)
        preprocessors = self._preparations(model_types)
        for index, preprocessor in enumerate(preprocessors):
            df = preprocessor.with_vector(df, f"__vector{index}")

        def build_score_column(model: Model) -> Column:
            return model.classifier.score(
                f"__vector{preprocessors.index(model.preparation)}"
            )

        scores = {
            f"__{name}": build_score_column(self.models[name]) for name in model_types
        }
        stack_args = ", ".join(f"'{name}', __{name}" for name in model_types)
        scored = (
            df.select(
                *sql.columns(passthrough_cols),
                *[score.alias(c) for c, score in scores.items()],
            )
            .selectExpr(
                "*", f"stack({len(scores)}, {stack_args}) AS (model_type, score)"
            )
            .drop(*scores)
        )
        return scored.withColumn("prediction", predicted_class("score"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new version and publish it atomically. Readers see the previous one until then."""
        version = uuid.uuid4().hex
        self._write(spark, f"{path}/versions/{version}")
        storage.Journal(spark, f"{path}/published").append({"version": version})

    @staticmethod
    def is_published(spark: SparkSession, path: str) -> bool:
        """Return whether a bundle has been published at ``path``."""
        return storage.Journal(spark, f"{path}/published").latest() is not None

    def _write(self, spark: SparkSession, path: str) -> None:
        preprocessors = self._preparations(list(self.models))
        for index, preprocessor in enumerate(preprocessors):
            preprocessor.save(spark, f"{path}/preparations/{index}")
        for name, model in self.models.items():
            storage.write_json(
                spark, f"{path}/models/{name}.json", asdict(model.classifier)
            )
        preprocessor_indices = {
            name: preprocessors.index(m.preparation) for name, m in self.models.items()
        }
        manifest = {
            "champion": self.champion,
            "preparation_of": preprocessor_indices,
            "details": self.details,
        }
        storage.write_json(spark, f"{path}/manifest.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bundle:
        """Load a saved bundle, or a Parquet model table with the schema described in ``from_table``."""
        if published := storage.Journal(spark, f"{path}/published").latest():
            path = f"{path}/versions/{published['version']}"
        if not storage.is_file(spark, f"{path}/manifest.json"):
            try:
                return cls.from_table(spark.read.parquet(path))
            except AnalysisException as error:
                raise InputError(
                    f"{path} holds neither a bundle nor a table of models"
                ) from error
        manifest = storage.read_json(spark, f"{path}/manifest.json")
        preprocessor_indices = manifest["preparation_of"]
        preprocessors = {
            index: FittedPreprocessor.load(spark, f"{path}/preparations/{index}")
            for index in set(preprocessor_indices.values())
        }
        models = {}
        for name, index in preprocessor_indices.items():
            record = storage.read_json(spark, f"{path}/models/{name}.json")
            models[name] = Model(
                preprocessors[index], _classifier_from_record(name, record)
            )
        return cls(models, manifest["champion"], manifest["details"])

    @classmethod
    def from_table(cls, table: DataFrame) -> Bundle:
        """Build a bundle from a table with one row per model.

        The columns are ``model_type``, ``is_champion``, ``fill_value``, ``inputs`` (``variable``,
        ``categories`` and ``std`` for each feature), ``layers`` and ``trees``. One of the last two
        is empty and the other holds the fields of ``Layer`` or ``Tree``. Long category lists are
        stored in a dictionary table instead of being collected to the driver.
        """
        models, champions = {}, []
        model_specs = table.withColumn("inputs", F.transform("inputs", _as_feature))
        for row in runtime.collect_settings(
            model_specs, "saved models", len(MODEL_TYPES)
        ):
            features, dictionary = (
                tuple(FeatureSpec(*spec) for spec in row.inputs),
                None,
            )
            if any(feature.in_dictionary for feature in features):
                dictionary = _build_category_dictionary(
                    table.filter(F.col("model_type") == row.model_type)
                )
            preprocessor = FittedPreprocessor(features, row.fill_value, dictionary)
            classifier = _classifier_from_record(
                row.model_type, row.asDict(recursive=True)
            )
            models[row.model_type] = Model(preprocessor, classifier)
            champions += [row.model_type] if row.is_champion else []
        if len(champions) != 1:
            raise InputError(
                f"expected one champion among the saved models, found {champions}"
            )
        return cls(models, champions[0])

    def _preparations(self, model_types: Sequence[str]) -> list[FittedPreprocessor]:
        return list(dict.fromkeys(self.model(name).preparation for name in model_types))


def _as_feature(slot: Column) -> Column:
    """Build a struct of ``FeatureSpec`` fields. Long category lists keep only their count and size."""
    num_categories = F.array_size(slot.categories)
    size_bytes = F.octet_length(F.array_join(slot.categories, ""))
    is_long = (num_categories > MAX_LISTED_LABELS) | (
        size_bytes > MAX_LISTED_LABELS * MAX_LISTED_LABEL_BYTES
    )
    inline_labels = F.when(~is_long, slot.categories)
    label_bytes = F.when(is_long, size_bytes).otherwise(0)
    return F.struct(
        F.lower(slot.variable), num_categories, inline_labels, label_bytes, slot.std
    )


def _build_category_dictionary(model_df: DataFrame) -> DataFrame:
    categories = model_df.selectExpr("inline(inputs)").selectExpr(
        "lower(variable) AS variable", "posexplode(categories) AS (position, category)"
    )
    first_position = F.min("position").cast("bigint").alias("category_index")
    return runtime.materialize(
        categories.groupBy("variable", "category").agg(first_position)
    )


def _classifier_from_record(model_type: str, record: dict) -> Classifier:
    if record.get("layers"):
        return Network(tuple(Layer(**layer) for layer in record["layers"]))
    trees = (
        Tree(tree["weight"], tuple(Node(**node) for node in tree["nodes"]))
        for tree in record["trees"]
    )
    return TreeEnsemble(tuple(trees), boosted=model_type == "gradientBoosting")
