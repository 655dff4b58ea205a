"""Feature preprocessing: index labels, impute missing values and scale by standard deviation.

A fitted preprocessor's driver-side state is bounded by the number of columns. Short label lists
are inlined in the query. Longer ones stay in a lookup table, because free text and identifiers
can have one distinct label per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.functions import sql, values
from scorewright.operators.columns import (
    CATEGORICAL,
    NUMERIC,
    require_columns,
    type_role,
)
from scorewright.operators.labels import label_dictionary
from scorewright.operators.lookup import lookup, salted_join
from scorewright.sources import storage
from scorewright.sources.tables import create_small_dataframe, write_table

MAX_LISTED_LABELS = 64
MAX_LISTED_LABEL_BYTES = 256
_LOOKUP_BYTES_PER_LABEL = 64
_LABEL_SCHEMA = "variable string, category string, category_index bigint"


@dataclass(frozen=True)
class FeatureSpec:
    """Encoding and scaling parameters for one slot of the feature vector.

    ``label_count`` is None for numeric features. For string features, ``categories`` lists the
    labels in index order, or is None if they are stored in the preprocessor's dictionary, where
    they occupy ``label_bytes``. Null and unseen labels map to the index ``label_count``. Values
    are divided by ``std``, or set to 0 if ``std`` is 0.
    """

    name: str
    label_count: int | None = None
    categories: tuple[str, ...] | None = None
    label_bytes: int = 0
    std: float = 1.0

    def __post_init__(self) -> None:
        if self.categories is not None:
            object.__setattr__(self, "categories", tuple(self.categories))
            object.__setattr__(self, "label_count", len(self.categories))

    @property
    def role(self) -> str:
        """The feature's role: ``numeric`` or ``categorical``."""
        return NUMERIC if self.label_count is None else CATEGORICAL

    @property
    def in_dictionary(self) -> bool:
        """Whether the labels must be looked up in the dictionary table."""
        return self.role == CATEGORICAL and self.categories is None

    @property
    def lookup_bytes(self) -> int:
        """The estimated in-memory size of the label lookup table, in bytes."""
        return self.label_bytes + _LOOKUP_BYTES_PER_LABEL * (self.label_count or 0)

    def scaled(self, expr: str) -> str:
        """Return SQL that divides ``expr`` by this feature's standard deviation."""
        if self.std == 1:
            return expr
        return f"{expr} / {sql.double(self.std)}" if self.std else "0D"


@dataclass(frozen=True)
class FittedPreprocessor:
    """A fitted transformation from raw rows to feature vectors. Applying it never refits."""

    features: tuple[FeatureSpec, ...]
    fill_value: float = 0.0
    dictionary: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, feature_names: Sequence[str], fill_value: float = 0.0
    ) -> FittedPreprocessor:
        """Fit label indexes for the string features in ``feature_names``. Does not fit scaling."""
        require_columns(df.columns, feature_names, "the table")
        categorical_cols = [
            name
            for name in feature_names
            if type_role(df.schema[name].dataType) == CATEGORICAL
        ]
        features = {name: FeatureSpec(name) for name in feature_names}
        dictionary_df = None
        if categorical_cols:
            dictionary_df = runtime.materialize(
                label_dictionary(df, categorical_cols).drop("frequency")
            )
            features |= {
                name: FeatureSpec(name, categories=()) for name in categorical_cols
            }
            features |= {
                feature.name: feature
                for feature in _build_categorical_specs(dictionary_df)
            }
        return cls(tuple(features.values()), fill_value, dictionary_df)

    @property
    def names(self) -> list[str]:
        """The feature column names in vector order."""
        return [feature.name for feature in self.features]

    def select(self, feature_names: Sequence[str]) -> FittedPreprocessor:
        """Return a copy with only the given features, in the given order."""
        features_by_name = {feature.name: feature for feature in self.features}
        return replace(
            self, features=tuple(features_by_name[name] for name in feature_names)
        )

    def scaled_by(self, std_devs: Sequence[float]) -> FittedPreprocessor:
        """Return a copy that scales by the given standard deviations, one per feature."""
        pairs = zip(self.features, std_devs, strict=True)
        return replace(
            self, features=tuple(replace(feature, std=std) for feature, std in pairs)
        )

    def scaled_on(self, df: DataFrame) -> FittedPreprocessor:
        """Return a copy that scales each feature of ``df`` to unit sample standard deviation."""
        unscaled = self.scaled_by([1.0] * len(self.features))
        return self.scaled_by(
            compute_feature_moments(unscaled.vectors(df), len(self.features)).deviations
        )

    def check(self, df: DataFrame, source_name: str = "the table") -> None:
        """Validate that ``df`` has every feature column, with a type matching its fitted role."""
        require_columns(df.columns, self.names, source_name)
        for feature in self.features:
            actual_type = df.schema[feature.name].dataType
            if type_role(actual_type) != feature.role:
                raise InputError(
                    f"{feature.name} was fitted as {feature.role}, "
                    f"but {source_name} holds it as {actual_type.simpleString()}"
                )

    def vectors(
        self, df: DataFrame, passthrough_cols: Sequence[str | Column] = ()
    ) -> DataFrame:
        """Return ``passthrough_cols`` and the preprocessed values as the array ``features``."""
        transformed_df = self.with_vector(df, "__vector")
        return transformed_df.select(
            *sql.columns(passthrough_cols), F.col("__vector").alias("features")
        )

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Append the preprocessed values to ``df`` as the array column ``output_col``."""
        joined_df, feature_exprs = self._slots(df, output_col)
        return joined_df.selectExpr(
            "*",
            f"{sql.without_codegen(sql.array(feature_exprs, 'DOUBLE'))} AS {output_col}",
        )

    def columns(self, df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
        """Return ``passthrough_cols`` and each preprocessed feature under its original name."""
        joined_df, feature_exprs = self._slots(df, "__index")
        feature_exprs[:1] = map(sql.without_codegen, feature_exprs[:1])
        aliased_exprs = [
            f"{expr} AS {sql.quoted(name)}"
            for expr, name in zip(feature_exprs, self.names)
        ]
        return joined_df.selectExpr(*sql.columns(passthrough_cols), *aliased_exprs)

    def labels(self, spark: SparkSession) -> DataFrame:
        """Return one row per string feature and label, with its index. Supports any cardinality."""
        records = [
            (feature.name, category, index)
            for feature in self.features
            for index, category in enumerate(feature.categories or ())
        ]
        inline_df = create_small_dataframe(spark, records, _LABEL_SCHEMA)
        dictionary_df = self._needed_dictionary()
        return (
            inline_df if dictionary_df is None else inline_df.unionByName(dictionary_df)
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its slot, label array, fill value and standard deviation.

        Intended for manual inspection. Each feature's labels must fit in a single row, a limit
        that does not affect ``labels`` or fitting, saving and applying the preprocessor.
        """
        records = [
            (
                f.name,
                slot,
                f.categories,
                self.fill_value if f.role == NUMERIC else None,
                f.std,
            )
            for slot, f in enumerate(self.features)
        ]
        schema = "variable string, slot int, categories array<string>, fill_value double, std double"
        summary_df = create_small_dataframe(spark, records, schema)
        dictionary_df = self._needed_dictionary()
        if dictionary_df is None:
            return summary_df
        sorted_labels_expr = "sort_array(collect_list(struct(category_index, category))).category AS stored"
        stored_labels_df = dictionary_df.groupBy("variable").agg(
            F.expr(sorted_labels_expr)
        )
        return (
            summary_df.join(stored_labels_df.hint("merge"), "variable", "left")
            .withColumn("categories", F.coalesce("categories", "stored"))
            .drop("stored")
        )

    def save(
        self, spark: SparkSession, path: str, metadata: dict | None = None
    ) -> None:
        """Save to ``path`` with ``metadata`` such as the source, overwriting any previous save."""
        manifest_path = f"{path}/preparation.json"
        dictionary_df = self._needed_dictionary()
        if dictionary_df is not None:
            if dictionary_df.inputFiles():
                # A loaded dictionary may read from the files that are about to be overwritten.
                dictionary_df = runtime.materialize(dictionary_df)
            storage.mark_unfinished(spark, manifest_path)
            write_table(dictionary_df, f"{path}/labels")
        features = [asdict(feature) for feature in self.features]
        manifest = {
            "features": features,
            "fill_value": self.fill_value,
            "details": metadata or {},
        }
        storage.write_json(spark, manifest_path, manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedPreprocessor:
        """Load a saved preprocessor. Only files under ``path`` are read."""
        manifest = storage.read_json(spark, f"{path}/preparation.json")
        features = tuple(FeatureSpec(**entry) for entry in manifest["features"])
        dictionary_df = None
        if any(feature.in_dictionary for feature in features):
            dictionary_df = spark.read.schema(_LABEL_SCHEMA).parquet(f"{path}/labels")
        return cls(features, manifest["fill_value"], dictionary_df)

    def _slots(self, df: DataFrame, prefix: str) -> tuple[DataFrame, list[str]]:
        """Return ``df`` joined to the dictionary where needed, and one SQL expression per feature."""
        self.check(df)
        features_by_index_col, feature_exprs = {}, []
        for position, feature in enumerate(self.features):
            if feature.in_dictionary:
                features_by_index_col[f"{prefix}_{position}"] = feature
                expr = f"double(coalesce({prefix}_{position}, {feature.label_count}))"
            elif feature.role == CATEGORICAL:
                expr = _inline_index_sql(feature)
            else:
                expr = values.filled(df.schema[feature.name], self.fill_value)
            feature_exprs.append(feature.scaled(expr))
        return self._join_indexes(df, features_by_index_col), feature_exprs

    def _join_indexes(
        self, df: DataFrame, features_by_index_col: Mapping[str, FeatureSpec]
    ) -> DataFrame:
        """Add a label index column for each given feature, shuffling the full rows at most once.

        If several dictionaries are too large to broadcast, they are joined to the distinct
        label combinations, and that narrow table is joined back to ``df``.
        """
        broadcast_threshold = runtime.broadcast_bytes(df.sparkSession)
        joined_df = df
        large_features = {
            index_col: f
            for index_col, f in features_by_index_col.items()
            if f.lookup_bytes > broadcast_threshold
        }
        if len(large_features) > 1:
            join_key = F.struct(
                *sql.columns({f.name: f for f in large_features.values()})
            ).alias("__labels")
            indexed_df = combinations_df = (
                df.select(join_key).distinct().select("*", "__labels.*")
            )
            for index_col, feature in large_features.items():
                indexed_df = self._join_index(
                    indexed_df, combinations_df, feature, index_col
                )
            lookup_df = indexed_df.select("__labels", *large_features)
            key_counts_df = df.groupBy(join_key).count()
            joined_df = salted_join(
                df.select("*", join_key), lookup_df, ["__labels"], key_counts_df, "left"
            )
        for index_col, feature in features_by_index_col.items():
            if index_col not in joined_df.columns:
                joined_df = self._join_index(joined_df, df, feature, index_col)
        return joined_df.drop("__labels")

    def _needed_dictionary(self) -> DataFrame | None:
        feature_names = [
            feature.name for feature in self.features if feature.in_dictionary
        ]
        return (
            self.dictionary.filter(F.col("variable").isin(feature_names))
            if feature_names
            else None
        )

    def _join_index(
        self,
        joined_df: DataFrame,
        source_df: DataFrame,
        feature: FeatureSpec,
        index_col: str,
    ) -> DataFrame:
        label_expr = f"{sql.quoted(feature.name)} AS __label"
        lookup_df = self.dictionary.filter(
            F.col("variable") == feature.name
        ).selectExpr("category AS __label", f"category_index AS {index_col}")
        keyed_df = joined_df.selectExpr("*", label_expr)
        key_source_df = source_df.selectExpr(label_expr)
        return lookup(
            keyed_df, lookup_df, ["__label"], feature.lookup_bytes, key_source_df
        ).drop("__label")


class FeatureMoments(NamedTuple):
    """The mean and sample standard deviation of each feature."""

    means: list[float]
    deviations: list[float]


def compute_feature_moments(vectors_df: DataFrame, num_features: int) -> FeatureMoments:
    """Compute moments of the ``features`` array column. Constant features get a std of exactly 0."""
    summary = Summarizer.metrics("mean", "std", "min", "max").summary(
        array_to_vector("features")
    )
    # Summarizer cannot handle empty input, so group by a constant to get no rows in that case.
    for _, stats in (
        vectors_df.groupBy(F.lit(True)).agg(summary).collect() if num_features else []
    ):
        non_constant_mask = stats.min.toArray() < stats.max.toArray()
        return FeatureMoments(
            stats.mean.tolist(), (stats.std.toArray() * non_constant_mask).tolist()
        )
    return FeatureMoments([0.0] * num_features, [0.0] * num_features)


def _build_categorical_specs(dictionary_df: DataFrame) -> list[FeatureSpec]:
    """Build specs with label counts and byte sizes, collecting label lists small enough to inline."""
    inline_condition = (
        f"category_index < {MAX_LISTED_LABELS}"
        f" AND octet_length(category) <= {MAX_LISTED_LABEL_BYTES}"
    )
    inline_labels_expr = (
        f"collect_list(IF({inline_condition}, struct(category_index, category), NULL))"
    )
    summary_df = dictionary_df.groupBy("variable").agg(
        F.count("*"),
        F.sum(F.octet_length("category")),
        F.expr(f"sort_array({inline_labels_expr}).category"),
    )
    return [
        FeatureSpec(
            name,
            label_count,
            categories if len(categories) == label_count else None,
            label_bytes,
        )
        for name, label_count, label_bytes, categories in summary_df.collect()
    ]


def _inline_index_sql(feature: FeatureSpec) -> str:
    """Build label index SQL. Positions are 1-based; 0 (null or unseen) wraps to the last index."""
    position = f"array_position({sql.string_array(feature.categories)}, {sql.quoted(feature.name)})"
    return f"double(pmod(coalesce({position}, 0) - 1, {feature.label_count + 1}))"
