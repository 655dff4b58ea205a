"""Labelled feature vectors, partitioned and cached for iterative training."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.functions import sql
from scorewright.operators.preparation import FeatureSpec

ROWS_PER_SQUARED_TASK = 900
MAX_VALUES_PER_TASK = 16_000_000


@dataclass(frozen=True)
class Examples:
    """A DataFrame of ``label`` and ``features``, with its row count and feature specs."""

    rows: DataFrame
    count: int
    features: tuple[FeatureSpec, ...]

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [feature.name for feature in self.features]

    def narrowed_and_scaled(self, features: Sequence[FeatureSpec]) -> Examples:
        """Select ``features`` from unscaled examples and divide each by its ``std``."""
        indices = {name: index for index, name in enumerate(self.names)}
        exprs = (
            feature.scaled(f"get(features, {indices[feature.name]})")
            for feature in features
        )
        df = self.rows.withColumn(
            "features", F.expr(sql.without_codegen(sql.array(exprs, "DOUBLE")))
        )
        return Examples(df, self.count, tuple(features))

    def for_mllib(self) -> DataFrame:
        """Convert the rows to MLlib's input format, with metadata that avoids two extra scans.

        All features are treated as continuous, including indexed categories of any cardinality.
        """
        feature_attrs = {"num_attrs": len(self.features), "attrs": {}}
        return self.rows.select(
            F.col("label").alias(
                "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
            ),
            array_to_vector("features").alias(
                "features", metadata={"ml_attr": feature_attrs}
            ),
        )


def repartition_evenly(df: DataFrame, n_rows: int, n_cols: int) -> DataFrame:
    """Repartition the rows evenly, in a pseudorandom but deterministic order.

    Random forests sample per partition, so the partition count depends only on the data size, not
    on the cluster. Round-robin partitioning, unlike hash partitioning, also spreads duplicate rows.
    """
    n_partitions = max(
        math.isqrt(n_rows // ROWS_PER_SQUARED_TASK),
        math.ceil(n_rows * n_cols / MAX_VALUES_PER_TASK),
    )
    return df.repartition(n_partitions).sortWithinPartitions(
        F.xxhash64("features", "label")
    )


@contextmanager
def cached_examples(
    df: DataFrame, n_rows: int, features: Sequence[FeatureSpec], shuffle: bool = True
) -> Iterator[Examples]:
    """Cache ``label`` and ``features`` on the executors for the duration of a ``with`` block.

    Set ``shuffle`` to False to skip repartitioning for models that do not depend on row order.
    """
    if not n_rows or not features:
        raise InputError(
            f"cannot train on {n_rows} labelled rows and {len(features)} features"
        )
    df = df.selectExpr("double(label) AS label", "features")
    with runtime.cached(
        repartition_evenly(df, n_rows, len(features)) if shuffle else df
    ) as cached:
        yield Examples(cached, n_rows, tuple(features))
