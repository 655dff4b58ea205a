"""Fully connected networks. Logistic regression is represented as a single-unit network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewright.config import require_known
from scorewright.functions import sql
from scorewright.models.dense_math import ACTIVATIONS, as_matrix, predict_last_unit


@dataclass(frozen=True)
class Layer:
    """A dense layer in which unit ``u`` computes ``activation(weights[u] @ input + biases[u])``."""

    activation: str
    weights: list[list[float]]
    biases: list[float]

    def __post_init__(self) -> None:
        require_known("activation", [self.activation], list(ACTIVATIONS))


@dataclass(frozen=True)
class Network:
    """A feedforward network whose last output unit gives the probability of class 1."""

    layers: tuple[Layer, ...]

    def score(self, features_col: str = "features") -> Column:
        """Return the probability of class 1 for the array column ``features_col``.

        A single sigmoid unit is evaluated in SQL. Other networks use NumPy on each Arrow batch.
        """
        first = self.layers[0]
        if len(self.layers) == len(first.biases) == 1 and first.activation == "sigmoid":
            weights = map(sql.double, first.weights[0])
            terms = [
                f"{weight} * get({features_col}, {i})"
                for i, weight in enumerate(weights)
            ]
            logits = sql.without_codegen(
                _balanced_sum([*terms, sql.double(first.biases[0])])
            )
            return F.expr(f"1 / (1 + exp(-{logits}))")

        n_features = len(first.weights[0])
        layers = [
            (layer.activation, np.array(layer.weights), np.array(layer.biases))
            for layer in self.layers
        ]

        @F.arrow_udf("double")
        def network_score(vectors: pa.Array) -> pa.Array:
            return pa.array(predict_last_unit(layers, as_matrix(vectors, n_features)))

        return network_score(features_col)


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a balanced SQL sum, since hundreds of chained additions nest too deeply to plan."""
    if len(terms) == 1:
        return f"({terms[0]})"
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
