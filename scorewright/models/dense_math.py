"""NumPy routines for fully connected networks, run inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Adam's decay rates for the first and second moments, and the term that prevents division by zero.
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-7


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def relu(values: np.ndarray) -> np.ndarray:
    """Apply ReLU, ``max(x, 0)``, element-wise."""
    return np.maximum(values, 0.0)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function element-wise."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-values))


def softmax(values: np.ndarray) -> np.ndarray:
    """Apply softmax to each row."""
    exp_values = np.exp(values - values.max(axis=1, keepdims=True))
    return exp_values / exp_values.sum(axis=1, keepdims=True)


ACTIVATIONS = {"relu": relu, "sigmoid": sigmoid, "softmax": softmax}


def predict_last_unit(
    layers: Sequence[tuple[str, np.ndarray, np.ndarray]], inputs: np.ndarray
) -> np.ndarray:
    """Run a forward pass and return the last output unit's value for each row.

    Each layer is (activation, weights, biases), with weights of shape (units, inputs). Unlike a BLAS
    product, ``einsum`` sums in the same order regardless of a row's position in the batch, so
    identical rows get identical scores.
    """
    for activation, weights, biases in layers:
        inputs = ACTIVATIONS[activation](
            np.einsum("ri,ui->ru", inputs, weights) + biases
        )
    return inputs[:, -1]


def layer_views(
    params: np.ndarray, layer_sizes: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weights, shaped (inputs, units), and biases as views into a flat vector."""
    views, offset = [], 0
    for fan_in, fan_out in pairwise(layer_sizes):
        block = params[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        views.append((block[:-1], block[-1]))
        offset += block.size
    return views


def initial_parameters(
    layer_sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Return a flat parameter vector with Glorot-uniform weights and zero biases."""
    params = np.zeros(
        sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layer_sizes))
    )
    for weights, _ in layer_views(params, layer_sizes):
        bound = np.sqrt(6 / sum(weights.shape))
        weights[:] = rng.uniform(-bound, bound, weights.shape)
    return params


def forward(
    params: np.ndarray, layer_sizes: Sequence[int], inputs: np.ndarray
) -> list[np.ndarray]:
    """Run a ReLU network's forward pass and return each layer's input, followed by the logits."""
    *hidden_layers, (weights, bias) = layer_views(params, layer_sizes)
    activations = [inputs]
    for hidden_weights, biases in hidden_layers:
        activations.append(relu(activations[-1] @ hidden_weights + biases))
    return [*activations, (activations[-1] @ weights + bias)[:, 0]]


def total_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the binary cross-entropy summed over all rows."""
    return float(np.sum(np.logaddexp(0.0, logits) - labels * logits))


def loss_and_gradient(
    params: np.ndarray,
    layer_sizes: Sequence[int],
    inputs: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the summed loss of a batch and the gradient of its mean loss."""
    *activations, logits = forward(params, layer_sizes, inputs)
    gradient = np.empty_like(params)
    delta = (sigmoid(logits) - labels)[:, None] / len(inputs)
    layers = zip(
        activations,
        layer_views(params, layer_sizes),
        layer_views(gradient, layer_sizes),
    )
    for layer_input, (weights, _), (weight_grad, bias_grad) in reversed(list(layers)):
        weight_grad[:], bias_grad[:] = layer_input.T @ delta, delta.sum(axis=0)
        if layer_input is not inputs:
            delta = (delta @ weights.T) * (layer_input > 0)
    return total_loss(logits, labels), gradient


def adam_step(state: np.ndarray, gradient: np.ndarray, step: float, lr: float) -> None:
    """Apply one Adam update in place. The rows of ``state`` are the parameters and both moments."""
    params, first_moment, second_moment = state
    first_moment += (1 - BETA_1) * (gradient - first_moment)
    second_moment += (1 - BETA_2) * (gradient**2 - second_moment)
    params -= (
        lr
        * first_moment
        / (1 - BETA_1**step)
        / (np.sqrt(second_moment / (1 - BETA_2**step)) + EPSILON)
    )
