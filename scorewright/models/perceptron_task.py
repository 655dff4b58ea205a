"""Executor-side code for the perceptron: pack rows into blocks and sum their gradients.

Matrix products use single precision, and results are accumulated across blocks in double precision.
Each block is mean-centred to preserve precision for features far from zero.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from scorewright.models.dense_math import as_matrix, layer_views, sigmoid, total_loss

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "centre binary, inputs binary, labels binary"


def pack_blocks(
    n_features: int, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack ``label`` and ``features`` into blocks of at most ``block_size`` rows."""
    for batch in batches:
        features = as_matrix(batch["features"], n_features)
        labels = batch["label"].to_numpy()
        for start in range(0, len(batch), block_size):
            row_slice = slice(start, start + block_size)
            means = features[row_slice].mean(axis=0)
            block = {
                "centre": means,
                "inputs": (features[row_slice] - means).astype(np.float32),
                "labels": labels[row_slice].astype(np.int8),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in block.items()}
            )


def sum_gradients(
    params: np.ndarray, sizes: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one ``sums`` row: the total cross-entropy of all blocks, followed by its gradient."""
    sums = np.zeros(1 + len(params))
    gradients, (weights, biases) = (
        layer_views(sums[1:], sizes),
        layer_views(params, sizes)[0],
    )
    (first_weights, _), *remaining_layers = layer_views(
        params.astype(np.float32), sizes
    )
    for batch in filter(len, batches):
        block_means = np.array(list(_decode_arrays(batch["centre"], np.float64)))
        block_biases = (biases + block_means @ weights).astype(np.float32)
        block_bias_grads = np.zeros(block_biases.shape)
        blocks = zip(
            _decode_arrays(batch["inputs"], np.float32),
            _decode_arrays(batch["labels"], np.int8),
        )
        for i, (inputs, labels) in enumerate(blocks):
            layers = [(first_weights, block_biases[i]), *remaining_layers]
            grad_buffers = [(gradients[0][0], block_bias_grads[i]), *gradients[1:]]
            sums[0] += _backpropagate(
                layers, grad_buffers, inputs.reshape(len(labels), -1), labels
            )
        weight_grad, bias_grad = gradients[0]
        weight_grad += block_means.T @ block_bias_grads
        bias_grad += block_bias_grads.sum(axis=0)
    yield pa.record_batch({"sums": pa.ListArray.from_arrays([0, len(sums)], sums)})


def _decode_arrays(column: pa.Array, dtype: type) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_py(), dtype) for value in column)


def _backpropagate(
    layers: list, gradients: list, features: np.ndarray, labels: np.ndarray
) -> float:
    """Accumulate ``gradients`` in place and return the loss.

    Assumes sigmoid hidden layers and a two-unit softmax output.
    """
    *hidden_layers, (weights, biases) = layers
    inputs = [features]
    for hidden_weights, hidden_biases in hidden_layers:
        inputs.append(_sigmoid_in_place(inputs[-1] @ hidden_weights, hidden_biases))
    outputs = (inputs[-1] @ weights + biases).astype(np.float64)
    logits = outputs[:, 1] - outputs[:, 0]
    error = np.outer(sigmoid(logits) - labels, [-1, 1]).astype(np.float32)
    ones = np.ones(len(features), np.float32)
    for (weights, _), (weight_grad, bias_grad) in zip(layers[::-1], gradients[::-1]):
        layer_input = inputs.pop()
        weight_grad += layer_input.T @ error
        bias_grad += ones @ error
        if inputs:
            error = error @ weights.T
            error *= layer_input
            error *= np.subtract(1, layer_input, out=layer_input)
    return total_loss(logits, labels)


def _sigmoid_in_place(values: np.ndarray, biases: np.ndarray) -> np.ndarray:
    """Compute ``sigmoid(values + biases)`` in place, using tanh to avoid overflow."""
    values += biases
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values
