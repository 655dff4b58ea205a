"""Executor-side code for the deep network: pack rows into shards and train on each shard."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from scorewright.models.dense_math import (
    adam_step,
    as_matrix,
    forward,
    loss_and_gradient,
    total_loss,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A shard holds a matrix with the label as its last column, plus each feature's mean and variance.
SHARD_SCHEMA = "matrix binary, size long, means array<double>, variances array<double>"

# Each task returns these sums, followed by its trained states weighted by training row count.
# All values can be summed across tasks.
SUM_FIELDS = (
    "holdout_rows",
    "holdout_loss",
    "holdout_correct",
    "fit_rows",
    "fit_loss",
    "row_steps",
)
RESULT_SCHEMA = "sums array<double>"


def pack_shard(rows: pa.Table) -> pa.Table:
    """Pack the ``features`` and ``label`` of ``rows`` into one shard row, sorted by ``draw``."""
    features = as_matrix(rows["features"].combine_chunks(), len(rows["features"][0]))
    matrix = np.column_stack([features, rows["label"]])[
        np.argsort(rows["draw"].to_numpy())
    ]
    # Subtract the first row so that a constant column has a variance of exactly 0.
    shifted = matrix[:, :-1] - matrix[0, :-1]
    means = matrix[0, :-1] + shifted.mean(axis=0)
    variances = shifted.var(axis=0)
    shard = {
        "matrix": matrix.tobytes(),
        "size": len(matrix),
        "means": means,
        "variances": variances,
    }
    return pa.Table.from_pylist([shard])


@dataclass(frozen=True)
class EpochTask:
    """Evaluates ``state`` on each shard's leading holdout rows and trains a copy on the rest."""

    sizes: Sequence[int]
    centre: np.ndarray
    spread: np.ndarray
    state: np.ndarray
    steps: float
    rate: float
    batch_size: int
    holdout_share: float
    seed: Sequence[int]
    only_judge: bool

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(SUM_FIELDS) + self.state.size)
        for batch in batches:
            for shard in batch["matrix"]:
                totals += self._run(
                    np.frombuffer(shard.as_py()).reshape(-1, self.sizes[0] + 1)
                )
        yield pa.record_batch({"sums": pa.array([totals])})

    def _run(self, shard: np.ndarray) -> np.ndarray:
        inputs = (shard[:, :-1] - self.centre) / self.spread
        labels = shard[:, -1]
        n_holdout = math.ceil(len(shard) * self.holdout_share)
        logits = forward(self.state[0], self.sizes, inputs[:n_holdout])[-1]
        metrics = total_loss(logits, labels[:n_holdout]), np.sum(
            (logits > 0) == labels[:n_holdout]
        )

        train_idx = n_holdout + np.random.default_rng(self.seed).permutation(
            len(shard) - n_holdout
        )
        state = self.state.copy()
        steps = self.steps
        fit_loss = 0.0
        for start in range(
            0, 0 if self.only_judge else len(train_idx), self.batch_size
        ):
            batch = train_idx[start : start + self.batch_size]
            loss, gradient = loss_and_gradient(
                state[0], self.sizes, inputs[batch], labels[batch]
            )
            steps, fit_loss = steps + 1, fit_loss + loss
            adam_step(state, gradient, steps, self.rate)
        sums = [n_holdout, *metrics, len(train_idx), fit_loss, len(train_idx) * steps]
        return np.concatenate([sums, len(train_idx) * state.ravel()])
