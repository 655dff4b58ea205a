"""Data-parallel training of a ReLU network with Adam and early stopping.

MLlib supports neither ReLU nor Adam. This module writes the rows once to fixed-size shards and runs
each epoch as one Spark job: every shard runs mini-batch Adam (Kingma and Ba, 2015) from the same
initial state, and the results are averaged, weighted by row count (McMahan et al., 2017). Only
model-sized vectors are collected to the driver.

Seeded hashes of each row determine its shard, its position in the shard and its train/holdout
split. The result therefore depends on the data and settings, not on row order or the cluster.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.config import SEED
from scorewright.errors import InputError
from scorewright.models.dense_math import initial_parameters, layer_views
from scorewright.models.epoch_task import (
    RESULT_SCHEMA,
    SHARD_SCHEMA,
    SUM_FIELDS,
    EpochTask,
    pack_shard,
)
from scorewright.models.networks import Layer, Network
from scorewright.sources.storage import Journal

# Above this many shards, task results are summed on the executors before being collected.
MAX_FETCHED_RESULTS = 32

_VALUES_PER_FILE = 2**23


@dataclass(frozen=True)
class DeepSettings:
    """Network architecture and training hyperparameters."""

    hidden_units: tuple[int, ...] = (64, 20, 10)
    batch_size: int = 512
    learning_rate: float = 0.001
    max_epochs: int = 20
    patience: int = 3
    holdout_share: float = 0.2
    shard_rows: int = 16_384
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.holdout_share <= 0.5:
            raise InputError("holdout_share must be above 0 and at most one half")


class EpochMetrics(NamedTuple):
    """One point on the learning curve. ``fit_loss`` is averaged over the epoch's batches."""

    epoch: int
    fit_rows: int
    holdout_rows: int
    fit_loss: float
    holdout_loss: float
    holdout_accuracy: float


class TrainedNetwork(NamedTuple):
    """The network after the final epoch, and its learning curve."""

    network: Network
    curve: list[EpochMetrics]


class _EpochResult(NamedTuple):
    """The result of one pass: holdout metrics for the input state, and the updated state."""

    holdout_rows: int
    holdout_loss: float
    holdout_accuracy: float
    fit_rows: int
    fit_loss: float
    steps: float
    state: np.ndarray


def train_network(
    rows: DataFrame,
    num_features: int,
    settings: DeepSettings = DeepSettings(),
    folder: str | None = None,
) -> TrainedNetwork:
    """Train on the ``label`` and ``features`` columns, checkpointing each epoch to ``folder``.

    Rerunning with the same rows, settings and folder resumes after the last completed epoch.
    """
    count, checksum = rows.agg(
        F.count("*"), F.sum(F.hash("label", "features"))
    ).collect()[0]
    if count < 2 or not num_features:
        raise InputError(
            f"cannot train on {count} labelled rows and {num_features} features"
        )
    run_id = hashlib.sha256(repr((count, checksum, settings)).encode()).hexdigest()[:16]
    with runtime.ScratchDirectory(rows.sparkSession, "deep-network") as scratch:
        folder = f"{folder}/{run_id}" if folder else scratch.path()
        journal = Journal(rows.sparkSession, f"{folder}/epochs")
        if journal.latest() is None:
            journal.append(
                _initialize_training(rows, count, num_features, settings, folder)
            )
        return _resume_training(journal, folder, settings)


def _resume_training(
    journal: Journal, folder: str, settings: DeepSettings
) -> TrainedNetwork:
    checkpoint, train_result = journal.latest(), None
    curve = [EpochMetrics(*point) for point in checkpoint["curve"]]
    shards = journal.spark.read.schema("matrix binary").parquet(
        f"{folder}/{checkpoint['shards']}"
    )
    while not should_stop(curve, settings):
        # The pass that evaluates an epoch on the holdout set also trains the next epoch, unless the
        # current one may be the last.
        train_result = train_result or _run_epoch(
            shards, checkpoint, settings, len(curve)
        )
        checkpoint |= {
            "state": train_result.state.tolist(),
            "steps": train_result.steps,
        }
        may_be_last = should_stop(
            [*curve, EpochMetrics(len(curve) + 1, 0, 0, 0, math.inf, 0)], settings
        )
        eval_result = _run_epoch(
            shards, checkpoint, settings, len(curve) + 1, only_judge=may_be_last
        )
        metrics = (
            train_result.fit_loss,
            eval_result.holdout_loss,
            eval_result.holdout_accuracy,
        )
        curve.append(
            EpochMetrics(
                len(curve) + 1,
                train_result.fit_rows,
                eval_result.holdout_rows,
                *metrics,
            )
        )
        journal.append(checkpoint | {"curve": curve})
        train_result = None if may_be_last else eval_result
    return TrainedNetwork(_network_from_record(checkpoint), curve)


def should_stop(curve: list[EpochMetrics], settings: DeepSettings) -> bool:
    """Return True at ``max_epochs``, or after ``patience`` epochs without a lower holdout loss."""
    best_epoch = min(curve, key=lambda point: point.holdout_loss).epoch if curve else 0
    return len(curve) >= min(settings.max_epochs, best_epoch + settings.patience)


def _initialize_training(
    rows: DataFrame, count: int, num_features: int, settings: DeepSettings, folder: str
) -> dict:
    """Write the shards and return the first checkpoint, with randomly initialised weights.

    The network is trained on standardised inputs so that it converges in far fewer steps.
    """
    shard_count = math.ceil(count / settings.shard_rows)
    shard_dir = f"shards-{uuid.uuid4().hex}"
    sharded_df = _assign_shards(rows, shard_count, settings.seed)
    writer = sharded_df.groupBy("shard").applyInArrow(pack_shard, SHARD_SCHEMA).write
    shards_per_file = max(1, _VALUES_PER_FILE // (settings.shard_rows * num_features))
    writer.option("maxRecordsPerFile", shards_per_file).parquet(f"{folder}/{shard_dir}")

    means, stds = _pooled_moments(
        rows.sparkSession.read.parquet(f"{folder}/{shard_dir}")
    )
    layer_sizes = [num_features, *settings.hidden_units, 1]
    params = initial_parameters(layer_sizes, np.random.default_rng(abs(settings.seed)))
    return {
        "shards": shard_dir,
        "shard_count": shard_count,
        "sizes": layer_sizes,
        "centre": means,
        "spread": [std or 1.0 for std in stds],
        "state": [params.tolist(), *np.zeros((2, len(params))).tolist()],
        "steps": 0.0,
        "curve": [],
    }


def _assign_shards(rows: DataFrame, shard_count: int, seed: int) -> DataFrame:
    """Assign each row a ``shard`` and a pseudorandom ``draw``.

    Duplicate rows are counted and then distributed round-robin across the shards, which avoids
    skew from sending them all to one task.
    """
    hash_args = f"{seed:d}L, label, features"
    return (
        rows.groupBy(F.col("label").cast("double").alias("label"), "features")
        .count()
        .selectExpr(
            "*", f"explode(sequence(0, least(count, {shard_count}) - 1)) AS turn"
        )
        .withColumn("shard", F.expr(f"pmod(hash({hash_args}) + turn, {shard_count})"))
        .repartition(shard_count, "shard")
        .selectExpr("*", f"explode(sequence(turn, count - 1, {shard_count})) AS copy")
        .selectExpr(
            "shard", "label", "features", f"xxhash64({hash_args}, copy) AS draw"
        )
    )


def _pooled_moments(shards: DataFrame) -> tuple[list[float], list[float]]:
    """Return the mean and standard deviation of each feature across all shards."""
    shard_stats = shards.selectExpr(
        "size", "posexplode(arrays_zip(means, variances)) AS (slot, of)"
    )
    pooled_stats = shard_stats.groupBy("slot").agg(
        F.expr("sum(size * of.means) / sum(size)"),
        F.expr("sqrt(sum(size * of.variances) / sum(size) + var_pop(of.means))"),
    )
    _, means, stds = zip(*sorted(pooled_stats.collect()))
    return list(means), list(stds)


def _run_epoch(
    shards: DataFrame,
    checkpoint: dict,
    settings: DeepSettings,
    completed_epochs: int,
    only_judge: bool = False,
) -> _EpochResult:
    """Evaluate ``checkpoint`` on the holdout set and, unless ``only_judge``, train one more epoch."""
    task = EpochTask(
        checkpoint["sizes"],
        *(np.array(checkpoint[key]) for key in ("centre", "spread", "state")),
        steps=checkpoint["steps"],
        rate=settings.learning_rate,
        batch_size=settings.batch_size,
        holdout_share=settings.holdout_share,
        seed=[abs(settings.seed), completed_epochs + 1],
        only_judge=only_judge,
    )
    totals = sum_task_results(
        shards.mapInArrow(task, RESULT_SCHEMA), checkpoint["shard_count"]
    )
    if not np.isfinite(totals).all():
        raise InputError("training diverged; check the features for infinite values")
    sums = dict(zip(SUM_FIELDS, totals.tolist()))
    holdout_rows = sums["holdout_rows"]
    fit_rows = sums["fit_rows"]
    return _EpochResult(
        holdout_rows=int(holdout_rows),
        holdout_loss=sums["holdout_loss"] / holdout_rows,
        holdout_accuracy=sums["holdout_correct"] / holdout_rows,
        fit_rows=int(fit_rows),
        fit_loss=sums["fit_loss"] / fit_rows,
        steps=sums["row_steps"] / fit_rows,
        state=totals[len(SUM_FIELDS) :].reshape(task.state.shape) / fit_rows,
    )


def sum_task_results(results: DataFrame, shard_count: int) -> np.ndarray:
    """Return the element-wise sum of the ``sums`` array column, which has one row per task."""
    if shard_count > MAX_FETCHED_RESULTS:
        results = (
            results.selectExpr("posexplode(sums) AS (position, value)")
            .groupBy("position")
            .agg(F.sum("value").alias("value"))
            .selectExpr(
                "sort_array(collect_list(struct(position, value))).value AS sums"
            )
        )
    return np.sum([row.sums for row in results.collect()], axis=0)


def _network_from_record(checkpoint: dict) -> Network:
    """Build a network from a checkpoint, folding input standardisation into the first layer."""
    (weights, biases), *remaining_layers = layer_views(
        np.array(checkpoint["state"][0]), checkpoint["sizes"]
    )
    weights = weights / np.array(checkpoint["spread"])[:, None]
    layers = [
        (weights, biases - np.array(checkpoint["centre"]) @ weights),
        *remaining_layers,
    ]
    activations = ["relu"] * len(remaining_layers) + ["sigmoid"]
    return Network(
        tuple(
            Layer(name, w.T.tolist(), b.tolist())
            for name, (w, b) in zip(activations, layers)
        )
    )
