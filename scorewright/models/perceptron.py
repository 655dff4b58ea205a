"""Fit a multilayer perceptron on a large dataset.

The algorithm matches MLlib's: full-batch L-BFGS on cross-entropy, from the same seeded weights.
However, the rows are written once as packed blocks, and each of the roughly 100 passes is a Spark
job that runs the matrix multiplications in NumPy, several times faster than the JVM. Only
model-sized vectors are collected to the driver. The result is a standard Spark ML model.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.models import lbfgs
from scorewright.models.deep import sum_task_results
from scorewright.models.epoch_task import RESULT_SCHEMA
from scorewright.models.examples import Examples
from scorewright.models.perceptron_task import BLOCK_SCHEMA, pack_blocks, sum_gradients

# Blocks are read repeatedly, a whole row group at a time, so use small, uncompressed row groups.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 2**22,
}


def fit_in_blocks(
    estimator: MultilayerPerceptronClassifier, examples: Examples
) -> Model:
    """Fit the binary classifier configured by ``estimator`` on all ``examples``."""
    with runtime.ScratchDirectory(examples.rows.sparkSession, "perceptron") as scratch:
        blocks = _store_blocks(examples, estimator.getBlockSize(), scratch.path())
        n_tasks = blocks.rdd.getNumPartitions()

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            task = partial(sum_gradients, weights, estimator.getLayers())
            means = (
                sum_task_results(blocks.mapInArrow(task, RESULT_SCHEMA), n_tasks)
                / examples.count
            )
            if not np.isfinite(means).all():
                raise InputError(
                    "training diverged; check the features for infinite values"
                )
            return means[0], means[1:]

        init_weights = _initialize_model(estimator, examples).weights.toArray()
        weights = lbfgs.minimize(
            objective, init_weights, estimator.getMaxIter(), estimator.getTol()
        )
    return _initialize_model(
        estimator.copy().setInitialWeights(DenseVector(weights)), examples
    )


def _store_blocks(examples: Examples, block_size: int, path: str) -> DataFrame:
    """Stage the blocks as one evenly sized Parquet file per core to avoid straggler tasks."""
    spark = examples.rows.sparkSession
    pack = partial(pack_blocks, len(examples.names), block_size)
    blocks = examples.rows.select("label", "features").mapInArrow(pack, BLOCK_SCHEMA)
    repartitioned = blocks.repartition(spark.sparkContext.defaultParallelism)
    repartitioned.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(BLOCK_SCHEMA).parquet(path)


def _initialize_model(
    estimator: MultilayerPerceptronClassifier, examples: Examples
) -> Model:
    """Create a model with the estimator's initial weights, which Spark ML only allows via ``fit``.

    A zero-iteration fit leaves the weights unchanged, but still needs one row of the right shape.
    """
    model = estimator.fit(
        examples.for_mllib().coalesce(1).limit(1), {estimator.maxIter: 0}
    )
    model.clear(model.initialWeights)
    model.set(model.maxIter, estimator.getMaxIter())
    return model.copy()
