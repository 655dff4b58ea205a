from dataclasses import replace

import numpy as np
import pytest
from scorewright.models import deep, dense_math
from scorewright.models.epoch_task import EpochTask
from scorewright.queries.training import deep_network_early_stopping
from scorewright.sources.storage import Journal
from scorewright.sources.tables import create_small_dataframe
from tests.rows import compute_pairwise_roc_auc, values

FAST_SETTINGS = deep.DeepSettings(max_epochs=4, batch_size=32, learning_rate=0.01)


def generate_nonlinear_data(num_rows, seed=0):
    """Generate synthetic data that is far from the origin and not linearly separable."""
    features = np.random.default_rng(seed).normal(size=(num_rows, 2))
    return (features.prod(axis=1) > 0).astype(int).tolist(), (
        features * [1, 50] + 100
    ).tolist()


@pytest.fixture(scope="module")
def rows(spark):
    return create_small_dataframe(
        spark,
        zip(*generate_nonlinear_data(2000)),
        "label double, features array<double>",
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = [3, 5, 4, 1]
    params = dense_math.initial_parameters(layer_sizes, rng) + 0.05
    batch = layer_sizes, rng.normal(size=(7, 3)), rng.integers(0, 2, 7)
    differences = [
        dense_math.loss_and_gradient(params + step, *batch)[0]
        - dense_math.loss_and_gradient(params - step, *batch)[0]
        for step in np.eye(len(params)) * 1e-6
    ]
    _, gradient = dense_math.loss_and_gradient(params, *batch)
    assert gradient == pytest.approx(np.array(differences) / 2e-6 / 7, abs=1e-7)


def test_batch_scores_match_single_row_scores():
    rng = np.random.default_rng(0)
    shapes = [("relu", 90, 31), ("sigmoid", 61, 90), ("softmax", 2, 61)]
    layers = [
        (activation, rng.normal(size=(n_out, n_in)), rng.normal(size=n_out))
        for activation, n_out, n_in in shapes
    ]
    batch = rng.normal(size=(203, 31)) * np.logspace(-1, 3, 203)[:, None]
    single_row_scores = [
        dense_math.predict_last_unit(layers, row[None])[0] for row in batch
    ]
    assert dense_math.predict_last_unit(layers, batch).tolist() == single_row_scores


@pytest.mark.parametrize(
    ("losses", "finished"),
    [
        ([], False),
        ([3, 4, 4], False),
        ([3, 3, 4, 3], True),
        ([3, 4, 4, 2, 5, 5], False),
        (list(range(20, 0, -1)), True),
    ],
)
def test_training_stops_after_three_epochs_without_improvement(losses, finished):
    curve = [
        deep.EpochMetrics(epoch, 4, 1, 0, loss, 0)
        for epoch, loss in enumerate(losses, start=1)
    ]
    assert deep.should_stop(curve, deep.DeepSettings()) == finished


def test_training_is_independent_of_partitioning(rows, setting):
    def train(df, partition_bytes):
        setting("spark.sql.files.minPartitionNum", 1)
        setting("spark.sql.files.maxPartitionBytes", partition_bytes)
        network, curve = deep.train_network(
            df, 2, replace(FAST_SETTINGS, shard_rows=500)
        )
        return np.array(curve), np.array(rows.select(network.score()).collect())

    duplicates_df = (
        rows.limit(1).selectExpr("*", "explode(sequence(1, 1000))").select(rows.columns)
    )
    single_task_result = train(rows.union(duplicates_df), 2**30)
    multi_task_result = train(duplicates_df.union(rows).repartition(7), 4096)
    assert single_task_result[0] == pytest.approx(multi_task_result[0], abs=1e-9)
    assert single_task_result[1] == pytest.approx(multi_task_result[1], abs=1e-9)
    assert single_task_result[0][0, 1:3].sum() == 3000


def test_duplicate_rows_are_distributed_evenly_across_shards(rows):
    duplicates_df = rows.limit(1).selectExpr("*", "explode(sequence(1, 1000))")
    sharded_df = deep._assign_shards(duplicates_df, 4, seed=1)
    assert values(sharded_df.groupBy("shard").count()) == [
        (shard, 250) for shard in range(4)
    ]
    assert sharded_df.select("draw").distinct().count() == 1000


def test_shard_averaging_learns_interaction_at_configured_learning_rate(
    rows, monkeypatch
):
    def record_learning_rate(*args, **kwargs):
        learning_rates.add(kwargs["rate"])
        return EpochTask(*args, **kwargs)

    learning_rates = set()
    monkeypatch.setattr(deep, "EpochTask", record_learning_rate)
    monkeypatch.setattr(deep, "MAX_FETCHED_RESULTS", 2)
    network, curve = deep.train_network(rows, 2, replace(FAST_SETTINGS, shard_rows=500))
    (holdout_count,) = {point.holdout_rows for point in curve}
    assert [point[:2] for point in curve] == [
        (epoch, 2000 - holdout_count) for epoch in (1, 2, 3, 4)
    ]
    assert 400 <= holdout_count < 404 and learning_rates == {
        FAST_SETTINGS.learning_rate
    }
    assert (
        compute_pairwise_roc_auc(rows.select("label", network.score()).collect()) > 0.95
    )


def test_training_resumes_after_last_completed_epoch(rows, folder, monkeypatch):
    original_append = Journal.append
    attempted_epochs = []

    def fail_once_in_third_epoch(journal, record):
        attempted_epochs.append(len(record["curve"]))
        if attempted_epochs == [0, 1, 2, 3]:
            raise OSError("made-up outage")
        original_append(journal, record)

    uninterrupted = deep.train_network(rows, 2, FAST_SETTINGS)
    monkeypatch.setattr(Journal, "append", fail_once_in_third_epoch)
    with pytest.raises(OSError):
        deep.train_network(rows, 2, FAST_SETTINGS, folder)
    assert (
        deep.train_network(rows.repartition(3), 2, FAST_SETTINGS, folder)
        == uninterrupted
    )
    assert attempted_epochs == [0, 1, 2, 3, 3, 4]
    assert (
        deep.train_network(rows.limit(100), 2, FAST_SETTINGS, folder).curve[0].fit_rows
        == 80
    )


def test_learning_curve_on_prepared_churn_files(spark, data_dir):
    curve = [
        deep.EpochMetrics(*row)
        for row in values(deep_network_early_stopping(spark, data_dir))
    ]
    assert [point.epoch for point in curve] == list(range(1, len(curve) + 1))
    assert deep.should_stop(curve, deep.DeepSettings())
    assert not deep.should_stop(curve[:-1], deep.DeepSettings())
    assert min(point.holdout_loss for point in curve) < 0.9 * curve[0].holdout_loss
