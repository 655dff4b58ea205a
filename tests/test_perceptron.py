import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from scorewright import InputError, runtime
from scorewright.models import lbfgs, spark_models, training
from scorewright.models.dense_math import (
    initial_parameters,
    predict_last_unit,
    layer_views,
)
from scorewright.models.examples import Examples
from scorewright.models.perceptron import fit_in_blocks
from scorewright.models.perceptron_task import pack_blocks, sum_gradients
from scorewright.operators.preparation import FeatureSpec
from scorewright.sources.tables import create_small_dataframe
from tests.rows import compute_pairwise_roc_auc

LAYER_SIZES = [3, 9, 6, 2]


def made_up(num_rows):
    rng = np.random.default_rng(0)
    features = rng.normal(1, 1, (num_rows, 3))
    probabilities = 1 / (1 + np.exp(2 - 2 * features[:, 0] * features[:, 1]))
    return features, (rng.random(num_rows) < probabilities).astype(float)


def make_examples(spark, features, labels):
    schema = "label double, features array<double>"
    df = create_small_dataframe(spark, zip(labels.tolist(), features.tolist()), schema)
    return Examples(df, len(labels), tuple(map(FeatureSpec, "abc")))


def test_fit_in_blocks_matches_mllib_weights(spark):
    examples = make_examples(spark, *made_up(640))
    estimator = MultilayerPerceptronClassifier(
        layers=LAYER_SIZES, maxIter=10, blockSize=64, seed=7
    )
    expected = estimator.fit(examples.for_mllib()).weights.toArray()
    assert fit_in_blocks(estimator, examples).weights.toArray() == pytest.approx(
        expected, abs=1e-3
    )


def test_summed_gradient_matches_finite_differences_with_large_feature_offset():
    def loss(params):
        layers = zip(
            ["sigmoid", "sigmoid", "softmax"], layer_views(params, LAYER_SIZES)
        )
        scores = predict_last_unit(
            [(activation, w.T, b) for activation, (w, b) in layers], features
        )
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    (features, labels), params = made_up(333), initial_parameters(
        LAYER_SIZES, np.random.default_rng(1)
    )
    weights, biases = layer_views(params, LAYER_SIZES)[0]
    features[:, 2] += 1e4
    biases -= 1e4 * weights[2]
    batch = pa.record_batch({"label": labels, "features": features.tolist()})
    blocks = pack_blocks(3, 50, [batch[:120], batch[:0], batch[120:]])
    actual_loss, *gradient = next(sum_gradients(params, LAYER_SIZES, blocks))["sums"][
        0
    ].as_py()
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-7
        for step in 1e-7 * np.eye(len(params))
    ]
    assert actual_loss == pytest.approx(loss(params), rel=1e-6)
    assert gradient == pytest.approx(expected, rel=1e-4, abs=1e-4)


def test_large_input_is_fitted_in_blocks_and_saved_as_spark_model(
    spark, setting, folder, monkeypatch
):
    def spy_fit(estimator, df):
        fit_row_counts.append(df.count())
        return original_fit(estimator, df)

    fit_row_counts = []
    original_fit = MultilayerPerceptronClassifier._fit
    monkeypatch.setattr(MultilayerPerceptronClassifier, "_fit", spy_fit)
    setting(runtime.SLICE_ROWS_CONF, 100)
    examples = make_examples(spark, *made_up(700))
    network = training.train("neuralNetwork", examples, folder=folder)
    saved = spark_models.load(folder, "neuralNetwork")
    scored_df = spark_models.with_score(saved, examples.rows, "theirs")
    rows = scored_df.select("label", "theirs", network.score()).collect()
    assert max(fit_row_counts) == 1 and (saved.getLayers(), saved.getMaxIter()) == (
        LAYER_SIZES,
        100,
    )
    assert (
        max(abs(mllib_score - network_score) for _, mllib_score, network_score in rows)
        < 1e-12
    )
    assert compute_pairwise_roc_auc(row[:2] for row in rows) > 0.9


def test_rejects_infinite_features(spark, setting):
    features, labels = made_up(20)
    features[3, 1] = np.inf
    setting(runtime.SLICE_ROWS_CONF, 8)
    with pytest.raises(InputError, match="infinite values"):
        training.fit("neuralNetwork", make_examples(spark, features, labels))


def test_lbfgs_minimizes_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x**2), 200 * (y - x**2)])
        return (1 - x) ** 2 + 100 * (y - x**2) ** 2, gradient

    assert lbfgs.minimize(
        rosenbrock, np.array([-1.2, 1.0]), 100, 1e-9
    ) == pytest.approx([1, 1])
