"""Test that approximate metrics meet their error bounds on scores unsuited to fixed-width bins."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scorewright import runtime
from scorewright.operators import sketches
from scorewright.operators.scored import filter_valid_scores
from scorewright.queries import evaluation
from scorewright.queries.tables import GROUP, load


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    rng = np.random.default_rng(0)
    probs = rng.random(60_000)
    labels = (rng.random(60_000) < probs).astype("int32")
    groups = {
        "crowded near 0": (labels, probs**40),
        "crowded near 1": (labels, 1 - (1 - probs) * 1e-9),
        "tied": (labels, np.round(probs * 3) / 3),
        "rare": (labels * (rng.random(60_000) < 0.0003), probs),
        "constant": (labels[:500], np.full(500, 0.2)),
        "one class": (np.zeros(50, "int32"), probs[:50]),
        "two rows": (np.array([0, 1], "int32"), np.array([0.0, 1.0])),
    }
    frames = [
        pd.DataFrame({"name": n, "actual": y, "score": s})
        for n, (y, s) in groups.items()
    ]
    stored_df = filter_valid_scores(load(spark, data_dir, "scored_rows")).selectExpr(
        "concat_ws('/', build_id, model_type, dataset) AS name", "actual", "score"
    )
    synthetic_df = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(frames), preserve_index=False)
    )
    return runtime.materialize(synthetic_df.union(stored_df).repartition(7))


@pytest.fixture(scope="module")
def classes(rows):
    """Return the sorted positive-class and negative-class scores for each group."""
    return {
        name: [np.sort(group.score[group.actual == label]) for label in (1, 0)]
        for name, group in rows.toArrow().to_pandas().groupby("name")
    }


def count_at_or_above(scores, thresholds):
    return len(scores) - np.searchsorted(scores, thresholds, "left")


def count_above(scores, thresholds):
    return len(scores) - np.searchsorted(scores, thresholds, "right")


def assert_thresholds_within_tolerance(scores, thresholds, expected_counts, tolerance):
    assert np.isin(thresholds, scores).all() and (np.diff(thresholds) <= 0).all()
    assert (count_above(scores, thresholds) <= expected_counts + tolerance).all()
    assert (count_at_or_above(scores, thresholds) >= expected_counts - tolerance).all()


def test_approx_roc_auc_within_error_bound(rows, classes):
    estimates = sketches.approx_roc_auc(rows, ["name"]).collect()
    assert len(estimates) == len(classes)
    for name, positive_count, negative_count, auc in estimates:
        positives, negatives = classes[name]
        assert (positive_count, negative_count) == (len(positives), len(negatives))
        if positive_count and negative_count:
            mean_positives_above = (
                count_above(positives, negatives)
                + count_at_or_above(positives, negatives)
            ).mean() / 2
            assert (
                abs(auc - mean_positives_above / positive_count)
                <= 2 * sketches.MAX_CDF_ERROR
            )
        else:
            assert auc is None


def test_approx_ks_within_error_bound(rows, classes):
    for name, total, ks in sketches.approx_ks(rows, ["name"]).collect():
        scores = np.concatenate(classes[name])
        assert total == len(scores)
        if all(map(len, classes[name])):
            tpr, fpr = (
                count_at_or_above(class_scores, scores) / len(class_scores)
                for class_scores in classes[name]
            )
            assert abs(ks / 100 - np.abs(tpr - fpr).max()) <= 2 * sketches.MAX_CDF_ERROR
        else:
            assert ks is None


def test_approx_roc_curve_within_error_bound(rows, classes):
    curves = sketches.approx_roc_curve(rows, ["name"]).toArrow().to_pandas()
    assert set(curves.name) == {
        name
        for name, scores_by_class in classes.items()
        if all(map(len, scores_by_class))
    }
    for name, curve in curves.sort_values("point_no").groupby("name"):
        scores = np.sort(np.concatenate(classes[name]))
        assert list(curve.point_no) == list(range(1, 101))
        expected_counts = len(scores) * curve.point_no / 100
        assert_thresholds_within_tolerance(
            scores,
            curve.threshold,
            expected_counts,
            len(scores) * sketches.MAX_CDF_ERROR + 1,
        )
        for rates, class_scores in zip((curve.tpr, curve.fpr), classes[name]):
            exact_rates = count_at_or_above(class_scores, curve.threshold) / len(
                class_scores
            )
            assert np.abs(rates - exact_rates).max() <= sketches.MAX_CDF_ERROR
            assert rates.is_monotonic_increasing and rates.iloc[-1] == 1
        assert curve.threshold.iloc[-1] == scores[0]


def test_approx_decile_cutoffs_within_error_bound(rows, classes):
    cutoffs = sketches.approx_decile_cutoffs(rows, ["name"]).toArrow().to_pandas()
    for name, group in cutoffs.sort_values("decile").groupby("name"):
        scores = np.sort(np.concatenate(classes[name]))
        assert list(group.decile) == list(range(1, 10)) and set(group.total) == {
            len(scores)
        }
        expected_counts = len(scores) * group.decile / 10
        assert_thresholds_within_tolerance(
            scores,
            group.cutoff_score,
            expected_counts,
            len(scores) / sketches.PERCENTILE_ACCURACY + 1,
        )


def test_approx_queries_match_exact_queries_within_tolerance(spark, data_dir):
    def run_query(query):
        return (
            query(spark, data_dir).toArrow().to_pandas().set_index(GROUP).sort_index()
        )

    assert (
        run_query(evaluation.approx_roc_auc).roc - run_query(evaluation.roc_auc).roc
    ).abs().max() <= 0.002
    assert (
        run_query(evaluation.approx_ks).ks - run_query(evaluation.exact_ks).ks
    ).abs().max() <= 0.5
    exact_curve = run_query(evaluation.roc_curve).set_index("threshold", append=True)
    approx_curve = run_query(evaluation.approx_roc_curve).set_index(
        "threshold", append=True
    )
    rate_cols = ["tpr", "fpr"]
    assert (
        np.abs(
            approx_curve[rate_cols].to_numpy()
            - exact_curve.loc[approx_curve.index, rate_cols].to_numpy()
        ).max()
        <= 0.002
    )
    cutoffs = run_query(evaluation.approx_decile_cutoffs).set_index(
        "cutoff_score", append=True
    )
    assert cutoffs.index.isin(exact_curve.index).all()
