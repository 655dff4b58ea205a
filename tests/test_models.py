import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from scorewright import InputError
from scorewright.models import spark_models, training
from scorewright.models.examples import cached_examples, repartition_evenly
from scorewright.operators.preparation import FeatureSpec
from scorewright.queries import training as queries
from scorewright.queries.files_sql import READ_PREPARED_FILES
from scorewright.queries.tables import labelled
from scorewright.sources.tables import create_small_dataframe
from tests.comparing import connect
from tests.rows import compute_pairwise_roc_auc, values

FEATURE_NAMES = ["strong", "weak", "noise"]


@pytest.fixture(scope="module")
def sample():
    """Return synthetic features and labels, with one row duplicated many times."""
    rng = np.random.default_rng(0)
    features = np.c_[
        rng.integers(0, 8, 1500), rng.normal(5, 1, 1500), rng.random(1500) * 1e-6
    ]
    probabilities = 1 / (1 + np.exp(7 - 0.8 * features[:, 0] - 0.5 * features[:, 1]))
    indices = [*range(1500), *[0] * 100]
    return features[indices], (rng.random(1500) < probabilities).astype(float)[indices]


@pytest.fixture(scope="module")
def examples(spark, sample):
    features, labels = sample
    schema = "label double, features array<double>"
    df = create_small_dataframe(spark, zip(labels.tolist(), features.tolist()), schema)
    with cached_examples(
        df, len(labels), [FeatureSpec(name) for name in FEATURE_NAMES]
    ) as cached:
        yield cached


def test_repartition_evenly_is_deterministic_and_balanced(spark):
    def collect_assignments():
        skewed_features = "array(double(IF(id < 11200, 0, id))) AS features"
        df = spark.range(0, 16_000, 1, 3).selectExpr("0D AS label", skewed_features)
        return (
            repartition_evenly(df, 16_000, 1)
            .select(F.spark_partition_id(), "features")
            .collect()
        )

    first_run = collect_assignments()
    assert first_run == collect_assignments()
    assert np.bincount([partition for partition, _ in first_run]) == pytest.approx(
        [4000] * 4, abs=3
    )


@pytest.mark.parametrize("model_type", spark_models.MODEL_CLASSES)
def test_bundled_model_scores_match_saved_spark_model(examples, folder, model_type):
    classifier = training.train(model_type, examples, folder=folder)
    scored_df = spark_models.with_score(
        spark_models.load(folder, model_type), examples.rows, "theirs"
    )
    assert (
        max(
            abs(a - b)
            for a, b in scored_df.select("theirs", classifier.score()).collect()
        )
        < 1e-12
    )


def test_decision_tree_predictions_match_mllib_gini_tree(examples):
    gini_tree = DecisionTreeClassifier(impurity="gini", seed=1, **training.TREE_PARAMS)
    classifier = training.train("decisionTree", examples, seed=1)
    scored_df = gini_tree.fit(examples.for_mllib()).transform(examples.for_mllib())
    scored_df = scored_df.withColumn("x", vector_to_array("features"))
    assert (
        scored_df.where(
            (classifier.score("x") > 0.5) != (scored_df.prediction == 1)
        ).count()
        == 0
    )


def test_training_rejects_empty_input_and_unknown_model_type(examples):
    with pytest.raises(InputError, match="0 labelled rows"):
        cached_examples(examples.rows.limit(0), 0, examples.features).__enter__()
    with pytest.raises(InputError, match="unknown model type"):
        training.train("svm", examples)


@pytest.mark.parametrize(
    ("query", "least_roc"),
    [
        (queries.train_logistic, 0.77),
        (queries.train_random_forest, 0.72),
        (queries.train_gradient_boosting, 0.74),
        (queries.train_decision_tree, 0.68),
        (queries.train_mlp, 0.68),
        (queries.train_deep_network, 0.75),
    ],
)
def test_each_model_type_exceeds_min_out_of_time_auc(spark, data_dir, query, least_roc):
    rows = query(spark, data_dir).collect()
    assert len({row.row_id for row in rows}) == len(rows) == 1500
    assert all(
        0 <= row.score <= 1 and row.prediction == (row.score > 0.5) for row in rows
    )
    assert (
        compute_pairwise_roc_auc((row.churned, row.score) for row in rows) > least_roc
    )


def test_feature_importance_ranks_churn_drivers_above_noise(spark, data_dir):
    importance_df = queries.feature_importance(spark, data_dir)
    ranks = dict(values(importance_df, "variable", "importance_rank"))
    assert sorted(ranks.values()) == list(range(1, 42))
    signal_ranks = [
        ranks[name] for name in ("care_call_cnt", "bill_change_amt", "tenure_months")
    ]
    assert max(signal_ranks) < min(ranks["bill_cycle_day"], ranks["income_band"])


def test_top_features_of_the_wide_table_are_correlated_with_churn(spark, data_dir):
    wide_pdf = labelled(spark, data_dir, "wide").toArrow().to_pandas()
    features = (
        wide_pdf.filter(regex="^(use|bill|care|net|opt)_").astype(float).fillna(0)
    )
    correlations = (
        features.loc[:, features.std() > 0]
        .corrwith(wide_pdf.churned)
        .abs()
        .nlargest(30)
    )
    top_features = values(queries.top_features(spark, data_dir))
    assert [rank for rank, _, _ in top_features] == list(range(1, 31))
    assert len({name for _, name, _ in top_features} & set(correlations.index)) >= 9


def test_model_round_trip_preserves_scores(spark, data_dir):
    test_labels_sql = (
        f"SELECT row_id, churned FROM ({READ_PREPARED_FILES}) WHERE dataset = 'test'"
    )
    labels = dict(connect(data_dir).sql(test_labels_sql).fetchall())
    scores = queries.model_roundtrip(spark, data_dir).toArrow().to_pandas()
    assert (
        scores.score_before == scores.score_after
    ).all() and scores.model_type.nunique() == 5
    for _, group in scores.groupby("model_type"):
        assert (
            compute_pairwise_roc_auc(zip(group.row_id.map(labels), group.score_after))
            > 0.65
        )
